"""Constants for the market reports: fuels, technologies, measures and thresholds."""

from datetime import date

# Identifies a market hour. Timestamps are timezone-naive market time, at the start of the hour.
HOUR_KEY = ("iso", "timestamp")

# The same columns, in the order used to shuffle and sort the panel's inputs. The timestamp comes
# first because it resolves most comparisons.
JOIN_KEY = ("timestamp", "iso")

HOURS_ENDING = range(1, 25)
HOUR_COLUMNS = tuple(f"he_{hour}" for hour in HOURS_ENDING)

# First and last hour (hour beginning) of the peak period, on every day of the week.
PEAK_HOURS = (7, 21)

# A real-time price at or above this threshold is a spike.
SPIKE_PRICE = 150.0

FUELS = ("coal", "gas", "hydro", "nuclear", "wind", "other")

# Daily fuel mix reports start on the first date. Yearly archives cover dates before the second.
DAILY_MIX_START = date(2015, 8, 1)
MIX_ARCHIVE_END = date(2016, 1, 1)

OFFER_SEGMENTS = range(1, 11)
OFFER_LIMITS = ("economic_max", "economic_min", "emergency_max")
OFFER_MEASURES = ("wavg_price", *OFFER_LIMITS)

# Maps the unit type codes in the offer reports to technology names.
TECHNOLOGIES = {
    1: "Single Boiler",
    2: "Multiple Boiler",
    3: "Bleed Steam Unit",
    4: "Steam Turbine",
    5: "Combine Cycle ST",
    11: "Boiling Water Reactor",
    12: "Pressurized Water Reactor",
    21: "Industrial CT",
    22: "Single Engine Jet",
    23: "Two Engine Jet - One Expander Turbines",
    24: "Two Engine Jet - Two Expander Turbines",
    25: "Eight Engine Jet",
    26: "Regenerative Unit",
    27: "Combustion Turbine",
    31: "All Diesel Units",
    41: "Run of River",
    42: "Pumped Storage",
    51: "Combined Cycle CT",
    52: "Combined Cycle Aggregate",
    61: "Wind",
    71: "Other Fossil",
    72: "Other Peaker",
    86: "Steam Max Schedule",
    87: "DR Type1",
    88: "DR Type2",
    89: "External Resource",
    99: "Demand Response",
}
WIND_UNIT_TYPE = 61

# The panel column used as the study's target variable.
WIND_OFFER_PRICE = "wind_wavg_price"
