"""Hourly electricity-market analytics on Spark.

Transforms raw market reports into six feeds and joins them into one hourly panel, which is used
for exploratory analysis and for modelling wind farm offer prices.
"""

__version__ = "0.1.0"
