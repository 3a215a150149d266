"""Generate synthetic raw tables with edge-case rows for a few market days."""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from pathlib import Path

from gridpanel.market import FUELS
from tests.support import write_source

# Date ranges covering the start of the daily fuel mix reports, their layout change, the start of
# US daylight saving time and the train/test cutoff.
MARKET_DAYS = {
    "EARLY": (date(2015, 7, 30), 4),
    "Nø/rth=1 %": (date(2015, 12, 30), 7),
    "007": (date(2016, 3, 12), 4),
    "LATE": (date(2016, 6, 28), 6),
}
NODES = (
    "ONE.HUB",
    "TWO.HUB",
    "one.hub",
    "ONE.HUB ",
    'a "b", c',
    "line\nbreak",
    "Côte",
    "",
    None,
)
REGIONS = ("Up,land", ' "padded" ', "two\nlines", "", None)
BAD_TIMES = (
    None,
    "",
    "####",
    "02/30/2016 01:00",
    "6/9/16 7:00",
    "6/9/2016 25:00",
    "6/9/2016",
)
BAD_DAYS = (
    None,
    "",
    "Market Day",
    "13/45/2015",
    "02/29/2015",
    "6/9/16",
    "6/9/2016 junk",
)
BAD_CELLS = ("", " ", "n/a", "NaN", "inf", "1e999", "1.5d", '"1,234.5"')


def make_wind_report(lines: list[str], newline: str = "\n") -> str:
    """Build a wind report whose banner and footer contain lines that resemble data rows."""
    banner = [
        "Wind output",
        "",
        "01/01/2016,1,72",
        "  ",
        '"In MWh, metered"',
        "Final",
        "Day,HE,MWh",
    ]
    return newline.join([*banner, *lines, "01/01/2016,2,99", ""])


def make_mix_report(
    day: date, lines: list[list], fuels=FUELS, newline: str = "\n"
) -> str:
    """Build a fuel mix report in the layout for ``day`` from ``[hour_ending, *outputs]`` rows."""
    banner_line_count, first_fuel_index = (
        (8, 34) if day <= date(2016, 1, 3) else (4, 26)
    )
    regional_columns = [FUELS[index % 6] for index in range(first_fuel_index - 1)]
    header = ["Hour Ending", *regional_columns, *fuels, "Note"]
    body = [
        [hour, *["-1"] * len(regional_columns), *outputs] for hour, *outputs in lines
    ]
    footer = [["24", *["0"] * 45], ['"Estimates, may be restated"']]
    rows = [*[["1", "banner"]] * banner_line_count, [" "], header, *body, [], *footer]
    return newline.join(",".join(map(str, row)) for row in rows)


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables = defaultdict(list)

    def number(self, low: float, high: float, null_rate: float = 0.01) -> float | None:
        return (
            None
            if self.random.random() < null_rate
            else round(self.random.uniform(low, high), 2)
        )

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.02):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def add(self, table: str, iso: str, day: date, **row) -> None:
        """Append a row, randomly simulating late arrivals and duplicates."""
        received_at = datetime.combine(day, time(6)) + timedelta(
            days=self.mostly(1, (3, 20), 0.1)
        )
        row = {"iso": iso, "report_date": day, "received_at": received_at, **row}
        self.tables[table] += [row] * self.mostly(1, (2, 3))

    def offers(self, iso: str, day: date) -> None:
        rare_type = self.random.choice((7, -3, 99, None))
        for unit_id, unit_type in enumerate((61, 61, 4, 4, 41, 52, rare_type)):
            for hour in range(24):
                timestamp_strings = (
                    f"{day:%m/%d/%Y} {hour:02d}:00:00",
                    f" {day.month}/{day.day}/{day.year} {hour}:00 ",
                )
                begin_time = self.mostly(
                    self.random.choice(timestamp_strings),
                    (*BAD_TIMES, f"{day:%m/%d/%Y} {hour}:30"),
                )
                curve = {}
                for segment in range(1, self.mostly(3, (0, 1, 10), 0.1) + 1):
                    curve[f"price{segment}"] = self.number(-20, 60, 0.05)
                    curve[f"mw{segment}"] = self.mostly(
                        self.number(1, 90, 0.05), (0.0,), 0.1
                    )
                self.add(
                    "da_offers",
                    iso,
                    day,
                    unit_id=unit_id,
                    owner_id=self.mostly(unit_id % 3, (None,)),
                    unit_type=unit_type,
                    begin_time=begin_time,
                    economic_max=self.number(50, 400),
                    economic_min=self.number(-5, 40),
                    emergency_max=None if unit_type == 99 else self.number(400, 450),
                    remark=self.mostly(
                        None, ('a, "b"', "two\r\nlines", "back\\", '"', "Δt"), 0.2
                    ),
                    **curve,
                )

    def prices(self, iso: str, day: date) -> None:
        for node in NODES:
            for component in ("LMP", self.random.choice(("LMP", "MCC", "lmp", None))):
                hourly_prices = {
                    f"he_{hour}": self.mostly(self.number(-30, 170, 0.05), (150.0,))
                    for hour in range(1, 25)
                }
                node_type = self.random.choice(("Hub", "", None))
                self.add(
                    "node_prices",
                    iso,
                    day,
                    node=node,
                    node_type=node_type,
                    lmp_type=component,
                    **hourly_prices,
                )

    def load(self, iso: str, day: date, report_date: date) -> None:
        for region in (iso, iso.swapcase() + " ", self.random.choice(REGIONS)):
            for hour in range(1, 25):
                date_strings = (
                    f"{day:%m/%d/%Y}",
                    f" {day.month}/{day.day}/{day.year} ",
                )
                self.add(
                    "load_history",
                    iso,
                    report_date,
                    market_day=self.mostly(
                        self.random.choice(date_strings), BAD_DAYS, 0.01
                    ),
                    hour_ending=self.mostly(
                        self.random.choice((f"{hour}", f" {hour}.0")),
                        ("0", "25", "7.5", "HE", None),
                        0.01,
                    ),
                    region=region,
                    forecast_load=self.number(900, 1100, 0.005),
                    actual_load=self.mostly(self.number(900, 1100, 0.005), (0.0,)),
                )

    def wind(self, iso: str, days: list[date]) -> None:
        lines = []
        for day in days:
            for hour in range(1, 25):
                output = self.mostly(
                    self.number(0, 500, 0), (*BAD_CELLS, " 7.5 ", '"12.5"', "-.5"), 0.05
                )
                line = f"{day:%m/%d/%Y},{hour},{output}"
                edge_cases = (
                    [line, line],
                    [f"{line},extra"],
                    [f"{day:%m/%d/%Y},{hour}"],
                    [f"{day},1,5"],
                    ["", line],
                )
                lines += self.mostly([line], edge_cases, 0.05)
        body = make_wind_report(lines, self.random.choice(("\n", "\r\n")))
        self.add(
            "report_files",
            iso,
            days[-1],
            file_name=f"{days[-1]:%Y%m%d}_hwd_hist.csv",
            body=body,
        )

    def mix(self, iso: str, day: date) -> None:
        fuels = [
            self.random.choice((str.upper, str.title))(fuel)
            for fuel in self.random.sample(FUELS, 6)
        ]
        lines = [
            [
                self.mostly(hour, (1, 25, "Avg")),
                *(self.mostly(self.number(0, 900, 0), BAD_CELLS, 0.01) for _ in FUELS),
            ]
            for hour in range(1, 25)
        ]
        lines[5] = lines[5][: self.random.randint(1, 7)]
        body = make_mix_report(day, lines, fuels, self.random.choice(("\n", "\r\n")))
        self.add(
            "report_files", iso, day, file_name=f"{day:%Y%m%d}_sr_gfm.csv", body=body
        )

    def archive(self, iso: str, day: date) -> None:
        for hour in range(1, 25):
            for fuel in (*FUELS, *FUELS[:2], "solar"):
                self.add(
                    "fuel_archive",
                    iso,
                    day,
                    sheet=self.random.choice(("2015", "2015(1)")),
                    market_date=self.mostly(
                        f"{day}",
                        (f" {day} ", "Market Date", "2015-02-30", "2015-6-9", None),
                        0.03,
                    ),
                    hour_ending=self.mostly(hour, (0, 25, -(2**31), None), 0.01),
                    fuel_type=self.mostly(fuel.upper(), (fuel.title(), None), 0.01),
                    mw=self.number(-5, 900),
                )

    def gas(self, iso: str, day: date) -> None:
        date_strings = (f"{day}", f" {day.month}/{day.day}/{day.year}")
        for quote_date in date_strings[: self.random.randint(1, 2)]:
            self.add(
                "gas_quotes",
                iso,
                day,
                quote_date=quote_date,
                hh_price=self.number(2, 4, 0.05),
            )
        self.add(
            "gas_quotes",
            iso,
            day,
            quote_date=self.random.choice(BAD_DAYS),
            hh_price=9.0,
        )

    def market(self, iso: str, days: list[date]) -> None:
        for day in days:
            self.offers(iso, day)
            self.prices(iso, day)
            for _ in range(self.random.randint(1, 2)):
                self.mix(iso, day)
            if day <= date(2016, 1, 1):
                self.archive(iso, day)
        for year in range(days[0].year, days[-1].year + 1):
            days_in_year = [day for day in days if day.year == year]
            for covered_days in (days_in_year[: len(days_in_year) // 2], days_in_year):
                self.wind(iso, covered_days)
                for day in covered_days:
                    self.load(iso, day, covered_days[-1])
        for day in (
            days[0] - timedelta(days=9),
            *(day for day in days if day.weekday() < 5),
        ):
            self.gas(iso, day)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all seven raw tables, keyed by table name."""
    generator = _MarketDataGenerator(seed)
    for iso, (first_day, num_days) in MARKET_DAYS.items():
        generator.market(
            iso, [first_day + timedelta(days=offset) for offset in range(num_days)]
        )

    # Add markets that appear in only some of the reports.
    generator.offers("PARTIAL", date(2016, 2, 2))
    generator.load("PARTIAL", date(2016, 2, 1), date(2016, 2, 1))
    generator.prices("PRICES ONLY", date(2015, 2, 1))

    # Add deliberately corrupted redeliveries and non-report files.
    late_date = date(2016, 8, 1)
    wrong_layout_report = make_mix_report(date(2016, 6, 1), [[1, *range(6)]] * 24)
    for iso, file_name, body in (
        ("Nø/rth=1 %", "20151231_sr_gfm.csv", wrong_layout_report),
        ("EARLY", "20150802_sr_gfm.csv", None),
        (
            "PRICES ONLY",
            "20150201_hwd_hist.csv",
            "<html>\n<p>Not available.</p>\n</html>",
        ),
        ("LATE", "20161231_hwd_hist.csv.tmp", make_wind_report(["06/28/2016,1,5"])),
        ("LATE", "20161332_sr_gfm.csv", wrong_layout_report),
        ("LATE", "notes.txt", ""),
    ):
        generator.add("report_files", iso, late_date, file_name=file_name, body=body)
    generator.tables["price_hubs"] = [
        {"node": node} for node in ("ONE.HUB", "TWO.HUB", "TWO.HUB", "NONE")
    ]
    return generator.tables


def write_edge_case_source(folder: Path) -> str:
    """Write the output of `generate_edge_case_tables` to ``folder`` and return its path."""
    return write_source(folder, generate_edge_case_tables())
