"""Command-line interface: ``gridpanel <job> <input folder> <output folder>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridpanel.analysis import queries as analysis
from gridpanel.feeds import queries as feeds
from gridpanel.incremental.offers import stored_offers
from gridpanel.models import queries as models
from gridpanel.panel import queries as panel
from gridpanel.plans import queries as plans
from gridpanel.plans.collection import run_cleansing, run_collection
from gridpanel.plans.exploration import run_exploration
from gridpanel.plans.ingest import run_ingest, triage_offer_files
from gridpanel.plans.migration import import_feeds, import_panel
from gridpanel.plans.modelling import run_model_comparison, run_time_series
from gridpanel.plans.study import STAGES, run_study
from gridpanel.quality import queries as quality
from gridpanel.session import build_session, create_local_dataframe
from gridpanel.sources.raw import read_raw, stream_raw
from gridpanel.storage.tables import save_table
from gridpanel.storage.versioned import superseded_folders
from gridpanel.storage.workspace import scratch_scope
from gridpanel.streaming.gas import follow_gas_quotes, stored_gas_hours
from gridpanel.streaming.mix import follow_mix_reports, stored_daily_mix
from gridpanel.streaming.offers import follow_offers
from gridpanel.streaming.prices import (
    follow_hub_price,
    follow_wind_spread,
    stored_hub_price,
    stored_wind_spread,
)

REPORTS = {
    name: query
    for module in (feeds, panel, quality, analysis, models, plans)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Stream name -> (streaming job, raw input tables, result reader).
STREAMS = {
    "offers": (follow_offers, ["da_offers"], stored_offers),
    "hub-price": (follow_hub_price, ["node_prices", "price_hubs"], stored_hub_price),
    "mix": (follow_mix_reports, ["report_files"], stored_daily_mix),
    "gas": (follow_gas_quotes, ["gas_quotes"], stored_gas_hours),
    "wind-spread": (
        follow_wind_spread,
        ["da_offers", "node_prices", "price_hubs"],
        stored_wind_spread,
    ),
}


def run_report(
    spark: SparkSession, source: str, output: str, name: str, **options
) -> DataFrame:
    """Compute the named report from the raw tables and write it to ``<output>/reports/<name>``."""
    query = REPORTS[name]
    if "output" in inspect.signature(query).parameters:
        options["output"] = output
    with scratch_scope(spark):
        return save_table(query(spark, source, **options), output, f"reports/{name}")


def list_superseded(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write the list of folders a versioned table no longer uses to ``<output>/superseded``."""
    folders = create_local_dataframe(
        spark, zip(superseded_folders(spark, table)), "folder string"
    )
    return save_table(folders.coalesce(1), output, "superseded")


def run_stream(
    spark: SparkSession,
    source: str,
    output: str,
    name: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job that updates its result as Parquet files land in the raw tables."""
    start_stream, tables, read_result = STREAMS[name]
    inputs = [
        (read_raw if table == "price_hubs" else stream_raw)(spark, source, table)
        for table in tables
    ]
    start_stream(*inputs, output, interval).awaitTermination()
    return read_result(spark, output)


JOBS = {
    "ingest": (run_ingest, "load landed report files into the raw tables"),
    "triage-offers": (
        triage_offer_files,
        "load offer files, and account for what is set aside",
    ),
    "collect": (run_collection, "turn the raw tables into six feeds"),
    "cleanse": (run_cleansing, "match stored feeds into the hourly panel"),
    "explore": (
        run_exploration,
        "profile a stored panel and store the tables behind its charts",
    ),
    "compare-models": (
        run_model_comparison,
        "score four regression models on a stored panel",
    ),
    "time-series": (
        run_time_series,
        "decompose and model a stored panel's wind offer price",
    ),
    "study": (run_study, "run the five jobs above in order, resuming an earlier run"),
    "report": (run_report, "compute one named report from the raw tables"),
    "follow": (run_stream, "keep a result current from raw Parquet files as they land"),
    "superseded": (
        list_superseded,
        "list the old folders of a table that is kept current",
    ),
    "import-feeds": (
        import_feeds,
        "build the panel from six feeds that were staged as CSV",
    ),
    "import-panel": (import_panel, "store a panel that was staged as CSV"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridpanel", description="Hourly electricity-market analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    job_parsers = {
        name: subparsers.add_parser(name, help=help_text)
        for name, (_, help_text) in JOBS.items()
    }
    job_parsers["report"].add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    job_parsers["follow"].add_argument("name", choices=STREAMS)
    for job_parser in job_parsers.values():
        job_parser.add_argument("input", help="the folder to read")
        job_parser.add_argument("output", help="the folder to write")
    job_parsers["ingest"].add_argument(
        "--hubs", nargs="+", required=True, help="the nodes whose prices are averaged"
    )
    job_parsers["study"].add_argument(
        "--until", choices=STAGES, help="end after this stage"
    )
    job_parsers["follow"].add_argument(
        "--interval", help="keep running, with a batch this often: '5 minutes'"
    )
    for name in ("ingest", "collect"):
        for bound in ("first", "last"):
            job_parsers[name].add_argument(
                f"--{bound}-day",
                type=date.fromisoformat,
                help=f"the {bound} day to replace",
            )
    for name in ("compare-models", "report"):
        group = job_parsers[name].add_argument_group(
            "forest", argument_default=argparse.SUPPRESS
        )
        group.add_argument("--max-depth", type=int, help="stop the trees at this depth")
        group.add_argument(
            "--max-bins", type=int, help="thresholds tried for the first splits"
        )
    for name in ("import-feeds", "import-panel"):
        job_parsers[name].add_argument(
            "--market", help="the market of files without an iso column"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridpanel").setLevel(logging.INFO)
    name = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")
    job, _ = JOBS[name]
    job(build_session(f"gridpanel {name}"), source, output, **options).show(
        40, truncate=False
    )
