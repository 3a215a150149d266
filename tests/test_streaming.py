"""Tests that streaming results match the batch feeds regardless of arrival order or restarts."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridpanel.cli import REPORTS, STREAMS, run_stream
from gridpanel.incremental.offers import stored_offers, upsert_offers
from gridpanel.sources.raw import stream_raw
from gridpanel.streaming.gas import apply_quotes, stored_gas_hours
from gridpanel.streaming.mix import (
    load_mix_deliveries,
    stored_daily_mix,
    stored_mix_faults,
)
from gridpanel.streaming.runner import start_stream
from tests.odd_markets import make_mix_report, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_raw_df,
    make_raw_arrow_table,
    collect_sorted_rows,
)

NUM_BATCHES = 3


def write_landing_batch(landing_dir: Path, name: str, batch_index: int) -> None:
    """Write one batch of a shuffled edge-case table. The hub list is always written in full."""
    rows = generate_edge_case_tables()[name]
    indices = random.Random(0).sample(range(len(rows)), len(rows))
    selected_indices = (
        indices if name == "price_hubs" else indices[batch_index::NUM_BATCHES]
    )
    folder = landing_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_raw_arrow_table(name, rows).take(selected_indices),
        folder / f"{batch_index}.parquet",
    )


def wind_spread(spark, source):
    offers = REPORTS["offer_feed"](spark, source).where("unit_type = 61")
    joined_df = offers.join(
        REPORTS["mean_hub_price"](spark, source).where("prices > 0"),
        ["iso", "timestamp"],
    )
    return joined_df.selectExpr(
        "iso",
        "timestamp",
        "wavg_price AS wind_wavg_price",
        "lmp",
        "lmp - wavg_price AS spread",
    )


BATCH_QUERIES = {
    "offers": REPORTS["offer_feed"],
    "hub-price": REPORTS["mean_hub_price"],
    "mix": REPORTS["daily_mix_scan"],
    "gas": REPORTS["gas_hourly_fill"],
    "wind-spread": wind_spread,
}


@pytest.mark.parametrize("stream", STREAMS)
def test_restarted_stream_with_out_of_order_rows_matches_batch_result(
    spark, odd_source, tmp_path, stream
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "kept")
    for batch_index in range(NUM_BATCHES):
        for name in STREAMS[stream][1]:
            write_landing_batch(landing_dir, name, batch_index)
        result = run_stream(spark, str(landing_dir), output_dir, stream)
    expected = BATCH_QUERIES[stream](spark, odd_source)
    assert_same_rows(result.select(*expected.columns), expected)


def test_batch_committed_but_not_checkpointed_is_not_applied_twice(
    spark, odd_source, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "kept")
    upsert_results = []
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(landing_dir, "da_offers", batch_index)

    def upsert_and_fail_once(output_dir, batch_id, batch_df):
        upsert_results.append(upsert_offers(output_dir, batch_id, batch_df))
        if len(upsert_results) == 2:
            raise InterruptedError("stopped after the table's commit")

    offers = stream_raw(spark, str(landing_dir), "da_offers", files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        start_stream(
            offers, "offers", output_dir, upsert_and_fail_once
        ).awaitTermination()
    start_stream(offers, "offers", output_dir, upsert_and_fail_once).awaitTermination()

    assert upsert_results == [True, True, False, True]
    expected = BATCH_QUERIES["offers"](spark, odd_source)
    assert_same_rows(
        stored_offers(spark, output_dir).select(*expected.columns), expected
    )


def test_table_rejects_stream_restarted_without_checkpoint(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "kept"
    write_landing_batch(landing_dir, "da_offers", 0)
    run_stream(spark, str(landing_dir), str(output_dir), "offers")
    restored_dir = tmp_path / "restored without the checkpoint"
    shutil.copytree(
        output_dir, restored_dir, ignore=shutil.ignore_patterns("checkpoints")
    )
    write_landing_batch(landing_dir, "da_offers", 1)
    with pytest.raises(ValueError, match="another checkpoint"):
        run_stream(spark, str(landing_dir), str(restored_dir), "offers")


def test_malformed_redelivery_clears_day_and_older_file_does_not_restore_it(
    spark, tmp_path
):
    def make_delivery_df(file_id: int, body: str):
        return make_raw_df(
            spark,
            "report_files",
            {"file_id": file_id, "file_name": "20160609_sr_gfm.csv", "body": body},
        )

    output_dir = str(tmp_path)
    valid_report = make_mix_report(date(2016, 6, 9), [[1, *range(6)]])
    for batch_id in ("first", "the same file again"):
        load_mix_deliveries(output_dir, batch_id, make_delivery_df(1, valid_report))
    assert collect_sorted_rows(stored_daily_mix(spark, output_dir), "file_id") == [(1,)]

    # The body is a synthetic error page.
    load_mix_deliveries(
        output_dir, "newest", make_delivery_df(3, "<html>Not available</html>")
    )
    load_mix_deliveries(output_dir, "straggler", make_delivery_df(2, valid_report))
    assert stored_daily_mix(spark, output_dir).isEmpty()
    assert collect_sorted_rows(stored_mix_faults(spark, output_dir)) == [
        ("A", "20160609_sr_gfm.csv", "bad_header", 1)
    ]


def test_late_quote_is_forward_filled_only_until_next_quote(spark, tmp_path):
    def make_quotes_df(*quotes: tuple[str, float]):
        return make_raw_df(
            spark,
            "gas_quotes",
            *({"quote_date": day, "hh_price": price} for day, price in quotes),
        )

    output_dir = str(tmp_path)
    apply_quotes(
        output_dir,
        "on time",
        make_quotes_df(("2016-01-30", 1), ("2016-02-01", 2), ("2016-02-05", 4)),
    )
    january_files = {
        path
        for path in stored_gas_hours(spark, output_dir).inputFiles()
        if "201601" in path
    }
    apply_quotes(output_dir, "late", make_quotes_df(("2016-02-04", 3)))

    hourly_df = stored_gas_hours(spark, output_dir)
    assert collect_sorted_rows(hourly_df.groupBy("hh_price").count()) == [
        (1, 48),
        (2, 72),
        (3, 24),
        (4, 1),
    ]
    assert january_files and january_files < set(hourly_df.inputFiles())
