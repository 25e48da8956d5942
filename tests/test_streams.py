"""Streaming jobs: same result for any batch size and across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scrubjay.plans import streams
from scrubjay.sources.tables import SALE_ARRIVALS, read_table
from scrubjay.streaming import daily_totals, sales_dedupe, screening_scores
from scrubjay.streaming.common import is_one_file
from tests.oracle import assert_same_rows, duckdb_result


def _month_files(src: str, folder: str, months: list) -> None:
    table = pq.read_table(src)
    pdf = table.to_pandas()
    key = pdf["recorded_at"].dt.to_period("M").astype(str)
    for m in months:
        part = pa.Table.from_pandas(pdf[key == m], schema=table.schema, preserve_index=False)
        pq.write_table(part, os.path.join(folder, f"sales-{m}.parquet"))


def test_dedupe_stream_batches_and_restart(spark, data_root):
    base = f"{data_root}/sf0.001"
    src = os.path.join(base, "property_sales.parquet")
    months = sorted(pd.read_parquet(src)["recorded_at"].dt.to_period("M").astype(str).unique())
    run = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    half = len(months) // 2
    _month_files(src, feed, months[:half])
    out, ck = os.path.join(run, "out"), os.path.join(run, "ck")
    sales_dedupe.run_dedupe_job(spark, feed, out, ck, max_files_per_trigger=3)
    _month_files(src, feed, months[half:])
    sales_dedupe.run_dedupe_job(spark, feed, out, ck, max_files_per_trigger=5)
    # A third run with nothing new must not add rows.
    sales_dedupe.run_dedupe_job(spark, feed, out, ck)
    expected = sales_dedupe.first_entries(read_table(spark, base, "property_sales")).toPandas()
    assert_same_rows(sales_dedupe.kept_sales(spark, out), expected)


def test_dedupe_stream_in_any_order(spark):
    """Sales made up for the test, one file and one run each: three that share a recording time,
    one that comes late, and two entries of one sale of which the later comes first."""
    day = dt.datetime(2020, 1, 1)
    entries = [(1, "a", 10), (2, "b", 10), (3, "c", 10), (4, "d", 2), (6, "e", 12), (5, "e", 11), (7, "e", 60)]
    rows = [(uid, parcel, day, 100, "deed", day + dt.timedelta(days=days)) for uid, parcel, days in entries]
    run = tempfile.mkdtemp(prefix="run-")
    feed, out, ck = (os.path.join(run, name) for name in ("feed", "out", "ck"))
    for row in rows:
        made = spark.createDataFrame([row], "unique_id long, parcel_id string, sale_date timestamp_ntz, "
                                     "sale_price long, legal_reference string, recorded_at timestamp_ntz")
        made.write.mode("append").parquet(feed)
        sales_dedupe.run_dedupe_job(spark, feed, out, ck)
    assert sorted(r["unique_id"] for r in sales_dedupe.kept_sales(spark, out).collect()) == [1, 2, 3, 4, 5, 7]


def test_daily_totals_stream_batches(spark, data_root):
    base = f"{data_root}/sf0.001"
    src = os.path.join(base, "property_sales.parquet")
    months = sorted(pd.read_parquet(src)["recorded_at"].dt.to_period("M").astype(str).unique())
    run = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    _month_files(src, feed, months)
    totals, late = daily_totals.run_daily_totals_job(
        spark, feed, os.path.join(run, "t"), os.path.join(run, "l"), os.path.join(run, "ck"),
        max_files_per_trigger=4)
    raw = read_table(spark, base, "property_sales")
    assert_same_rows(spark.read.parquet(totals), daily_totals.daily_totals(raw).toPandas())
    assert spark.read.parquet(late).count() == daily_totals.late_rows(raw).count()
    got_total = spark.read.parquet(totals).agg({"sales": "sum"}).first()[0]
    assert got_total + spark.read.parquet(late).count() == raw.count()


def test_scoring_stream_matches_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    coefs = {"(Intercept)": -5.0, "age": 0.05, "hdl": -0.01}
    run = tempfile.mkdtemp(prefix="run-")
    out = screening_scores.run_scoring_job(
        spark, os.path.join(base, "kidney_screen.parquet"), os.path.join(run, "o"),
        os.path.join(run, "ck"), coefs)
    screening_scores.run_scoring_job(
        spark, os.path.join(base, "kidney_screen.parquet"), out, os.path.join(run, "ck"), coefs)
    expected = screening_scores.predictions(read_table(spark, base, "kidney_screen"), coefs)
    assert_same_rows(spark.read.parquet(out), expected.toPandas())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(streams.sales_stream_dedupe_late(spark, base), duckdb_result(base, streams.SALES_STREAM_DEDUPE_LATE_SQL))


def test_late_entry_withdraws_an_earlier_output(spark):
    """Entries of one sale, made up for the test: the first one comes in the last batch."""
    day = dt.datetime(2020, 1, 1)
    run = tempfile.mkdtemp(prefix="run-")
    feed, out, ck = (os.path.join(run, name) for name in ("feed", "out", "ck"))
    kept = []
    for batch, uid, days in [(1, 5, 20), (2, 6, 70), (3, 4, 10)]:
        row = (uid, batch, "a", None, day, 100, "deed", None, day + dt.timedelta(days=days))
        spark.createDataFrame([row], SALE_ARRIVALS).write.mode("append").parquet(feed)
        sales_dedupe.run_dedupe_job(spark, feed, out, ck, SALE_ARRIVALS)
        kept.append(sorted((r.unique_id, r.late) for r in sales_dedupe.kept_arrivals(spark, out).collect()))
    assert kept == [[(5, False)], [(5, False), (6, False)], [(4, True), (6, False)]]


def test_tells_a_file_from_a_folder(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "a #1 export.parquet")
    os.makedirs(folder)
    schema = spark.range(1).schema
    assert not is_one_file(spark, folder, schema)  # empty so far
    path = os.path.join(folder, "rows 50%.parquet")
    pq.write_table(pa.table({"id": [1, 2]}), path)
    assert is_one_file(spark, path, schema) and is_one_file(spark, os.path.relpath(path), schema)
    assert not is_one_file(spark, folder, schema)
    plain = os.path.join(tempfile.mkdtemp(prefix="run-"), "rows.parquet")
    pq.write_table(pa.table({"id": [1, 2]}), plain)
    assert is_one_file(spark, f"file://{plain}", schema) and not is_one_file(spark, f"file://{os.path.dirname(plain)}", schema)
