"""Register copies, change lists and upserts; incremental sales cleaning."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scrubjay.operators.merge import row_changes, upsert
from scrubjay.plans import register_sync, sales_upsert
from scrubjay.sources import batches
from scrubjay.plans.property import clean_sales
from scrubjay.sources.tables import PROPERTY_SALES, read_table
from tests.oracle import assert_same_rows, duckdb_result


def test_changes_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        assert_same_rows(register_sync.worker_clone_changes(spark, base),
                         duckdb_result(base, register_sync.WORKER_CLONE_CHANGES_SQL))


def test_clone_replaces_on_rerun(spark, data_root):
    base = f"{data_root}/sf0.001"
    first = register_sync.clone_worker_table(spark, base, "worker_copy_test")
    n = first.count()
    second = register_sync.clone_worker_table(spark, base, "worker_copy_test")
    assert second.count() == n == read_table(spark, base, "worker").count()
    assert second.schema == read_table(spark, base, "worker").schema


def test_refresh_is_idempotent(spark, data_root):
    base = f"{data_root}/odd"
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "copy")
    register_sync.start_copy(read_table(spark, base, "worker_clone"), target)
    worker = read_table(spark, base, "worker")
    once = register_sync.refresh_copy(spark, target, worker).toPandas()
    twice = register_sync.refresh_copy(spark, target, worker)
    assert_same_rows(twice, once)
    want = duckdb_result(base, "SELECT * FROM worker UNION ALL SELECT * FROM worker_clone c "
                               "WHERE c.worker_id NOT IN (SELECT worker_id FROM worker)")
    assert_same_rows(twice, want)


def test_merge_operators_on_made_up_rows(spark):
    old = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, "c", 30)],
                                "id long, name string, v long")
    new = spark.createDataFrame([(1, "a", 11), (2, "b", None), (4, "d", 40)],
                                "id long, name string, v long")
    merged = {r["id"]: r["v"] for r in upsert(old, new, "id").collect()}
    assert merged == {1: 11, 2: None, 3: 30, 4: 40}
    ch = {r["id"]: (r["change"], list(r["changed_columns"]))
          for r in row_changes(new, old, "id", ["name", "v"]).collect()}
    assert ch == {1: ("update", ["v"]), 3: ("delete", []), 4: ("insert", [])}


def test_sales_batches_in_any_split_give_full_clean(spark, data_root):
    base = f"{data_root}/sf0.001"
    raw = read_table(spark, base, "property_sales")
    root = tempfile.mkdtemp(prefix="run-")
    year = F.year("recorded_at")
    years = sorted(r[0] for r in raw.select(year).distinct().collect())
    batches = [(str(y), raw.filter(year == y)) for y in years]
    # Apply the first batch twice and force a re-apply of the second.
    sales_upsert.apply_sales_batch(spark, root, batches[0][1], batches[0][0])
    assert not sales_upsert.apply_sales_batch(spark, root, batches[0][1], batches[0][0])
    sales_upsert.apply_in_order(spark, root, batches[1:])
    sales_upsert.apply_sales_batch(spark, root, batches[1][1], batches[1][0], force=True)
    got = sales_upsert.cleaned_table(spark, root)
    assert_same_rows(got, clean_sales(raw, "max").toPandas())


def test_sale_that_moves_to_another_parcel(spark, monkeypatch):
    """Sales made up for the test: sale 1 moves from parcel a to b, and the batch that moves it is
    first cut short before it is logged."""
    day = dt.datetime(2020, 1, 1)

    def sales(*rows):
        made = spark.createDataFrame([(i, parcel, day, 100 + i) for i, parcel in rows],
                                     "unique_id long, parcel_id string, sale_date timestamp_ntz, sale_price long")
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in PROPERTY_SALES if f.name not in made.columns]
        return made.select("*", *empty).select(*PROPERTY_SALES.names)

    root = tempfile.mkdtemp(prefix="run-")
    sales_upsert.apply_sales_batch(spark, root, sales((1, "a"), (2, "c")), "first")
    before = sales_upsert.cleaned_table(spark, root).toPandas()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(batches, "record", stop)
        with pytest.raises(InterruptedError):
            sales_upsert.apply_sales_batch(spark, root, sales((1, "b"), (3, "c")), "second")
    assert_same_rows(sales_upsert.cleaned_table(spark, root), before)
    sales_upsert.apply_sales_batch(spark, root, sales((1, "b"), (3, "c")), "second")
    got = sales_upsert.cleaned_table(spark, root).select("unique_id", "parcel_id").collect()
    assert sorted(map(tuple, got)) == [(1, "b"), (2, "c"), (3, "c")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_after_changes(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(sales_upsert.property_sales_upsert_deletes(spark, base),
                     duckdb_result(base, sales_upsert.PROPERTY_SALES_UPSERT_DELETES_SQL))


def test_changes_in_any_order_and_twice(spark, data_root):
    base = f"{data_root}/sf0.001"
    raw, changes = read_table(spark, base, "property_sales"), read_table(spark, base, "sale_changes")
    want = clean_sales(sales_upsert.remaining_sales(raw, changes)).toPandas()
    root = tempfile.mkdtemp(prefix="run-")
    for number in (7, 2, 7):
        batches.add(changes.filter(F.col("batch") == number), root, str(number))
    sales_upsert.apply_changes(spark, root, changes)
    sales_upsert.apply_changes(spark, root, changes)
    assert_same_rows(sales_upsert.table_after_changes(spark, root, raw), want)
