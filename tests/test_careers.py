"""The cleaned staff register and title histories."""

from __future__ import annotations

import datetime as dt

import pytest

from scrubjay.plans import careers
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["clean_staff_register", "worker_title_history"])
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(careers, name)(spark, base), duckdb_result(base, getattr(careers, name.upper() + "_SQL")))


def test_one_spelling(spark):
    rows = [("HR",), ("hr ",), (" HR",), ("Ops",), ("OPS",), (None,), ("  ",)]
    got = careers.with_one_spelling(spark.createDataFrame(rows, "d string"), "d").collect()
    assert sorted("-" if r.d is None else r.d for r in got) == ["", "-", "HR", "HR", "HR", "OPS", "OPS"]


def test_careers_on_made_up_entries(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [(1, "Lead", day(5)), (1, "lead ", day(5)), (1, "Lead", day(7)), (1, "Clerk", day(7)), (1, "Clerk", day(9)), (1, "Lead", day(10)),
            (2, "Lead", None), (2, "Clerk", day(1)), (2, None, day(3)), (3, None, None)]
    got = careers.careers_of(spark.createDataFrame(rows, "worker_ref_id long, worker_title string, affected_from timestamp_ntz"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "Clerk", day(7), day(10)), (1, "Lead", day(10), None), (1, "Lead", day(5), day(7)),
        (2, "Clerk", day(1), None), (2, "Lead", None, day(1))]
