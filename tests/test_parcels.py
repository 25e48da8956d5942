"""Parcel registers and reports: against DuckDB, and the price index against its definition."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from scrubjay.plans import parcels
from tests.oracle import assert_same_rows, duckdb_result

CASES = ["parcel_master", "parcel_address_conflicts", "sales_ratio_study", "property_cleaning_audit"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(parcels, name)(spark, base), duckdb_result(base, getattr(parcels, name.upper() + "_SQL")))


def test_plain_address(spark):
    rows = [("  1 Fox  dr ,  Ely ", "1 FOX DR,ELY"), ("", ""), (" ", ""), (None, None), ("A,,b", "A,,B"), ("1 fox dr", "1 FOX DR")]
    got = spark.createDataFrame(rows, "a string, plain string").select(parcels.plain_address("a").alias("x"), "plain").collect()
    assert [r.x for r in got] == [r.plain for r in got]


def brute_index(rows):
    """(quarter, index, pairs) by least squares over one equation for each pair of successive sales."""
    pairs, last = [], {}
    for parcel, day, uid, price in sorted(r for r in rows if r[1] and (r[3] or 0) > 0):
        quarter = dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
        if parcel in last and last[parcel][0] != quarter:
            pairs.append((*last[parcel], quarter, price))
        last[parcel] = quarter, price
    names = sorted({q for p in pairs for q in (p[0], p[2])})
    linked = set(names[:1])
    while more := {q for p in pairs for q in (p[0], p[2]) if linked & {p[0], p[2]}} - linked:
        linked |= more
    x, y = np.zeros((len(pairs) + 1, len(names))), np.zeros(len(pairs) + 1)
    x[-1, :1] = 1
    for i, (a, paid, b, price) in enumerate(pairs):
        x[i, names.index(a)], x[i, names.index(b)], y[i] = -1, 1, np.log(price / paid)
    level = np.linalg.lstsq(x, y, rcond=None)[0] if names else []
    return {q: (100 * np.exp(v) if q in linked else None, sum(q in (p[0], p[2]) for p in pairs)) for q, v in zip(names, level)}


def assert_index(got, want):
    assert {r.quarter_start: r.pairs for r in got} == {q: n for q, (_, n) in want.items()}
    for r in got:
        index = want[r.quarter_start][0]
        assert r.price_index == (None if index is None else pytest.approx(index, rel=1e-6))


def test_price_index(spark, sf001):
    cleaned = parcels.clean_sales(parcels.read_table(spark, sf001, "property_sales"))
    rows = cleaned.select("parcel_id", "sale_date_converted", "unique_id", "sale_price").toPandas()
    rows = rows.astype(object).where(rows.notna(), None)
    assert_index(parcels.repeat_sales_index(spark, sf001).collect(), brute_index(rows.itertuples(index=False, name=None)))


def test_price_index_on_made_up_sales(spark):
    day = dt.date
    rows = [("a", day(2020, 1, 5), 1, 100), ("a", day(2020, 2, 1), 2, 200), ("a", day(2020, 5, 1), 3, 400), ("b", day(2020, 5, 1), 4, 10),
            ("b", day(2021, 1, 1), 5, 30), ("c", day(2022, 1, 1), 6, 5), ("c", day(2022, 4, 1), 7, 6), ("d", None, 8, 5), ("d", day(2020, 1, 1), 9, 0)]
    df = spark.createDataFrame(rows, "parcel_id string, sale_date_converted date, unique_id long, sale_price long")
    got = parcels.price_index_of(df).collect()
    assert_index(got, brute_index(rows))
    assert {r.quarter_start: r.price_index for r in got}[day(2020, 4, 1)] == pytest.approx(200)
    assert parcels.price_index_of(df.limit(0)).count() == 0
