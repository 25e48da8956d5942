"""Property-sales queries against DuckDB, plus checks of the approximate ones."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from scrubjay.plans import property as prop
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    "clean_property_sales", "clean_property_sales_keep_first", "property_address_backfill",
    "address_fill_candidates", "property_duplicate_groups", "property_duplicate_rejects",
    "sold_as_vacant_census", "property_late_records", "sales_for_parcel",
    "missing_address_rows", "property_sales_profile", "sales_preview", "sales_in_month",
    "city_year_price_summary", "parcel_resale_history",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(prop, name)(spark, base)
    want = duckdb_result(base, getattr(prop, name.upper() + "_SQL"))
    assert_same_rows(got, want, ordered=name == "sales_preview")


def test_backfill_leaves_nothing_fillable(spark, sf001):
    filled = prop.property_address_backfill(spark, sf001)
    still_null = filled.filter(F.col("property_address").isNull())
    donors = filled.filter(F.col("property_address").isNotNull()).select("parcel_id")
    assert still_null.join(donors, "parcel_id", "left_semi").count() == 0


def test_approx_price_quantiles_rank_bound(spark, sf001):
    got = prop.approx_price_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    prices = {}
    for lu, p in con.execute(
            f"SELECT land_use, sale_price FROM '{sf001}/property_sales.parquet' "
            "WHERE sale_price IS NOT NULL").fetchall():
        prices.setdefault(lu, []).append(p)
    for row in got:
        vals = sorted(prices.get(row["land_use"], []))
        if not vals:
            assert row["price_q"] is None
            continue
        n = len(vals)
        lo = sum(v < row["price_q"] for v in vals) + 1
        hi = sum(v <= row["price_q"] for v in vals)
        target = row["p"] * n
        assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.001 * n + 1


def test_approx_distinct_parcels(spark, sf001):
    got = {r["month"]: (r["parcels"], r["rows"])
           for r in prop.approx_distinct_parcels_by_month(spark, sf001).collect()}
    exact = duckdb.connect().execute(
        f"SELECT CAST(date_trunc('month', sale_date) AS DATE), count(DISTINCT parcel_id), count(*) "
        f"FROM '{sf001}/property_sales.parquet' GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    bad = 0
    for m, d, n in exact:
        approx, rows = got[m]
        assert rows == n
        bad += abs(approx - d) > 0.05 * d
    assert bad <= 0.05 * len(exact)


def test_table_column_report_brute_force(spark, odd_dir):
    import pandas as pd
    report = prop.table_column_report(spark, odd_dir, "property_sales").orderBy("position").collect()
    pdf = pd.read_parquet(f"{odd_dir}/property_sales.parquet")
    assert [r["column_name"] for r in report] == list(pdf.columns)
    for r in report:
        col = pdf[r["column_name"]]
        assert r["nulls"] == int(col.isna().sum())
        assert r["distinct_values"] == int(col.dropna().nunique())
    assert report[0]["data_type"] == "bigint"
    assert {r["column_name"]: r["data_type"] for r in report}["sale_date"] == "timestamp_ntz"
