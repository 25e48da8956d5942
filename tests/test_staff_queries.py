"""Staff-register queries against DuckDB on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from scrubjay.plans import staff
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    ("worker_name_upper", False), ("first_name_prefix", False),
    ("letter_position_in_name", False), ("trimmed_first_names", False),
    ("distinct_department_name_lengths", False), ("first_name_replace", False),
    ("full_name_concat", False), ("distinct_departments", False),
    ("workers_named_in_list", False), ("department_members", False),
    ("first_name_contains", False), ("first_name_pattern", False),
    ("salary_range_workers", False), ("salary_range_full_names", False),
    ("joined_in_month", False), ("odd_even_workers", False), ("first_half_rows", False),
    ("highest_paid_workers", False), ("last_worker_rows", False), ("last_n_workers", False),
    ("rows_twice", False), ("workers_sorted", True), ("top_salary_rows", True),
    ("nth_salary_row", False), ("salary_at_distinct_rank", False),
    ("nth_highest_distinct_salary", False), ("second_highest_salary", False),
    ("top_distinct_salaries", True), ("department_headcount", True),
    ("small_departments", False), ("department_salary_totals", False),
    ("department_top_earners", False), ("department_max_salary_matches", False),
    ("equal_salary_pairs", False), ("title_holders", False), ("title_holder_names", False),
    ("duplicate_title_rows", False), ("workers_without_title", False),
    ("worker_current_title", False), ("department_title_mix", False),
    ("workers_in_both_tables", False), ("workers_only_in_worker", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_sql(spark, data_root, folder, name, ordered):
    base = f"{data_root}/{folder}"
    got = getattr(staff, name)(spark, base)
    want = duckdb_result(base, getattr(staff, name.upper() + "_SQL"))
    assert_same_rows(got, want, ordered=ordered)


def test_pattern_takes_a_backslash_literally(spark, tmp_path):
    rows = [(1, "a\\b"), (2, "ab"), (3, "a\\_"), (4, "axb")]
    df = spark.createDataFrame(rows, "worker_id long, first_name string")
    for column, kind in (("last_name", "string"), ("salary", "long"), ("joining_date", "timestamp_ntz"), ("department", "string")):
        df = df.selectExpr("*", f"cast(null as {kind}) as {column}")
    df.write.parquet(str(tmp_path / "worker.parquet"))
    found = lambda pattern: sorted(r.worker_id for r in staff.first_name_pattern(spark, str(tmp_path), pattern).collect())
    assert found("a\\_") == [1, 3] and found("a_b") == [1, 4] and found("a\\b") == [1]
