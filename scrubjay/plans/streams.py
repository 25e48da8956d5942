"""Streaming jobs run over a whole exported table, returning what they wrote.

Each call streams the table into a new folder under the session's shared
work folder (``spark.checkpoint.dir``) and reads the written output back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from scrubjay.plans.screening import fitted_coefficients
from scrubjay.session import run_folder
from scrubjay.sources.tables import SALE_ARRIVALS, read_table, table_path
from scrubjay.streaming import daily_totals, sales_dedupe, screening_scores


def property_sales_stream_dedupe(spark: SparkSession, base_dir: str,
                                 horizon_days: int = 30) -> DataFrame:
    """Each sale once from the sales stream; re-entries within the horizon dropped."""
    run = run_folder(spark, "sales_dedupe")
    out = sales_dedupe.run_dedupe_job(
        spark, table_path(base_dir, "property_sales"), os.path.join(run, "out"),
        os.path.join(run, "checkpoint"))
    return sales_dedupe.kept_sales(spark, out, dt.timedelta(days=horizon_days))


PROPERTY_SALES_STREAM_DEDUPE_SQL = """
SELECT unique_id, parcel_id, sale_date, sale_price, legal_reference, recorded_at,
       property_address, sold_as_vacant
FROM (
  SELECT *, lag(recorded_at) OVER (PARTITION BY parcel_id, sale_price, CAST(sale_date AS DATE),
                                                legal_reference
                                   ORDER BY recorded_at, unique_id) AS prev
  FROM property_sales
) WHERE prev IS NULL OR recorded_at > prev + INTERVAL 30 DAY
"""


def sales_stream_dedupe_late(spark: SparkSession, base_dir: str, horizon_days: int = 30) -> DataFrame:
    """Each sale once from batches that arrive out of recording order, marking the late ones."""
    run = run_folder(spark, "arrivals_dedupe")
    out = sales_dedupe.run_dedupe_job(spark, table_path(base_dir, "sale_arrivals"), os.path.join(run, "entries"),
                                      os.path.join(run, "checkpoint"), SALE_ARRIVALS)
    return sales_dedupe.kept_arrivals(spark, out, dt.timedelta(days=horizon_days))


SALES_STREAM_DEDUPE_LATE_SQL = """
WITH entries AS (
  SELECT *, lag(recorded_at) OVER (PARTITION BY parcel_id, sale_price, CAST(sale_date AS DATE), legal_reference
                                   ORDER BY recorded_at, unique_id) AS prev
  FROM sale_arrivals
)
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference, sold_as_vacant, recorded_at,
       EXISTS (SELECT 1 FROM sale_arrivals o WHERE o.batch < e.batch AND o.recorded_at > e.recorded_at) AS late
FROM entries e WHERE prev IS NULL OR recorded_at > prev + INTERVAL 30 DAY
"""


def sales_stream_daily_totals(spark: SparkSession, base_dir: str,
                              lateness_days: int = 60) -> DataFrame:
    """Daily totals of on-time sales from the sales stream (late rows set aside)."""
    run = run_folder(spark, "daily_totals")
    totals, _ = daily_totals.run_daily_totals_job(
        spark, table_path(base_dir, "property_sales"), os.path.join(run, "totals"),
        os.path.join(run, "late"), os.path.join(run, "checkpoint"),
        dt.timedelta(days=lateness_days))
    return spark.read.parquet(totals)


SALES_STREAM_DAILY_TOTALS_SQL = """
SELECT CAST(sale_date AS DATE) AS sale_day, count(*) AS sales, count(sale_price) AS priced,
       CAST(sum(sale_price) AS DECIMAL(38,0)) AS total_price
FROM property_sales
WHERE sale_date IS NOT NULL AND recorded_at <= sale_date + INTERVAL 60 DAY
GROUP BY 1
"""


def ckd_stream_scoring(spark: SparkSession, base_dir: str,
                       coefficients: dict[str, float] | None = None,
                       cut: float = 0.119) -> DataFrame:
    """Stream the screening table and score its unlabelled rows (coefficients
    default to the full model fitted on the labelled rows)."""
    coefs = coefficients if coefficients is not None else fitted_coefficients(
        read_table(spark, base_dir, "kidney_screen"))
    run = run_folder(spark, "screen_scoring")
    out = screening_scores.run_scoring_job(
        spark, table_path(base_dir, "kidney_screen"), os.path.join(run, "out"),
        os.path.join(run, "checkpoint"), coefs, cut)
    return spark.read.parquet(out)
