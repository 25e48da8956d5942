"""Daily sale totals from a stream of recorded sales, with a lateness allowance.

A row is on time when it has a sale date and was recorded at most
``lateness`` after it; on-time rows are summed per sale day, late rows are
written unchanged to a side table.  The on-time/late decision depends on
the row alone, so the totals do not depend on batch sizes or arrival order.

Two streaming queries read the source: one keeps the per-day totals as
engine-managed state and rewrites the (small, one row per day) totals table
whole after each micro-batch; the other appends late rows through the file
sink.  Both restart from their checkpoints without counting anything twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.sources.tables import PROPERTY_SALES
from scrubjay.streaming.common import read_stream, run_to_end


def on_time(lateness: dt.timedelta) -> Column:
    allowance = F.make_dt_interval(F.lit(lateness.days), F.lit(0), F.lit(0),
                                   F.lit(lateness.seconds))
    return F.col("sale_date").isNotNull() & (F.col("recorded_at") <= F.col("sale_date") + allowance)


def daily_totals(df: DataFrame, lateness: dt.timedelta = dt.timedelta(days=60)) -> DataFrame:
    """Per sale day over on-time rows: sales, priced rows and exact price total
    (works on a stream or a table)."""
    return (df.filter(on_time(lateness))
            .groupBy(F.to_date("sale_date").alias("sale_day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count("sale_price").alias("priced"),
                 F.sum(F.col("sale_price").cast("decimal(38,0)")).cast("decimal(38,0)")
                 .alias("total_price")))


def late_rows(df: DataFrame, lateness: dt.timedelta = dt.timedelta(days=60)) -> DataFrame:
    return df.filter(~on_time(lateness))


def run_daily_totals_job(spark: SparkSession, source: str, totals: str, late: str,
                         checkpoint: str, lateness: dt.timedelta = dt.timedelta(days=60),
                         max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Stream ``source`` into the daily ``totals`` table and the ``late`` side table."""
    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals)

    stream = read_stream(spark, source, PROPERTY_SALES, max_files_per_trigger)
    run_to_end(daily_totals(stream, lateness).writeStream.outputMode("complete")
               .foreachBatch(replace_totals)
               .option("checkpointLocation", f"{checkpoint}/totals"))
    stream = read_stream(spark, source, PROPERTY_SALES, max_files_per_trigger)
    run_to_end(late_rows(stream, lateness).writeStream.format("parquet").outputMode("append")
               .option("path", late).option("checkpointLocation", f"{checkpoint}/late"))
    return totals, late
