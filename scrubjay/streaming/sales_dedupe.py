"""Keep each property sale once from a stream of recorded sales.

Two rows are the same sale when equal in parcel_id, sale_price, day of sale
and legal_reference (null equals null).  A row is kept unless an earlier
row of the same sale (by recorded_at, then unique_id) was recorded at most
``horizon`` before it; re-entries later than that count as new sales.

Every micro-batch is added to a table of entries, from which the kept sales are
derived.  So the result never depends on how rows are split into batches or in which
order these arrive: a late row takes its place, and a later entry that came first is
withdrawn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubjay.sources import batches
from scrubjay.sources.tables import PROPERTY_SALES, SALE_ARRIVALS
from scrubjay.streaming.common import read_stream, run_to_end

HORIZON = dt.timedelta(days=30)
OUTPUT_COLUMNS = ["unique_id", "parcel_id", "sale_date", "sale_price", "legal_reference",
                  "recorded_at", "property_address", "sold_as_vacant"]


def run_dedupe_job(spark: SparkSession, source: str, output: str, checkpoint: str, schema: T.StructType = PROPERTY_SALES,
                   max_files_per_trigger: int | None = None) -> str:
    """Stream ``source`` (Parquet files of raw sales) into the table of entries at ``output``, which
    belongs to ``checkpoint``: a micro-batch that is replayed after a stop replaces itself.
    Read the result with :func:`kept_sales` or :func:`kept_arrivals`."""
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, number: batches.add(batch, output, str(number)))
               .option("checkpointLocation", checkpoint))
    return output


def kept_sales(spark: SparkSession, output: str, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """The sales kept so far from the entries that :func:`run_dedupe_job` collects."""
    return first_entries(batches.rows(spark, output, PROPERTY_SALES), horizon)


def kept_arrivals(spark: SparkSession, output: str, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """The same for sales that come in numbered batches, with ``late``: whether an earlier batch
    holds anything recorded later."""
    entries = batches.rows(spark, output, SALE_ARRIVALS)
    # One row for each batch.
    newest = entries.groupBy(F.col("batch").alias("__batch")).agg(F.max("recorded_at").alias("__newest"))
    before = Window.orderBy("__batch").rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.select("__batch", F.max("__newest").over(before).alias("__before"))
    columns = [c for c in SALE_ARRIVALS.names if c != "batch"]
    late = F.coalesce(F.col("__before") > F.col("recorded_at"), F.lit(False)).alias("late")
    return first_entries(entries, horizon, [*columns, "batch"]).join(
        F.broadcast(newest), F.col("batch") == F.col("__batch")).select(*columns, late)


def first_entries(df: DataFrame, horizon: dt.timedelta = HORIZON, columns: list[str] = OUTPUT_COLUMNS) -> DataFrame:
    """The rule over a whole table: keep a row when the previous row of its sale, by (recorded_at,
    unique_id), is absent or more than ``horizon`` earlier."""
    w = Window.partitionBy("parcel_id", "sale_price", F.to_date("sale_date"),
                           "legal_reference").orderBy("recorded_at", "unique_id")
    prev = F.lag("recorded_at").over(w)
    gap = F.col("recorded_at") > F.col("__prev") + F.make_dt_interval(
        F.lit(horizon.days), F.lit(0), F.lit(0), F.lit(horizon.seconds))
    return (df.select(*columns).withColumn("__prev", prev)
            .filter(F.col("__prev").isNull() | gap).select(*columns))
