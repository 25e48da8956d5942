"""The cleaned sales table kept up to date from batches.

Batches are added to a table of raw rows.  What they leave of each sale is decided by
unique_id, and the cleaned table is derived from that in one pass, since a sale's address and
duplicates depend on other sales.  So batches in any order, applied twice or applied again
after a stop, give the same table as cleaning the remaining sales at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.plans.property import CLEAN_PROPERTY_SALES_SQL, clean_sales
from scrubjay.session import run_folder
from scrubjay.sources import batches, sinks
from scrubjay.sources.tables import PROPERTY_SALES, SALE_CHANGES, read_table


def apply_sales_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str,
                      force: bool = False) -> bool:
    """Add one batch of raw sales to the table under ``root``.  Returns False (and changes
    nothing) when the batch is already there, unless ``force``."""
    if batch_id in batches.applied(spark, root) and not force:
        return False
    batches.add(batch.select(*PROPERTY_SALES.names), root, batch_id)
    return True


def newest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The rows with the largest ``order`` of their ``key``; only these two columns are grouped."""
    last = rows.groupBy(F.col(key).alias("__key")).agg(F.max(order).alias("__last"))
    return rows.join(last, (F.col(key) == F.col("__key")) & (F.col(order) == F.col("__last")), "left_semi")


def cleaned_table(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned sales of all batches; a sale that came again is as in its latest batch."""
    return clean_sales(newest(batches.rows(spark, root, PROPERTY_SALES), "unique_id", batches.NUMBER)
                       .select(*PROPERTY_SALES.names))


def apply_in_order(spark: SparkSession, root: str,
                   named: list[tuple[str, DataFrame]]) -> DataFrame:
    """Apply batches in the given order (skipping those already there) and return the table."""
    for batch_id, df in named:
        apply_sales_batch(spark, root, df, batch_id)
    return cleaned_table(spark, root)


def remaining_sales(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """``sales`` after ``changes``: of each unique_id the change with the largest change_id decides.
    A record adds the sale or replaces its whole row, a retraction removes it if it is there."""
    last = newest(changes, "unique_id", "change_id")
    recorded = last.filter("action = 'record'").select(*sales.columns)
    return sales.join(changes.select("unique_id").distinct(), "unique_id", "left_anti").select(
        *sales.columns).unionByName(recorded)


def apply_changes(spark: SparkSession, root: str, changes: DataFrame) -> None:
    """Add every batch in ``changes`` that isn't under ``root`` yet, in ascending order."""
    done = batches.applied(spark, root)
    for number in sorted(r[0] for r in changes.select("batch").distinct().collect()):
        if str(number) not in done:
            batches.add(changes.filter(F.col("batch") == number), root, str(number))


def table_after_changes(spark: SparkSession, root: str, sales: DataFrame) -> DataFrame:
    """The cleaned table of ``sales`` after all changes under ``root``."""
    return clean_sales(remaining_sales(sales, batches.rows(spark, root, SALE_CHANGES)))


def property_sales_upsert_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned sales after all batches of records, corrections and retractions (written, then read)."""
    run = run_folder(spark, "sale_changes")
    apply_changes(spark, run, read_table(spark, base_dir, "sale_changes"))
    table = table_after_changes(spark, run, read_table(spark, base_dir, "property_sales"))
    return spark.read.parquet(sinks.write_parquet(table, os.path.join(run, "cleaned")))


PROPERTY_SALES_UPSERT_DELETES_SQL = CLEAN_PROPERTY_SALES_SQL.replace("WITH donors AS", """
WITH latest AS (
  SELECT * FROM sale_changes QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY change_id DESC) = 1
), remaining AS (
  SELECT * FROM property_sales WHERE unique_id NOT IN (SELECT unique_id FROM latest)
  UNION ALL BY NAME SELECT * EXCLUDE (change_id, batch, action) FROM latest WHERE action = 'record'
), donors AS""", 1).replace("FROM property_sales\n  WHERE property_address", "FROM remaining\n  WHERE property_address").replace(
    "FROM property_sales s", "FROM remaining s")
