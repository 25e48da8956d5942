"""The staff register with one spelling per department and title, and careers from title entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.session import run_folder
from scrubjay.sources import sinks
from scrubjay.sources.tables import TITLE, WORKER, read_table, table_path


def _folded(value: Column) -> Column:
    return F.upper(F.trim(value))


def with_one_spelling(df: DataFrame, column: str) -> DataFrame:
    """``df`` with values that differ only in case and blanks at the ends written alike: as their
    most frequent trimmed spelling, ties to the first in binary order.  Nulls stay."""
    spelling = F.trim(F.col(column)).alias("__spelling")
    counts = df.filter(F.col(column).isNotNull()).groupBy(spelling).agg(F.count("*").alias("__n"))
    chosen = counts.groupBy(_folded(F.col("__spelling")).alias("__key")).agg(
        F.min_by("__spelling", F.struct(-F.col("__n"), "__spelling")).alias("__chosen"))
    joined = df.join(chosen, _folded(F.col(column)) == F.col("__key"), "left")
    return joined.select(*[F.col("__chosen").alias(c) if c == column else F.col(c) for c in df.columns])


def clean_register(workers: DataFrame, titles: DataFrame) -> DataFrame:
    """Every worker with trimmed names, unified department and the distinct unified ``titles`` held."""
    held = (with_one_spelling(titles, "worker_title").filter(F.col("worker_title").isNotNull())
            .groupBy("worker_ref_id").agg(F.array_sort(F.collect_set("worker_title")).alias("titles")))
    named = with_one_spelling(workers, "department").withColumns(
        {c: F.trim(c) for c in ("first_name", "last_name")})
    return named.join(held, F.col("worker_id") == F.col("worker_ref_id"), "left").select(
        *workers.columns, F.coalesce("titles", F.array().cast("array<string>")).alias("titles"))


def run_register_job(spark: SparkSession, workers: str, titles: str, target: str) -> str:
    """Clean the raw exports and write the register to ``target``, replacing earlier output whole."""
    return sinks.write_parquet(clean_register(
        spark.read.schema(WORKER).parquet(workers), spark.read.schema(TITLE).parquet(titles)), target)


def clean_staff_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned staff register (written, then read)."""
    return spark.read.parquet(run_register_job(
        spark, table_path(base_dir, "worker"), table_path(base_dir, "title"), run_folder(spark, "staff_register")))


def _spellings_sql(table: str, column: str) -> str:
    return f"""(
  SELECT upper(spelling) AS folded, arg_min(spelling, (-n, spelling)) AS chosen
  FROM (SELECT trim({column}, ' ') AS spelling, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1)
  GROUP BY 1)"""


CLEAN_STAFF_REGISTER_SQL = f"""
WITH departments AS {_spellings_sql("worker", "department")}, names AS {_spellings_sql("title", "worker_title")},
held AS (SELECT worker_ref_id, list_sort(list(DISTINCT chosen)) AS titles
         FROM title JOIN names ON upper(trim(worker_title, ' ')) = folded GROUP BY 1)
SELECT worker_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, salary, joining_date,
       chosen AS department, coalesce(titles, []) AS titles
FROM worker LEFT JOIN departments ON upper(trim(department, ' ')) = folded
LEFT JOIN held ON worker_id = worker_ref_id
"""


def careers_of(titles: DataFrame) -> DataFrame:
    """Periods in which a worker held one title: ``valid_until`` is the start of the next one, and null
    while the last one runs.  Entries without a date count as the first, with an unknown start; of
    several titles on one date the first in binary order counts."""
    entries = (with_one_spelling(titles, "worker_title").filter(F.col("worker_title").isNotNull())
               .groupBy("worker_ref_id", "affected_from").agg(F.min("worker_title").alias("worker_title")))
    order = Window.partitionBy("worker_ref_id").orderBy(F.col("affected_from").asc_nulls_first())
    changes = entries.withColumn("__before", F.lag("worker_title").over(order)).filter(
        ~F.col("worker_title").eqNullSafe(F.col("__before")))
    return changes.select("worker_ref_id", "worker_title", F.col("affected_from").alias("valid_from"),
                          F.lead("affected_from").over(order).alias("valid_until"))


def worker_title_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which title each worker held from when until when."""
    return careers_of(read_table(spark, base_dir, "title"))


WORKER_TITLE_HISTORY_SQL = f"""
WITH names AS {_spellings_sql("title", "worker_title")}, entries AS (
  SELECT worker_ref_id, affected_from, min(chosen) AS worker_title
  FROM title JOIN names ON upper(trim(worker_title, ' ')) = folded GROUP BY 1, 2
), changes AS (
  SELECT *, lag(worker_title) OVER (PARTITION BY worker_ref_id ORDER BY affected_from NULLS FIRST) AS before FROM entries
)
SELECT worker_ref_id, worker_title, affected_from AS valid_from,
       lead(affected_from) OVER (PARTITION BY worker_ref_id ORDER BY affected_from NULLS FIRST) AS valid_until
FROM changes WHERE worker_title IS DISTINCT FROM before
"""
