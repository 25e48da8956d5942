"""Queries and jobs over county property sales.

The cleaning job turns the raw export into one analysis table: a date
column, property addresses filled from other sales of the same parcel,
addresses split into parts, the sold-as-vacant flag recoded, raw columns
dropped and re-keyed duplicate sales removed.  It is one lazy plan with
three shuffles at most (donor aggregate, donor join of the rows that lack an
address, duplicate aggregate) and is written once, replacing earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text
from scrubjay.functions.dates import in_month
from scrubjay.operators import cleaning, profile, relational
from scrubjay.session import run_folder
from scrubjay.sources import sinks
from scrubjay.sources.tables import PROPERTY_SALES, read_table

CLEAN_COLUMNS = [
    "unique_id", "parcel_id", "land_use", "sale_price", "legal_reference", "sold_as_vacant",
    "owner_name", "acreage", "land_value", "building_value", "total_value", "year_built",
    "bedrooms", "full_bath", "half_bath", "recorded_at", "sale_date_converted",
    "house_address", "city_address", "owner_house_address", "owner_city_address",
    "owner_state_address",
]
# The parcel that holds the condominium block; a typical hot key.
CONDO_PARCEL = "105 11 0A 001.00"


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "property_sales")


def duplicate_key() -> list[Column]:
    """A sale's identity: parcel, price, day of sale and deed reference."""
    return [F.col("parcel_id"), F.col("sale_price"), F.to_date("sale_date"),
            F.col("legal_reference")]


# ------------------------------------------------------------ cleaning

def shape_sales(filled: DataFrame) -> DataFrame:
    """Date, address split, owner-address split, recode and column drop, on rows
    whose property_address is already filled."""
    passthrough = [c for c in CLEAN_COLUMNS[:16] if c != "sold_as_vacant"]
    return filled.select(
        *[F.col(c) for c in passthrough[:5]],
        text.recode_exact("sold_as_vacant", text.YES_NO_RECODE).alias("sold_as_vacant"),
        *[F.col(c) for c in passthrough[5:]],
        F.to_date("sale_date").alias("sale_date_converted"),
        *cleaning.split_first_comma("property_address", "house_address", "city_address"),
        *reversed(cleaning.parts_from_right(
            "owner_address", ["owner_state_address", "owner_city_address", "owner_house_address"])),
    )


def clean_sales(raw: DataFrame, keep: str = "max") -> DataFrame:
    """The cleaned sales table as one lazy plan.

    ``keep='max'``: each duplicate group keeps its largest unique_id.
    ``keep='first'``: it keeps the earliest recorded_at, ties by smallest unique_id.
    Addresses are filled before duplicates are removed, so removed rows still
    act as donors.
    """
    filled = cleaning.fill_from_peers(raw, "parcel_id", "unique_id", "property_address")
    shaped = shape_sales(filled)
    keys = ["parcel_id", "sale_price", "sale_date_converted", "legal_reference"]
    if keep == "max":
        out = cleaning.keep_one_per_key(shaped, keys, F.col("unique_id"), "max")
    elif keep == "first":
        out = cleaning.keep_one_per_key(
            shaped, keys, F.struct(F.col("recorded_at"), F.col("unique_id")), "min")
    else:
        raise ValueError("keep must be 'max' or 'first'")
    return out.select(*CLEAN_COLUMNS)


def run_clean_job(spark: SparkSession, source: str, target: str, keep: str = "max") -> str:
    """Read the raw export at ``source`` with its declared schema, clean it and
    write it to ``target``, replacing earlier output whole.  A re-run after a
    stop writes the same table again."""
    raw = spark.read.schema(PROPERTY_SALES).parquet(source)
    return sinks.write_parquet(clean_sales(raw, keep), target)


def _cleaned_via_job(spark: SparkSession, base_dir: str, keep: str) -> DataFrame:
    target = os.path.join(run_folder(spark, f"clean_sales_{keep}"), "table")
    run_clean_job(spark, f"{base_dir.rstrip('/')}/property_sales.parquet", target, keep)
    return spark.read.parquet(target)


def clean_property_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales, duplicates keeping the largest unique_id (written, then read)."""
    return _cleaned_via_job(spark, base_dir, "max")


def clean_property_sales_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales, duplicates keeping the earliest-recorded row."""
    return _cleaned_via_job(spark, base_dir, "first")


_CLEAN_BODY_SQL = """
WITH donors AS (
  SELECT parcel_id, arg_max(property_address, unique_id) AS donor FROM property_sales
  WHERE property_address IS NOT NULL AND parcel_id IS NOT NULL GROUP BY parcel_id
), filled AS (
  SELECT s.*, coalesce(s.property_address, d.donor) AS addr
  FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
), shaped AS (
  SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
         CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No'
              ELSE sold_as_vacant END AS sold_as_vacant,
         owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms,
         full_bath, half_bath, recorded_at, CAST(sale_date AS DATE) AS sale_date_converted,
         CASE WHEN strpos(addr, ',') > 0 THEN substring(addr, 1, strpos(addr, ',') - 1)
              ELSE addr END AS house_address,
         CASE WHEN strpos(addr, ',') > 0 THEN substring(addr, strpos(addr, ',') + 1) END AS city_address,
         string_split(owner_address, ',')[-3] AS owner_house_address,
         string_split(owner_address, ',')[-2] AS owner_city_address,
         string_split(owner_address, ',')[-1] AS owner_state_address
  FROM filled
)
"""

CLEAN_PROPERTY_SALES_SQL = _CLEAN_BODY_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, sale_price, sale_date_converted,
                                            legal_reference ORDER BY unique_id DESC) AS rn
  FROM shaped
) WHERE rn = 1
"""

CLEAN_PROPERTY_SALES_KEEP_FIRST_SQL = _CLEAN_BODY_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, sale_price, sale_date_converted,
                                            legal_reference
                               ORDER BY recorded_at ASC, unique_id ASC) AS rn
  FROM shaped
) WHERE rn = 1
"""


def property_address_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with its property address filled from the same parcel where null."""
    s = _sales(spark, base_dir)
    return cleaning.fill_from_peers(s, "parcel_id", "unique_id", "property_address",
                                    flag="filled").select(*s.columns, "filled")


PROPERTY_ADDRESS_BACKFILL_SQL = """
WITH donors AS (
  SELECT parcel_id, arg_max(property_address, unique_id) AS donor FROM property_sales
  WHERE property_address IS NOT NULL AND parcel_id IS NOT NULL GROUP BY parcel_id
)
SELECT s.* REPLACE (coalesce(s.property_address, d.donor) AS property_address),
       (s.property_address IS NULL AND d.donor IS NOT NULL) AS filled
FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
"""


def address_fill_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale lacking an address with every other sale of its parcel."""
    pairs = cleaning.fill_candidates(_sales(spark, base_dir), "parcel_id", "unique_id",
                                     "property_address")
    return pairs.select(F.col("a_id").alias("a_unique_id"), F.col("__k").alias("parcel_id"),
                        F.col("b_id").alias("b_unique_id"),
                        F.col("b_val").alias("b_property_address"), "suggested")


ADDRESS_FILL_CANDIDATES_SQL = """
SELECT a.unique_id AS a_unique_id, a.parcel_id, b.unique_id AS b_unique_id,
       b.property_address AS b_property_address,
       coalesce(a.property_address, b.property_address) AS suggested
FROM property_sales a JOIN property_sales b
  ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""


def property_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale key tuples entered more than once, with their count."""
    s = _sales(spark, base_dir).select("parcel_id", "sale_price",
                                       F.to_date("sale_date").alias("sale_date"),
                                       "legal_reference")
    return relational.duplicate_groups(
        s, ["parcel_id", "sale_price", "sale_date", "legal_reference"], "cnt")


PROPERTY_DUPLICATE_GROUPS_SQL = """
SELECT parcel_id, sale_price, CAST(sale_date AS DATE) AS sale_date, legal_reference,
       count(*) AS cnt
FROM property_sales GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""


def property_duplicate_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows that keeping the largest unique_id per sale would delete."""
    s = _sales(spark, base_dir)
    return cleaning.rows_not_kept(s, duplicate_key(), "unique_id").select(*s.columns)


PROPERTY_DUPLICATE_REJECTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, sale_price, CAST(sale_date AS DATE),
                                            legal_reference ORDER BY unique_id DESC) AS rn
  FROM property_sales
) WHERE rn > 1
"""


def sold_as_vacant_census(spark: SparkSession, base_dir: str, recoded: bool = False) -> DataFrame:
    """Count of each spelling of the sold-as-vacant flag, optionally after the recode."""
    v = F.col("sold_as_vacant")
    if recoded:
        v = text.recode_exact(v, text.YES_NO_RECODE)
    return relational.value_census(_sales(spark, base_dir), v, "value", "count_vacant")


SOLD_AS_VACANT_CENSUS_SQL = """
SELECT sold_as_vacant AS value, count(sold_as_vacant) AS count_vacant FROM property_sales
GROUP BY sold_as_vacant ORDER BY count_vacant ASC, value ASC NULLS FIRST
"""


def property_late_records(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Sales keyed in more than ``days`` days after the sale."""
    s = _sales(spark, base_dir)
    late = F.col("recorded_at") > F.col("sale_date") + F.make_dt_interval(F.lit(days))
    return s.filter(F.col("sale_date").isNotNull() & late).select(
        "unique_id", "parcel_id", "sale_date", "recorded_at",
        F.datediff(F.to_date("recorded_at"), F.to_date("sale_date")).alias("lag_days"))


PROPERTY_LATE_RECORDS_SQL = """
SELECT unique_id, parcel_id, sale_date, recorded_at,
       CAST(date_diff('day', CAST(sale_date AS DATE), CAST(recorded_at AS DATE)) AS INTEGER) AS lag_days
FROM property_sales
WHERE sale_date IS NOT NULL AND recorded_at > sale_date + INTERVAL 90 DAY
"""


def sales_for_parcel(spark: SparkSession, base_dir: str, parcel: str = CONDO_PARCEL) -> DataFrame:
    """All sales of one parcel code (filter pushed to the scan)."""
    return _sales(spark, base_dir).filter(F.col("parcel_id") == parcel)


SALES_FOR_PARCEL_SQL = "SELECT * FROM property_sales WHERE parcel_id = '105 11 0A 001.00'"


def missing_address_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale flagged by whether it has a property address."""
    return _sales(spark, base_dir).withColumn("has_address", F.col("property_address").isNotNull())


MISSING_ADDRESS_ROWS_SQL = """
SELECT *, property_address IS NOT NULL AS has_address
FROM property_sales
"""


def missing_address_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the two parts (with and without an address)."""
    return missing_address_rows(spark, base_dir).groupBy("has_address").agg(
        F.count(F.lit(1)).alias("rows"))


PROFILE_COLUMNS = ["sale_price", "acreage", "land_value", "building_value", "total_value",
                   "year_built", "bedrooms", "full_bath", "half_bath"]


def property_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, exact quartiles, mean, max and null count of each numeric column."""
    return profile.numeric_summary(_sales(spark, base_dir), PROFILE_COLUMNS)


PROPERTY_SALES_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"CAST(avg({c}) AS DOUBLE) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, count(*) - count({c}) AS nulls FROM property_sales"
    for c in PROFILE_COLUMNS)


def table_column_report(spark: SparkSession, base_dir: str,
                        table: str = "property_sales") -> DataFrame:
    """Each column of a table with its type, null count and distinct count."""
    return profile.column_report(read_table(spark, base_dir, table))


def sales_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` sales with the smallest unique_id, in that order."""
    return _sales(spark, base_dir).orderBy("unique_id").limit(n)


SALES_PREVIEW_SQL = "SELECT * FROM property_sales ORDER BY unique_id LIMIT 5"


def sales_in_month(spark: SparkSession, base_dir: str, year: int = 2015,
                   month: int = 5) -> DataFrame:
    """Sales of one calendar month; both date bounds reach the Parquet reader."""
    return _sales(spark, base_dir).filter(in_month("sale_date", year, month))


SALES_IN_MONTH_SQL = """
SELECT * FROM property_sales
WHERE sale_date >= TIMESTAMP '2015-05-01' AND sale_date < TIMESTAMP '2015-06-01'
"""


def approx_price_quantiles(spark: SparkSession, base_dir: str,
                           probabilities=(0.1, 0.25, 0.5, 0.75, 0.9),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate sale-price percentiles per land use from a bounded sketch
    (rank error at most n/accuracy)."""
    probs = [float(p) for p in probabilities]
    q = (_sales(spark, base_dir).groupBy("land_use")
         .agg(F.percentile_approx("sale_price", probs, accuracy).alias("qs")))
    return q.select("land_use", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"),
                    "qs").select("land_use", "p", F.col("qs")[F.col("i")].alias("price_q"))


def approx_distinct_parcels_by_month(spark: SparkSession, base_dir: str,
                                     rsd: float = 0.02) -> DataFrame:
    """Approximate distinct parcels (HyperLogLog++) and exact rows per sale month."""
    return (_sales(spark, base_dir)
            .groupBy(F.trunc(F.to_date("sale_date"), "month").alias("month"))
            .agg(F.approx_count_distinct("parcel_id", rsd).alias("parcels"),
                 F.count(F.lit(1)).alias("rows")))


def city_year_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales count and price statistics per (city, sale year) of the cleaned sales."""
    return city_year_summary_of(clean_sales(_sales(spark, base_dir), "max"))


def city_year_summary_of(cleaned: DataFrame) -> DataFrame:
    return (cleaned.groupBy(F.upper(F.trim("city_address")).alias("city"),
                            F.year("sale_date_converted").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count("sale_price").alias("priced"),
                 F.sum(F.col("sale_price").cast("decimal(38,0)")).cast("decimal(38,0)")
                 .alias("total_price"),
                 F.avg("sale_price").alias("avg_price"), F.max("sale_price").alias("max_price")))


CITY_YEAR_PRICE_SUMMARY_SQL = CLEAN_PROPERTY_SALES_SQL.replace(
    "SELECT * EXCLUDE (rn) FROM (", ", cleaned AS (SELECT * EXCLUDE (rn) FROM (", 1) + """)
SELECT upper(trim(city_address, ' ')) AS city, CAST(year(sale_date_converted) AS INTEGER) AS sale_year,
       count(*) AS sales, count(sale_price) AS priced,
       CAST(sum(sale_price) AS DECIMAL(38,0)) AS total_price, avg(sale_price) AS avg_price,
       max(sale_price) AS max_price
FROM cleaned GROUP BY 1, 2
"""


def parcel_resale_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parcel of the cleaned sales: sales, first/last sale date and price."""
    return resale_history_of(clean_sales(_sales(spark, base_dir), "max"))


def resale_history_of(cleaned: DataFrame) -> DataFrame:
    dated = F.col("sale_date_converted").isNotNull()
    first_key = F.when(dated, F.struct(F.col("sale_date_converted"), -F.col("unique_id")))
    last_key = F.when(dated, F.struct(F.col("sale_date_converted"), F.col("unique_id")))
    return cleaned.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("sale_date_converted").alias("first_sale"),
        F.max("sale_date_converted").alias("last_sale"),
        F.min_by("sale_price", first_key).alias("first_price"),
        F.max_by("sale_price", last_key).alias("last_price"))


PARCEL_RESALE_HISTORY_SQL = CLEAN_PROPERTY_SALES_SQL.replace(
    "SELECT * EXCLUDE (rn) FROM (", ", cleaned AS (SELECT * EXCLUDE (rn) FROM (", 1) + """)
SELECT parcel_id, count(*) AS sales, min(sale_date_converted) AS first_sale,
       max(sale_date_converted) AS last_sale,
       arg_min_null(sale_price, (sale_date_converted, -unique_id))
         FILTER (WHERE sale_date_converted IS NOT NULL) AS first_price,
       arg_max_null(sale_price, (sale_date_converted, unique_id))
         FILTER (WHERE sale_date_converted IS NOT NULL) AS last_price
FROM cleaned GROUP BY parcel_id
"""
