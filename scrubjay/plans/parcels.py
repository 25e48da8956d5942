"""Reports and registers by parcel, over raw or cleaned property sales.

A parcel may hold a large share of all sales, so every query reduces its rows by an
aggregate before they are shuffled, and orders a parcel's history only by quarter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.operators.profile import group_medians
from scrubjay.plans.property import CLEAN_PROPERTY_SALES_SQL, clean_property_sales, clean_sales, duplicate_key
from scrubjay.session import run_folder
from scrubjay.sources import sinks
from scrubjay.sources.tables import PROPERTY_SALES, read_table, table_path

#: Facts of a parcel that sales report, each with its newest known value.
PARCEL_FACTS = ["land_use", "property_address", "owner_name", "owner_address", "tax_district", "acreage", "land_value",
                "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath"]
#: The cleaned sales as a table expression, for the SQL of queries over them.
_CLEANED_SQL = CLEAN_PROPERTY_SALES_SQL.replace(
    "SELECT * EXCLUDE (rn) FROM (", ", cleaned AS (SELECT * EXCLUDE (rn) FROM (", 1) + ")\n"


def register_of(sales: DataFrame) -> DataFrame:
    """One row per parcel: every fact as last recorded where it was known (ties: largest unique_id)."""
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("recorded_at", "unique_id"))).alias(c)
    return sales.groupBy("parcel_id").agg(*map(newest, PARCEL_FACTS), F.max("recorded_at").alias("last_recorded"))


def run_parcel_register(spark: SparkSession, source: str, target: str) -> str:
    """Build the parcel register from the raw export at ``source`` and write it to ``target``,
    replacing earlier output whole."""
    return sinks.write_parquet(register_of(spark.read.schema(PROPERTY_SALES).parquet(source)), target)


def parcel_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parcel register over all recorded sales (written, then read)."""
    target = run_folder(spark, "parcel_register")
    return spark.read.parquet(run_parcel_register(spark, table_path(base_dir, "property_sales"), target))


PARCEL_MASTER_SQL = "SELECT parcel_id, " + ", ".join(
    f"arg_max({c}, (recorded_at, unique_id)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in PARCEL_FACTS) + """,
       max(recorded_at) AS last_recorded
FROM property_sales GROUP BY parcel_id
"""


def plain_address(address: str | Column) -> Column:
    """Upper case, single blanks, none at the ends or beside a comma."""
    upper = F.upper(F.col(address) if isinstance(address, str) else address)
    return F.trim(F.regexp_replace(F.regexp_replace(upper, " +", " "), " ?, ?", ","))


def parcel_address_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels recorded under two or more addresses that differ in more than case and spacing,
    with their number of sales and of those that lack an address."""
    plain = plain_address("property_address").alias("plain")
    counts = read_table(spark, base_dir, "property_sales").groupBy("parcel_id", plain).agg(F.count("*").alias("n"))
    return (counts.groupBy("parcel_id")
            .agg(F.array_sort(F.collect_set("plain")).alias("addresses"), F.sum("n").alias("sales"),
                 F.coalesce(F.sum(F.when(F.col("plain").isNull(), F.col("n"))), F.lit(0)).alias("to_fill"))
            .filter(F.size("addresses") > 1))


PARCEL_ADDRESS_CONFLICTS_SQL = r"""
SELECT parcel_id, list_sort(list(DISTINCT plain) FILTER (WHERE plain IS NOT NULL)) AS addresses,
       count(*) AS sales, count(*) - count(plain) AS to_fill
FROM (SELECT parcel_id, trim(regexp_replace(regexp_replace(upper(property_address), ' +', ' ', 'g'),
                                            ' ?, ?', ',', 'g'), ' ') AS plain FROM property_sales)
GROUP BY parcel_id HAVING count(DISTINCT plain) > 1
"""


def ratio_study_of(cleaned: DataFrame) -> DataFrame:
    """Per land use and sale year: how close assessed values come to prices, and how evenly.

    ``dispersion`` is the mean distance of the ratios from their median, in hundredths of it;
    ``price_differential`` is above 1 where cheap sales are assessed higher than dear ones."""
    rows = cleaned.filter("sale_price > 0 and total_value > 0").select(
        F.struct("land_use", F.year("sale_date_converted").alias("sale_year")).alias("part"),
        (F.col("total_value") / F.col("sale_price")).alias("ratio"), "sale_price", "total_value")
    medians = group_medians(rows, "part", "ratio").withColumnRenamed("part", "of")
    each = rows.join(medians, F.col("part") == F.col("of"))
    return each.groupBy("part").agg(
        F.count("*").alias("sales"), F.max("median").alias("median_ratio"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median"))) / F.max("median")).alias("dispersion"),
        (F.avg("ratio") / (F.sum(F.col("total_value").cast("double")) / F.sum(F.col("sale_price").cast("double"))))
        .alias("price_differential")).select("part.*", "sales", "median_ratio", "dispersion", "price_differential")


def sales_ratio_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessment ratios of the cleaned sales per land use and year, with exact medians."""
    return ratio_study_of(clean_sales(read_table(spark, base_dir, "property_sales")))


SALES_RATIO_STUDY_SQL = _CLEANED_SQL + """, rated AS (
  SELECT land_use, CAST(year(sale_date_converted) AS INTEGER) AS sale_year, total_value, sale_price,
         total_value / sale_price AS ratio,
         median(ratio) OVER (PARTITION BY land_use, year(sale_date_converted)) AS middle
  FROM cleaned WHERE sale_price > 0 AND total_value > 0)
SELECT land_use, sale_year, count(*) AS sales, max(middle) AS median_ratio,
       100 * avg(abs(ratio - middle)) / max(middle) AS dispersion,
       avg(ratio) / (sum(total_value) / sum(sale_price)) AS price_differential
FROM rated GROUP BY land_use, sale_year
"""


def price_index_of(cleaned: DataFrame) -> DataFrame:
    """Quarterly price index from parcels sold in more than one quarter, the earliest quarter at 100.

    Only a parcel's last sale of a quarter and its first one of the next quarter with sales form a
    pair, so a parcel is reduced to a row per quarter.  The index is the least-squares fit to the
    pairs' log ratios; its equations have one row for each two quarters that pairs connect."""
    order = F.struct("sale_date_converted", "unique_id")
    quarters = (cleaned.filter("sale_price > 0 and sale_date_converted is not null")
                .groupBy("parcel_id", F.trunc("sale_date_converted", "quarter").alias("quarter"))
                .agg(F.min_by("sale_price", order).alias("first"), F.max_by("sale_price", order).alias("last")))
    before = Window.partitionBy("parcel_id").orderBy("quarter")
    pairs = quarters.select("quarter", "first", F.lag("quarter").over(before).alias("since"),
                            F.lag("last").over(before).alias("paid")).filter("since is not null")
    sums = pairs.groupBy("since", "quarter").agg(
        F.count("*"), F.sum(F.log(F.col("first")) - F.log(F.col("paid")))).collect()
    names = sorted({q for row in sums for q in row[:2]})
    place = {q: i for i, q in enumerate(names)}
    laplacian, gain = np.zeros((len(names), len(names))), np.zeros(len(names))
    for since, until, n, ratio in sums:
        a, b = place[since], place[until]
        laplacian[[a, b], [a, b]] += n
        laplacian[[a, b], [b, a]] -= n
        gain[a] -= ratio
        gain[b] += ratio
    linked = np.arange(len(names)) == 0
    while (more := linked | (laplacian[linked] != 0).any(0)).sum() > linked.sum():
        linked = more
    level = np.full(len(names), np.nan)
    level[linked] = np.linalg.lstsq(laplacian[np.ix_(linked, linked)], gain[linked], rcond=None)[0]
    rows = [(q, float(100 * np.exp(level[i] - level[0])) if linked[i] else None, int(laplacian[i, i]))
            for q, i in place.items()]
    return cleaned.sparkSession.createDataFrame(rows, "quarter_start date, price_index double, pairs long")


def repeat_sales_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How prices moved from quarter to quarter, comparing each parcel only with itself."""
    return price_index_of(clean_sales(read_table(spark, base_dir, "property_sales")))


def property_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with each known fault in the raw sales and in the table that the cleaning job writes."""
    flag = F.col("sold_as_vacant")

    def faults(df: DataFrame, address: Column, no_city: Column, key: list[Column]) -> DataFrame:
        counts = {"rows": F.count("*"), "no_address": F.count_if(address.isNull()), "no_city": F.count_if(no_city),
                  "short_flag": F.count_if(flag.isin("Y", "N")),
                  "other_flag": F.count_if(~flag.isin("Yes", "No", "Y", "N")),
                  "repeated_entries": F.count("*") - F.count_distinct(F.struct(*key))}
        return df.agg(*[value.alias(name) for name, value in counts.items()]).unpivot(
            [], list(counts), "check_name", "rows")

    address, house = F.col("property_address"), F.col("house_address")
    before = faults(read_table(spark, base_dir, "property_sales"), address, ~F.contains(address, F.lit(",")), duplicate_key())
    after = faults(clean_property_sales(spark, base_dir), house, house.isNotNull() & F.col("city_address").isNull(),
                   [F.col(c) for c in ("parcel_id", "sale_price", "sale_date_converted", "legal_reference")])
    return before.withColumnRenamed("rows", "rows_before").join(after.withColumnRenamed("rows", "rows_after"), "check_name")


PROPERTY_CLEANING_AUDIT_SQL = _CLEANED_SQL + """, faults AS (
  SELECT 'rows' AS check_name, (SELECT count(*) FROM property_sales) AS rows_before, (SELECT count(*) FROM cleaned) AS rows_after
  UNION ALL SELECT 'no_address', (SELECT count(*) FROM property_sales WHERE property_address IS NULL),
                   (SELECT count(*) FROM cleaned WHERE house_address IS NULL)
  UNION ALL SELECT 'no_city', (SELECT count(*) FROM property_sales WHERE NOT contains(property_address, ',')),
                   (SELECT count(*) FROM cleaned WHERE house_address IS NOT NULL AND city_address IS NULL)
  UNION ALL SELECT 'short_flag', (SELECT count(*) FROM property_sales WHERE sold_as_vacant IN ('Y', 'N')),
                   (SELECT count(*) FROM cleaned WHERE sold_as_vacant IN ('Y', 'N'))
  UNION ALL SELECT 'other_flag', (SELECT count(*) FROM property_sales WHERE sold_as_vacant NOT IN ('Yes', 'No', 'Y', 'N')),
                   (SELECT count(*) FROM cleaned WHERE sold_as_vacant NOT IN ('Yes', 'No', 'Y', 'N'))
  UNION ALL SELECT 'repeated_entries',
    (SELECT count(*) FROM property_sales) - (SELECT count(*) FROM (
       SELECT DISTINCT parcel_id, sale_price, CAST(sale_date AS DATE), legal_reference FROM property_sales)),
    (SELECT count(*) FROM cleaned) - (SELECT count(*) FROM (
       SELECT DISTINCT parcel_id, sale_price, sale_date_converted, legal_reference FROM cleaned)))
SELECT * FROM faults
"""
