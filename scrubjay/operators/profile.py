"""Column profiles: exact quantiles, numeric summaries, column reports and
missing-value patterns.

Exact quantiles use histogram refinement instead of sorting or collecting a
column: each pass counts values per bin (a map-side aggregate over the whole
table, returning at most keys x targets x bins rows) and narrows every target
rank to one bin; once a bin holds few values, only those are fetched.  A
pass costs one scan, the driver never holds more than the bounded
histograms, and no task ever gathers a whole column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubjay.operators.ranking import running_totals

BINS = 1024
FETCH_LIMIT = 20000


def exact_quantiles(long_df: DataFrame, key: str, value: str,
                    probs: Sequence[float]) -> dict:
    """Linear-interpolation quantiles (position p*(n-1) from zero) of ``value``
    per ``key``: ``{key_value: {p: q or None}}``.  Nulls are ignored.

    The number of distinct keys must be small (columns of a table, models):
    one bounded histogram per key and target is handled on the driver.
    """
    vals = long_df.select(F.col(key).alias("k"), F.col(value).cast("double").alias("v")) \
        .filter(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.groupBy("k").agg(F.count("v").alias("n"), F.min("v").alias("lo"),
                                  F.max("v").alias("hi")).collect()
    spark: SparkSession = long_df.sparkSession
    # target id -> [key, rank, lo, hi, below, resolved value]
    targets: dict[int, list] = {}
    wanted: dict = {}
    for row in stats:
        n = row["n"]
        plan = {}
        for p in probs:
            h = p * (n - 1)
            r0 = int(math.floor(h))
            r1 = min(r0 + 1, n - 1)
            plan[p] = (h, r0, r1)
            for r in (r0, r1):
                if (row["k"], r) not in [(t[0], t[1]) for t in targets.values()]:
                    targets[len(targets)] = [row["k"], r, row["lo"], row["hi"], 0, None]
        wanted[row["k"]] = plan
    key_type = long_df.schema[key].dataType
    while True:
        active = {i: t for i, t in targets.items() if t[5] is None}
        for i, t in list(active.items()):
            if t[2] == t[3]:
                t[5] = t[2]
                del active[i]
        if not active:
            break
        ranges = spark.createDataFrame(
            [(i, t[0], float(t[2]), float(t[3])) for i, t in active.items()],
            T.StructType([T.StructField("tid", T.IntegerType()),
                          T.StructField("k", key_type),
                          T.StructField("lo", T.DoubleType()),
                          T.StructField("hi", T.DoubleType())]))
        inside = (vals.join(F.broadcast(ranges), "k")
                  .filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))))
        width = (F.col("hi") - F.col("lo")) / BINS
        binned = inside.withColumn(
            "b", F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(BINS - 1)))
        hist = binned.groupBy("tid", "b").agg(F.count(F.lit(1)).alias("c"),
                                              F.min("v").alias("bmin"),
                                              F.max("v").alias("bmax")).collect()
        by_target: dict[int, list] = {}
        for h in hist:
            by_target.setdefault(h["tid"], []).append(h)
        small = []
        for i, t in active.items():
            bins = sorted(by_target.get(i, []), key=lambda r: r["b"])
            total = sum(b["c"] for b in bins)
            if total <= FETCH_LIMIT:
                small.append(i)
                continue
            need = t[1] - t[4]
            acc = 0
            for b in bins:
                if acc + b["c"] > need:
                    t[2], t[3], t[4] = b["bmin"], b["bmax"], t[4] + acc
                    break
                acc += b["c"]
        if small:
            counts = (inside.filter(F.col("tid").isin(small))
                      .groupBy("tid", "v").agg(F.count(F.lit(1)).alias("c")).collect())
            per: dict[int, list] = {}
            for r in counts:
                per.setdefault(r["tid"], []).append((r["v"], r["c"]))
            for i in small:
                t = targets[i]
                need = t[1] - t[4]
                acc = 0
                for v, c in sorted(per.get(i, [])):
                    if acc + c > need:
                        t[5] = v
                        break
                    acc += c
    value_at = {(t[0], t[1]): t[5] for t in targets.values()}
    out: dict = {}
    for k, plan in wanted.items():
        out[k] = {}
        for p, (h, r0, r1) in plan.items():
            v0, v1 = value_at[(k, r0)], value_at[(k, r1)]
            out[k][p] = v0 + (h - r0) * (v1 - v0)
    return out


def numeric_summary(df: DataFrame, columns: Sequence[str], key_name: str = "column_name",
                    names: Sequence[str] = ("min_value", "q1", "median", "mean", "q3",
                                            "max_value", "nulls")) -> DataFrame:
    """One row per column: min, quartiles, mean, max over non-null values, and the
    null count.  NaN is read as null.  One aggregate pass for the simple
    statistics plus the quantile passes of :func:`exact_quantiles`."""
    spark = df.sparkSession

    def clean(c):
        col = F.col(c).cast("double")
        return F.when(~F.isnan(col), col)

    aggs = []
    for i, c in enumerate(columns):
        v = clean(c)
        aggs += [F.min(v).alias(f"mn{i}"), F.avg(v).alias(f"av{i}"), F.max(v).alias(f"mx{i}"),
                 F.count_if(v.isNull()).alias(f"nl{i}")]
    simple = df.agg(*aggs).first()
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), clean(c).alias("v")) for c in columns]))
    long_df = df.select(stack.alias("s")).select("s.k", "s.v")
    qs = exact_quantiles(long_df, "k", "v", (0.25, 0.5, 0.75))
    rows = []
    for i, c in enumerate(columns):
        q = qs.get(c, {})
        rows.append((c, simple[f"mn{i}"], q.get(0.25), q.get(0.5), simple[f"av{i}"],
                     q.get(0.75), simple[f"mx{i}"], int(simple[f"nl{i}"])))
    schema = T.StructType([T.StructField(key_name, T.StringType())] +
                          [T.StructField(n, T.DoubleType()) for n in names[:-1]] +
                          [T.StructField(names[-1], T.LongType())])
    return spark.createDataFrame(rows, schema)


def column_report(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark type name, null
    count and exact distinct non-null count.

    Values are turned into (column, text) pairs and counted with a two-level
    aggregate, so distinct counting of all columns shares one shuffle.
    """
    spark = df.sparkSession
    cols = df.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v"))
        for i, c in enumerate(cols)]))
    long_df = df.select(pairs.alias("p")).select("p.i", "p.v")
    per_value = long_df.filter(F.col("v").isNotNull()).groupBy("i", "v").agg(F.lit(1).alias("one"))
    distinct = {r["i"]: r["d"] for r in per_value.groupBy("i").agg(
        F.count(F.lit(1)).alias("d")).collect()}
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                     for i, c in enumerate(cols)]).first()
    rows = [(i + 1, c, df.schema[c].dataType.simpleString(), int(nulls[f"n{i}"]),
             int(distinct.get(i, 0))) for i, c in enumerate(cols)]
    schema = "position int, column_name string, data_type string, nulls bigint, distinct_values bigint"
    return spark.createDataFrame(rows, schema)


def missing_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per present/absent pattern over ``columns`` ('1' present, '0'
    null, in column order) with its row count and number of missing columns."""
    pattern = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return (df.select(pattern.alias("pattern"), missing.cast("int").alias("missing"))
            .groupBy("pattern").agg(F.count(F.lit(1)).alias("rows"), F.first("missing").alias("missing"))
            .select("pattern", "rows", "missing"))


def grouped_summary(df: DataFrame, key: str, value: str,
                    names: Sequence[str] = ("min_value", "q1", "median", "mean", "q3",
                                            "max_value", "nulls")) -> DataFrame:
    """Per value of ``key`` (few distinct keys, e.g. models): min, exact quartiles,
    mean and max of non-null ``value`` and its null count."""
    spark = df.sparkSession
    v = F.col(value).cast("double")
    v = F.when(~F.isnan(v), v)
    simple = df.groupBy(key).agg(F.min(v).alias("mn"), F.avg(v).alias("av"),
                                 F.max(v).alias("mx"), F.count_if(v.isNull()).alias("nl"))
    qs = exact_quantiles(df.select(key, v.alias("__v")), key, "__v", (0.25, 0.5, 0.75))
    rows = []
    for r in simple.collect():
        q = qs.get(r[key], {})
        rows.append((r[key], r["mn"], q.get(0.25), q.get(0.5), r["av"], q.get(0.75), r["mx"],
                     int(r["nl"])))
    schema = T.StructType([T.StructField(key, df.schema[key].dataType)] +
                          [T.StructField(n, T.DoubleType()) for n in names[:-1]] +
                          [T.StructField(names[-1], T.LongType())])
    return spark.createDataFrame(rows, schema)


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median): the exact median of ``value`` in each group, the mean of the middle two where
    their number is even; nulls don't count.

    Values are ranked across tasks, so a group may be larger than a task.  A ``group`` that is a
    struct may hold nulls."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("__n"))
    ranked = running_totals(counts, [group], value, ["__n"])
    totals = counts.groupBy(F.col(group).alias("__group")).agg(F.sum("__n").alias("__all"))
    up_to = F.col("cum___n")
    return (ranked.join(totals, F.col(group) == F.col("__group")).groupBy(group).agg(
        F.min(F.when(up_to * 2 >= F.col("__all"), F.col(value))).alias("__low"),
        F.min(F.when(up_to * 2 > F.col("__all"), F.col(value))).alias("__high"))
        .select(group, ((F.col("__low") + F.col("__high")) / 2).alias("median")))
