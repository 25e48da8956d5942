"""Filters, joins, grouped aggregates and set operations.

All operators are DataFrame -> DataFrame and stay declarative, so Catalyst
prunes columns, pushes filters to the scan and plans the joins.  Grouped
aggregates run as partial (map-side) plus final aggregation, which keeps a
hot key from landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of either side in one cell of a key's pairs.
OUTER_ROWS, INNER_ROWS = 5_000, 250


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# ---------------------------------------------------------------- filters

def not_in_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is not null and equals none of ``values``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def parity(df: DataFrame, col: str, odd: bool = True) -> DataFrame:
    """Rows with odd (remainder not zero, so negatives count) or even ``col``."""
    rem = F.col(col) % 2
    return df.filter(rem != 0 if odd else rem == 0)


def at_most_half_count(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` <= floor(row count / 2), via one scalar subquery."""
    half = df.select(F.floor(F.count(F.lit(1)) / 2).alias("half")).scalar()
    return df.filter(F.col(key) <= half)


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the overall maximum (all ties)."""
    return df.filter(F.col(col) == df.select(F.max(col)).scalar())


def key_tail(df: DataFrame, key: str, n: int = 1) -> DataFrame:
    """Rows with ``key > max(key) - n``: by key arithmetic, so gaps give fewer rows."""
    return df.filter(F.col(key) > df.select(F.max(key) - F.lit(n)).scalar())


def repeat_rows(df: DataFrame, times: int = 2) -> DataFrame:
    """Each row ``times`` times (a UNION ALL of the input with itself, one scan)."""
    copy = "__copy"
    return (df.withColumn(copy, F.explode(F.sequence(F.lit(1), F.lit(times))))
            .drop(copy))


def split_by_null(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``col`` is null, rows where it is not): together the whole input."""
    return df.filter(F.col(col).isNull()), df.filter(F.col(col).isNotNull())


# ---------------------------------------------------------------- aggregates

def count_by(df: DataFrame, keys: str | Sequence[str], alias: str = "cnt",
             order: bool = True) -> DataFrame:
    """Rows per key value (null is one group), largest first then key ascending."""
    ks = _keys(keys)
    out = df.groupBy(*ks).agg(F.count(F.lit(1)).alias(alias))
    if order:
        out = out.orderBy(F.col(alias).desc(), *[F.col(k).asc_nulls_first() for k in ks])
    return out


def small_groups(df: DataFrame, keys: str | Sequence[str], n: int,
                 alias: str = "cnt") -> DataFrame:
    """Key values with fewer than ``n`` rows."""
    return count_by(df, keys, alias, order=False).filter(F.col(alias) < n)


def duplicate_groups(df: DataFrame, keys: Sequence[Column | str],
                     alias: str = "cnt") -> DataFrame:
    """Key tuples held by more than one row, with their row count (null equals null)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
            .filter(F.col(alias) > 1))


def exact_sum_by(df: DataFrame, keys: str | Sequence[str], col: str,
                 alias: str) -> DataFrame:
    """Sum per key as decimal(38,0): exact, no long overflow; null when all null."""
    return df.groupBy(*_keys(keys)).agg(
        F.sum(F.col(col).cast("decimal(38,0)")).cast("decimal(38,0)").alias(alias))


def value_census(df: DataFrame, col: Column, value_alias: str = "value",
                 count_alias: str = "cnt") -> DataFrame:
    """Each distinct value (null included) with ``count(value)``: 0 for the null group."""
    return (df.select(col.alias(value_alias)).groupBy(value_alias)
            .agg(F.count(value_alias).alias(count_alias))
            .orderBy(F.col(count_alias).asc(), F.col(value_alias).asc_nulls_first()))


# ---------------------------------------------------------------- joins

def group_argmax_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their ``group`` (all ties kept).

    The per-group maxima come from a partial aggregate and are joined back on
    (group, value); the maxima table has one row per group, so AQE turns the
    join into a broadcast when it is small and otherwise keeps a shuffle join
    with skewed partitions split.  A window over the group would instead put a
    hot group on one task.
    """
    maxima = (df.filter(F.col(group).isNotNull())
              .groupBy(group).agg(F.max(value).alias("__max")))
    return (df.join(maxima, (df[group] == maxima[group]) & (df[value] == maxima["__max"]),
                    "left_semi"))


def max_value_matches(df: DataFrame, group: str, groups: Sequence[str], value: str,
                      out_cols: Sequence[str]) -> DataFrame:
    """Distinct ``out_cols`` of all rows whose ``value`` equals the maximum of any
    listed group.  The maxima are at most ``len(groups)`` rows, so they are
    broadcast."""
    maxima = (df.filter(F.col(group).isin(list(groups))).groupBy(group)
              .agg(F.max(value).alias("__max")).select("__max"))
    return (df.join(F.broadcast(maxima), df[value] == maxima["__max"], "left_semi")
            .select(*out_cols).distinct())


def pairs_by_key(outer: DataFrame, inner: DataFrame, key: str) -> DataFrame:
    """Every row of ``outer`` with every row of ``inner`` of the same non-null ``key``.

    For keys with so many rows that pairs far outnumber them.  A key's pairs are a grid
    of ``OUTER_ROWS`` by ``INNER_ROWS`` cells, dealt over all tasks.  Within a cell each outer row
    comes with all inner rows in the same order, so written columns hold long runs
    and short repeated sequences, which take little space."""
    session = outer.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    grid = outer.groupBy(key).agg(F.ceil(F.count("*") / OUTER_ROWS).cast("int").alias("__down")).join(
        inner.groupBy(key).agg(F.ceil(F.count("*") / INNER_ROWS).cast("int").alias("__across")), key)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one of their own side's parts each, once for every part of the other side."""
        cells = df.join(grid, key).select(
            *df.columns, F.pmod(F.xxhash64(*df.columns), F.col(own)).cast("int").alias(f"{own}_at"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_at"))
        # A fixed number of tasks: by size alone, few input rows with many pairs would share one.
        return cells.repartition(tasks, *on)

    on = [key, "__down_at", "__across_at"]
    pairs = dealt(outer, "__down", "__across").join(dealt(inner, "__across", "__down").hint("merge"), on)
    return pairs.drop("__down_at", "__across_at")


def pairs_with_equal(df: DataFrame, value: str, key: str,
                     cols: Sequence[str], partner: str = "partner_id") -> DataFrame:
    """One row per ordered pair of different rows with equal non-null ``value``."""
    some = df.filter(F.col(value).isNotNull())
    a = some.select(*dict.fromkeys([key, value, *cols]))
    b = some.select(F.col(key).alias(partner), value)
    return pairs_by_key(a, b, value).filter(F.col(key) != F.col(partner)).select(*cols, partner)


def without_match(left: DataFrame, right: DataFrame, left_key: str,
                  right_key: str) -> DataFrame:
    """Left rows whose key equals no right key (anti join, nulls never match)."""
    return left.join(right, left[left_key] == right[right_key], "left_anti")
