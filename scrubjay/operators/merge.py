"""Keyed merges (upserts) and row-level change lists between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``target`` whose key is not in
    ``updates``: changed keys take the new row, new keys are inserted, others
    kept.  Applying the same updates twice gives the same table."""
    kept = target.join(updates.select(key), key, "left_anti")
    return updates.select(*target.columns).unionByName(kept)


def row_changes(new: DataFrame, old: DataFrame, key: str,
                columns: Sequence[str]) -> DataFrame:
    """Per key present in either table and differing: change = 'insert' (only in
    ``new``), 'delete' (only in ``old``) or 'update', and the names of the
    differing columns in table order (null equals null; empty for insert and
    delete)."""
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("__n"))
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("__o"))
    j = n.join(o, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c))
                              for c in columns]), lambda x: x.isNotNull())
    change = (F.when(F.col("__o").isNull(), "insert").when(F.col("__n").isNull(), "delete")
              .otherwise("update"))
    both = F.col("__n").isNotNull() & F.col("__o").isNotNull()
    out = j.select(key, change.alias("change"),
                   F.when(both, diffs).otherwise(F.array().cast("array<string>"))
                   .alias("changed_columns"))
    return out.filter((F.col("change") != "update") | (F.size("changed_columns") > 0))
