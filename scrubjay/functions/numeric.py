"""Numeric helpers: safe division, threshold flags, risk-feature formulas."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag_above(col: str | Column, threshold: float) -> Column:
    """1 when ``col > threshold``, 0 otherwise, and null when ``col`` is null."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None)).when(c > threshold, 1).otherwise(0).cast("int")


def body_mass_index(weight_kg: str | Column = "weight",
                    height_cm: str | Column = "height") -> Column:
    """kg / (cm/100)^2; null when either is null or the height is 0."""
    h = _c(height_cm) / 100.0
    return F.try_divide(_c(weight_kg), h * h)


def inverse_logit(eta: str | Column) -> Column:
    """1 / (1 + exp(-eta)), written so that large |eta| gives 0 or 1, never NaN."""
    e = _c(eta)
    return F.when(e >= 0, 1.0 / (1.0 + F.exp(-e))).otherwise(F.exp(e) / (1.0 + F.exp(e)))


def hash_fraction(*cols: str | Column, seed: int | Column = 0) -> Column:
    """A repeatable value in [0, 1) from the given columns and seed (a number,
    or an integer column for a seed that varies by row).

    Unlike ``rand(seed)`` it does not depend on partitioning or task order, so
    a recomputed partition draws the same numbers.
    """
    s = seed if isinstance(seed, Column) else F.lit(seed)
    h = F.xxhash64(s, *[_c(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def hash_pick(n: str | Column, *cols: str | Column, seed: int = 0) -> Column:
    """A repeatable integer in [0, n) from the given columns and seed."""
    bound = F.lit(n) if isinstance(n, int) else _c(n)
    return F.pmod(F.xxhash64(F.lit(seed), *[_c(c) for c in cols]), bound)


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """An Arrow column of number lists, all ``width`` long and without nulls, as a numpy matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)
