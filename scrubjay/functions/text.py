"""Text helpers with the edge rules spelled out (Column -> Column, all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def concat_null_empty(*parts: str | Column) -> Column:
    """Concatenate, reading a null part as empty text (plain ``concat`` gives null)."""
    return F.concat(*[F.coalesce(_c(p), F.lit("")) for p in parts])


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first + ' ' + last`` with a missing part read as empty; not trimmed."""
    return concat_null_empty(first, F.lit(" "), last)


def length_without_trailing_blanks(col: str | Column) -> Column:
    """Character length ignoring trailing spaces; leading blanks count."""
    return F.length(F.rtrim(_c(col)))


def trim_side(col: str | Column, side: str = "right") -> Column:
    """Remove spaces (U+0020 only, tabs kept) from one side."""
    if side == "right":
        return F.rtrim(_c(col))
    if side == "left":
        return F.ltrim(_c(col))
    raise ValueError(f"side must be 'right' or 'left', not {side!r}")


def position_of(col: str | Column, needle: str) -> Column:
    """1-based position of the first ``needle``, case-sensitive; 0 when absent."""
    return F.instr(_c(col), needle)


def recode_exact(col: str | Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping`` (exact match), keep all others."""
    c = _c(col)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == F.lit(source), F.lit(target)) if out is None
               else out.when(c == F.lit(source), F.lit(target)))
    return c if out is None else out.otherwise(c)


# Spellings folded by the sold-as-vacant recode: single letters become words.
YES_NO_RECODE = {"Y": "Yes", "N": "No"}


def head_before_first(col: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_c(col), sep, 1)


def tail_after_first(col: str | Column, sep: str = ",") -> Column:
    """Everything after the first ``sep`` (blanks kept); null when there is none."""
    c = _c(col)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + len(sep), F.length(c)))


def part_from_right(col: str | Column, k: int, sep: str = ",") -> Column:
    """The k-th piece counted from the right (1 = last) of ``col`` split at ``sep``;
    null when there are fewer pieces.  Blanks around pieces are kept."""
    return F.try_element_at(F.split(_c(col), _regex_literal(sep)), F.lit(-k))


def part_from_left(col: str | Column, i: int, sep: str = ",") -> Column:
    """The i-th piece counted from the left (0 = first); null when absent."""
    return F.get(F.split(_c(col), _regex_literal(sep)), i)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
