"""Column expressions that recode survey values: flags, bands, keys and text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column, yes=1, no=0) -> Column:
    """A two-way conditional: ``yes`` where the condition holds, ``no`` where it
    fails, and null where the condition itself is null."""
    return F.when(condition, F.lit(yes)).when(~condition, F.lit(no))


def bands(
    value: ColumnOrName,
    rules: Sequence[tuple[str, object, object]],
    default: str | None = None,
) -> Column:
    """Label a value with the first matching band.

    ``rules`` is a list of ``(label, lower, upper)`` with inclusive bounds;
    ``None`` for a bound leaves that side open.  A value matching no rule gets
    ``default``; a null value always gives null.
    """
    v = _col(value)
    expr = None
    for label, lower, upper in rules:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (v >= F.lit(lower))
        if upper is not None:
            cond = cond & (v <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is not None:
        expr = expr.when(v.isNotNull(), F.lit(default))
    return expr


def level_order(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Position (from 1) of a value among ordered category levels; null when the
    value is null or not one of the levels."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), _col(value))
    return F.when(pos > 0, pos.cast("int"))


def county_key(state: ColumnOrName, county: ColumnOrName) -> Column:
    """Five-digit county key ``state * 1000 + county``; null when either code is
    null or the county is 0 (not identifiable)."""
    s, c = _col(state), _col(county)
    return F.when(c != 0, (s * 1000 + c).cast("int"))


def padded_key(key: ColumnOrName, width: int = 5) -> Column:
    """An integer key as zero-padded text, e.g. 6001 as ``'06001'``."""
    return F.lpad(_col(key).cast("string"), width, "0")


def remove_all(text: ColumnOrName, pattern: str) -> Column:
    """Remove every match of a regular expression."""
    return F.regexp_replace(_col(text), pattern, "")


def percent_text(share: ColumnOrName, digits: int = 2) -> Column:
    """A share as percent text with a fixed number of decimals, e.g. ``'12.50%'``."""
    return F.concat(F.format_number(_col(share) * 100, digits), F.lit("%"))


def whole_number(text: ColumnOrName, to: str = "int") -> Column:
    """Text holding a whole number (optional sign, digits, leading zeros
    allowed) as ``to``; anything else, or an overflow, gives null."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(to))


def decimal_number(text: ColumnOrName) -> Column:
    """Text holding a plain decimal number as a double; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), t.try_cast("double"))


def missing_marker(text: ColumnOrName, markers: Sequence[str] = ("", "NA")) -> Column:
    """Trimmed text, or null when it is null or one of the missing markers."""
    t = F.trim(_col(text))
    return F.when(t.isNotNull() & ~t.isin(*markers), t)
