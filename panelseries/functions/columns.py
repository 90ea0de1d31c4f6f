"""Reusable column expressions.

Everything here composes built-in Spark functions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space: the ASCII
# controls tab, line feed, vertical tab, form feed, carriage return, the
# separators 0x1C-0x1F, space, NEL, no-break space, ogham space mark, the
# spaces U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(c: str | Column) -> Column:
    """Parse text written exactly ``YYYY-MM-DD`` as a date; anything else is null.

    Padding, other separators and impossible days (2021-02-30) all give null.
    """
    c = col_(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_strict_iso_date(c: str | Column) -> Column:
    return strict_iso_date(c).isNotNull()


def non_empty(c: str | Column) -> Column:
    """True when the value is present and has at least one character."""
    c = col_(c)
    return c.isNotNull() & (F.length(c) > 0)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(col_(c), f"^{ws}+|{ws}+$", "")


def split_tags(c: str | Column) -> Column:
    """Split comma-separated tag text into stripped tags.

    Null or empty text gives an empty list; empty items between commas are
    kept, so ``"a, b,,"`` gives ``["a", "b", "", ""]``.
    """
    c = col_(c)
    pieces = F.split(c, ",", -1)
    return (F.when(c.isNull() | (c == ""), F.array().cast("array<string>"))
            .otherwise(F.transform(pieces, strip_whitespace)))


def rounded_percent(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero, computed exactly.

    Integer arithmetic on decimals avoids the double rounding a floating
    quotient would bring.  Null when ``den`` is 0 or either side is null.
    """
    num, den = col_(num).cast("decimal(38,0)"), col_(den).cast("decimal(38,0)")
    scale = 100 * 10 ** digits
    a = F.abs(num) * F.lit(2 * scale).cast("decimal(38,0)") + F.abs(den)
    b = F.abs(den) * F.lit(2).cast("decimal(38,0)")
    whole = ((a - F.pmod(a, b)) / b).cast("long")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (sign * whole).cast("double") / F.lit(float(10 ** digits))
    return F.when(den != 0, value)


def percent(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double")) * F.lit(100.0)


def content_id(df: DataFrame, *names: str) -> Column:
    """Deterministic 24-hex-digit id from a document's stored fields.

    Identical documents share an id, and the id has the length of the ids
    already in the collections.  Timestamps count as microseconds since 1970,
    so the session's time zone plays no part.
    """
    fields = [F.unix_micros(n).alias(n) if df.schema[n].dataType.typeName() == "timestamp" else F.col(n) for n in names]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.substring(F.sha2(payload, 256), 1, 24)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / F.lit(86_400_000_000)).cast("int"))


def first_by(order_col: str | Column, *value_cols: str) -> Column:
    """Aggregate taking the values of the row with the smallest ``order_col``.

    A struct minimum is a plain aggregate, so Spark combines it map-side and a
    key holding most rows never lands whole in one task.
    """
    return F.min(F.struct(col_(order_col).alias("_order"), *[F.col(c) for c in value_cols]))


def last_by(order_col: str | Column, *value_cols: str) -> Column:
    """Aggregate taking the values of the row with the largest ``order_col``."""
    return F.max(F.struct(col_(order_col).alias("_order"), *[F.col(c) for c in value_cols]))
