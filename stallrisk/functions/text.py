"""Text normalisation and parsing expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import recipe

# Unicode white space (tabs, no-break spaces, ideographic spaces...).
_WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer with optional sign and surrounding white space.
INTEGER_PATTERN = r"(?U)^\s*[+-]?[0-9]+\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; inner spaces and case are kept."""
    c = F.trim(col_of(c))  # spaces alone go much faster, and rarely leave anything to strip
    clean = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(_WHITE_SPACE)))


def norm_text(c: str | Column, null_token: str | None = recipe.NULL_TOKEN) -> Column:
    """Upper-case and strip; missing text becomes ``null_token`` (kept null if None)."""
    out = F.upper(strip_ws(col_of(c)))
    return out if null_token is None else F.coalesce(out, F.lit(null_token))


def map_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    c = col_of(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def lookup_or_null(c: str | Column, mapping: dict[str, str]) -> Column:
    """The mapped value, or null when ``c`` is not a key of ``mapping``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, col_of(c))


def parse_decimal(c: str | Column) -> Column:
    """Stripped text that is a plain decimal number, as a double; otherwise null.

    A bare ``try_cast`` would accept ``5d`` and ``nan``, so the text is checked
    against the pattern first.
    """
    s = strip_ws(col_of(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_flag(c: str | Column, true_tokens=recipe.TRUE_TOKENS) -> Column:
    """1 when the normalised answer is a yes token, else 0 (missing is 0)."""
    return F.when(norm_text(c).isin(list(true_tokens)), F.lit(1)).otherwise(F.lit(0))


def month_ordinal(c: str | Column) -> Column:
    """Calendar position 1..12 of an exact upper-case Spanish month name, else 0."""
    months = F.array(*[F.lit(m) for m in recipe.MONTHS])
    return F.coalesce(F.array_position(months, col_of(c)).cast("int"), F.lit(0))


def utc_date(c: str | Column) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / 86400).cast("int"))


def utc_month(c: str | Column) -> Column:
    """The UTC month of an instant as 'yyyy-MM'."""
    return F.substring(utc_date(c).cast("string"), 1, 7)


def md5_hex(prefix: str, c: str | Column) -> Column:
    """Lower-case hex MD5 of ``prefix`` followed by the decimal text of ``c``."""
    return F.md5(F.concat(F.lit(prefix), col_of(c).cast("string")))
