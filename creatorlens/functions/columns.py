"""Column expressions: safe arithmetic, clipping, time differences and payload parsing.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

VIDEO_ID_PATTERN = r"^[A-Za-z0-9_-]{11}\z"
DIGITS_PATTERN = r"^[0-9]+\z"

# ISO-8601 duration with optional day, hour, minute and second parts; seconds
# may be fractional.  Year, month and week forms do not match.
_DURATION_PATTERN = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b as double, NULL when b is zero or either side is NULL."""
    return F.try_divide(col_or(a).cast("double"), col_or(b).cast("double"))


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to [lo, hi] keeping NULL as NULL (``least``/``greatest`` would skip NULL)."""
    c = col_or(c)
    out = c
    if lo is not None and hi is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)
    elif lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)
    elif hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(c)
    return out


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in days (microseconds / 86,400,000,000)."""
    return (F.unix_micros(col_or(later)) - F.unix_micros(col_or(earlier))).cast("double") / float(
        MICROS_PER_DAY
    )


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(col_or(later)) - F.unix_micros(col_or(earlier))


def digits_to_long(c: str | Column) -> Column:
    """A counter given as a digit string, as long; NULL when absent or not digits."""
    c = col_or(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("long"))


def is_digit_string(c: str | Column) -> Column:
    return col_or(c).rlike(DIGITS_PATTERN)


# One character of white space in the Unicode sense: ASCII white space, the
# Unicode separators, the information separators 0x1c-0x1f and NEL.
WS_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space in the Unicode sense (tabs included)."""
    return F.regexp_replace(col_or(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def iso_duration_valid(c: str | Column) -> Column:
    c = col_or(c)
    return c.rlike(_DURATION_PATTERN) & (c != F.lit("P")) & ~c.endswith("T")


def iso_duration_seconds(c: str | Column) -> Column:
    """ISO-8601 duration text -> seconds (a day is 86,400 s); NULL when not valid."""
    c = col_or(c)

    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(c, _DURATION_PATTERN, i), F.lit("")).try_cast("double"), F.lit(0.0))

    total = part(1) * 86400.0 + part(2) * 3600.0 + part(3) * 60.0 + part(4)
    return F.when(iso_duration_valid(c), total)


def iso_instant(c: str | Column) -> Column:
    """ISO-8601 instant text -> timestamp; a bare date is midnight UTC; NULL when unparsable.

    Accepts ``YYYY-MM-DD``, ``YYYY-MM-DDTHH:MM:SS[.fraction](Z|+HH:MM)``.
    """
    c = F.trim(col_or(c))
    date_only = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    full = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return (
        F.when(date_only, F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
        .when(full, c.try_cast("timestamp"))
    )


def valid_video_id(c: str | Column) -> Column:
    return F.coalesce(col_or(c).rlike(VIDEO_ID_PATTERN), F.lit(False))


def null_to(c: str | Column, value) -> Column:
    return F.coalesce(col_or(c), F.lit(value))
