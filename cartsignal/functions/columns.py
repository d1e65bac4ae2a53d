"""Built-in column expressions used across the library.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action codes of the event log, in code order.
ACTIONS: tuple[tuple[str, int], ...] = (
    ("view", 1),
    ("cart", 2),
    ("uncart", 3),
    ("order", 4),
    ("follow", 5),
    ("click", 6),
)
ORDER = 4
ACTION_CODE = dict(ACTIONS)

# Dayparts by hour of the event, both ends inclusive; the evening part wraps
# past midnight (19-23 and 00-01).
DAYPARTS: tuple[tuple[str, int, int], ...] = (
    ("p0208", 2, 8),
    ("p0912", 9, 12),
    ("p1318", 13, 18),
    ("p1901", 19, 1),
)

# Age band text of the user file and its ordinal code; '-1' marks an unknown age.
AGE_BANDS: tuple[tuple[str, int], ...] = (
    ("15岁以下", 1),
    ("16-25岁", 2),
    ("26-35岁", 3),
    ("36-45岁", 4),
    ("46-55岁", 5),
    ("56岁以上", 6),
    ("-1", -1),
)

WEEKDAYS = tuple(range(7))  # 0 = Sunday ... 6 = Saturday


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``'YYYY-MM-DD HH:MM:SS'`` text, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def daypart(ts: str | Column) -> Column:
    """Daypart name of a timestamp (see ``DAYPARTS``)."""
    h = F.hour(col(ts))
    expr = None
    for name, lo, hi in DAYPARTS:
        cond = h.between(lo, hi) if lo <= hi else (h >= lo) | (h <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def daypart_number(ts: str | Column) -> Column:
    """Place of a timestamp's daypart in ``DAYPARTS``, from 0: the hour is taken once and looked up."""
    hours = [next(i for i, (_, lo, hi) in enumerate(DAYPARTS) if (lo <= h <= hi if lo <= hi else h >= lo or h <= hi)) for h in range(24)]
    return F.get(F.lit(hours), F.hour(col(ts)))


def weekday(ts: str | Column) -> Column:
    """Day of week, 0 = Sunday to 6 = Saturday."""
    return F.dayofweek(col(ts)) - 1


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def named(column: str, name: str) -> str:
    """SQL text of a column under another name.

    Tables of a thousand columns are selected by text: each call on a ``Column`` is a round trip to the JVM, which adds up to minutes.
    """
    return f"`{column}` AS `{name}`"


def named_ratio(num: str, den: str, name: str) -> str:
    """SQL text of :func:`ratio` of two columns, with its name."""
    return f"try_divide(double(`{num}`), double(`{den}`)) AS `{name}`"


def parse_iso_date(text: str | Column) -> Column:
    """Date from text that is exactly a valid ``yyyy-MM-dd`` calendar date, else NULL.

    Blank text, other layouts and impossible dates such as ``2016-02-30`` or
    ``0000-00-00`` give NULL instead of failing the job.
    """
    t = col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def age_code(age: str | Column) -> Column:
    """Ordinal code of an age band text, ignoring white space of any kind around it; NULL for anything else."""
    t = F.regexp_replace(col(age), r"(?U)^\s+|\s+$", "")
    expr = None
    for band, code in AGE_BANDS:
        expr = F.when(t == band, F.lit(code)) if expr is None else expr.when(t == band, F.lit(code))
    return expr.cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamp_ntz), as a long."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def monday_of(ts: str | Column) -> Column:
    """The Monday on or before the calendar date of ``ts``."""
    return F.trunc(F.to_date(col(ts)), "week")


def count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond`` (NULL counts as false); 0 for an empty group."""
    return F.count(F.when(cond, F.lit(1)))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(ts: str | Column) -> Column:
    """A ``timestamp`` instant reading the wall-clock ``timestamp_ntz`` as UTC (no session time zone involved).

    Structured Streaming's event-time features need instants; converting through
    epoch microseconds keeps hours and days aligned with the wall clock.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(_EPOCH_NTZ), col(ts)))


def instant_to_ntz(t: str | Column) -> Column:
    """Inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(t)), ntz(_EPOCH_NTZ))
