"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation; nothing calls back into
Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
SECONDS_PER_DAY = 86_400

# Usage periods of the session reports: hour bands, both ends included.
USAGE_PERIODS: list[tuple[str, list[tuple[int, int]]]] = [
    ("peak", [(7, 10), (17, 20)]),
    ("shoulder", [(11, 16)]),
]
USAGE_PERIOD_DEFAULT = "off-peak"
USAGE_PERIOD_ORDER = ["peak", "shoulder", "off-peak"]

# Tariff periods of the pricing reports: hour bands, both ends included.
TARIFF_PERIODS: list[tuple[str, list[tuple[int, int]]]] = [
    ("Off-Peak", [(0, 6), (22, 23)]),
    ("Shoulder", [(7, 9), (14, 16)]),
    ("Peak", [(10, 13), (17, 21)]),
]
TARIFF_PERIOD_DEFAULT = "Off-Peak"
TARIFF_PERIOD_ORDER = ["Off-Peak", "Shoulder", "Peak"]

# Peak hours used when contrasting zone occupancy against all other hours.
PEAK_HOURS: list[tuple[int, int]] = [(7, 10), (17, 20)]

# Three-letter weekday labels, Monday first.
DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Unicode white space, as stripped from typed labels: ASCII space and
# controls, NEL, no-break space, the Unicode space separators, line and
# paragraph separators, and the file/group/record/unit separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; a null stays null (unlike ``least(greatest(..))``)."""
    x = col(x)
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def round_half_even(x: str | Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves to even, as binary floats do.

    Scales, rounds with ``rint`` and scales back, so 1.015 (stored just
    below 1.015) becomes 1.01 and 2.5 becomes 2.
    """
    x = col(x)
    if digits == 0:
        return F.rint(x)
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def band_label(hour: str | Column, bands: Sequence[tuple[str, Sequence[tuple[int, int]]]], default: str) -> Column:
    """Label an hour by the first band list containing it, else ``default``."""
    hour = col(hour)
    expr = None
    for label, ranges in bands:
        cond = None
        for lo, hi in ranges:
            c = hour.between(lo, hi)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def usage_period(hour: str | Column) -> Column:
    return band_label(hour, USAGE_PERIODS, USAGE_PERIOD_DEFAULT)


def tariff_period(hour: str | Column) -> Column:
    return band_label(hour, TARIFF_PERIODS, TARIFF_PERIOD_DEFAULT)


def in_bands(hour: str | Column, ranges: Sequence[tuple[int, int]]) -> Column:
    hour = col(hour)
    cond = None
    for lo, hi in ranges:
        c = hour.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return cond


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` with microsecond precision."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(MICROS_PER_HOUR)


# Calendar parts of an instant, always on the UTC clock whatever the session
# time zone is: they are computed from the epoch, not from a rendering.

def utc_unix_date(ts: str | Column) -> Column:
    return F.floor(F.unix_seconds(col(ts)) / F.lit(SECONDS_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    return F.date_from_unix_date(utc_unix_date(ts).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """Weekday with Monday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_unix_date(ts) + F.lit(3), F.lit(7)).cast("int")


def utc_week_start(ts: str | Column) -> Column:
    """Monday 00:00 UTC of the week containing ``ts``, as a timestamp."""
    days = utc_unix_date(ts) - utc_weekday(ts)
    return F.timestamp_seconds(days * F.lit(SECONDS_PER_DAY))


def utc_hour_key(ts: str | Column) -> Column:
    """``yyyy-MM-dd_HH`` of the UTC clock."""
    return F.concat(utc_date(ts).cast("string"), F.lit("_"), F.lpad(utc_hour(ts).cast("string"), 2, "0"))


def weekday0(d: str | Column) -> Column:
    """Weekday of a date or wall-clock timestamp with Monday = 0."""
    return F.weekday(col(d)).cast("int")


def is_weekend(day_of_week: str | Column) -> Column:
    return (col(day_of_week) >= 5).cast("int")


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """``num / den``; ``default`` for a zero or null divisor or a null input."""
    r = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default))


def nan_to_null(x: str | Column) -> Column:
    x = col(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation as an aggregate; null for n < 2 or a constant input."""
    x, y = col(x), col(y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def tariff_multiplier(util: str | Column, p) -> Column:
    """Surge/discount multiplier of a utilization; 1 when flat or missing.

    Both thresholds are inclusive and the multiplier jumps at each of them.
    """
    u = col(util)
    surge_lo, surge_hi = p.surge_range
    disc_lo, disc_hi = p.discount_range
    surge_frac = F.least((u - F.lit(p.surge_threshold)) / F.lit(1.0 - p.surge_threshold), F.lit(1.0))
    disc_frac = F.least((F.lit(p.discount_threshold) - u) / F.lit(p.discount_threshold), F.lit(1.0))
    return (
        F.when(u >= F.lit(p.surge_threshold), F.lit(surge_lo) + surge_frac * F.lit(surge_hi - surge_lo))
        .when(u <= F.lit(p.discount_threshold), F.lit(disc_hi) - disc_frac * F.lit(disc_hi - disc_lo))
        .otherwise(F.lit(1.0))
    )


def strip_label(s: str | Column) -> Column:
    """Remove leading and trailing Unicode white space and lower-case."""
    trimmed = F.regexp_replace(col(s), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.lower(trimmed)


def number_or_null(text: str | Column) -> Column:
    """A decimal number written as text, with white space around it allowed; anything else is null."""
    trimmed = F.regexp_replace(col(text), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.when(trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), trimmed.cast("double"))


def local_clock(ts: str | Column, zone: str | Column) -> Column:
    """An instant moved so that its UTC calendar parts are those of the clock in ``zone``.

    Daylight saving counts; a null or unknown zone name stands for UTC.
    """
    known = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), col(zone))
    return F.from_utc_timestamp(col(ts), F.coalesce(known, F.lit("UTC")))


def iso_year(day: str | Column) -> Column:
    """The year that a date's ISO week belongs to: that of the week's Thursday."""
    return F.year(F.date_add(col(day), F.lit(3) - F.weekday(col(day)))).cast("int")
