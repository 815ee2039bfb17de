"""Column expressions shared by the reports.

All are built from Spark SQL built-ins so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(x: Column, y: Column) -> Column:
    """Exact integer quotient ``x div y`` of two non-negative whole numbers."""
    a = x.cast("decimal(38,0)")
    b = y.cast("decimal(38,0)")
    return ((a - a % b) / b).cast("long")


def ratio_units(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half-up to ``scale`` decimals, as a whole number of
    ``10**-scale`` units; null when ``den`` is 0. Inputs must be >= 0.

    Computed as ``(2*num*10**scale + den) div (2*den)`` in exact decimal
    arithmetic, so ties round the same way on every engine.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    k = F.lit(2 * 10 ** scale).cast("decimal(38,0)")
    return F.when(d != 0, int_div(n * k + d, d * 2))


def units_to_decimal(units: Column, scale: int, precision: int = 20) -> Column:
    """Turn a whole number of ``10**-scale`` units into decimal(precision, scale)."""
    return (units.cast(f"decimal({precision},0)")
            / F.lit(10 ** scale).cast(f"decimal({precision},0)")
            ).cast(f"decimal({precision},{scale})")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps)."""
    return F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def utc_hour(at: Column) -> Column:
    """The UTC hour that ``at`` lies in, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(at) / 3_600_000_000) * 3600)


def hms(start: Column, end: Column) -> Column:
    """Elapsed whole seconds as ``HH:MM:SS`` (hours at least two digits);
    null when either end is null."""
    secs = F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")
    return F.when(
        start.isNotNull() & end.isNotNull(),
        F.format_string("%02d:%02d:%02d",
                        F.floor(secs / 3600).cast("long"),
                        F.floor((secs % 3600) / 60).cast("long"),
                        (secs % 60)))


def ci_equal(col: Column, value: str) -> Column:
    """Case-insensitive comparison with a constant."""
    return F.lower(col) == F.lit(value.lower())


# A single-quoted literal, with an optional N prefix; '' inside belongs to it.
QUOTED_LITERAL = r"[Nn]?'[^']*(?:''[^']*)*'"
# A run of digits that does not continue a word (letter, digit or underscore).
NUMBER_LITERAL = r"(?<![\p{L}0-9_])[0-9]+"


def fingerprint(text: Column) -> Column:
    """Normalise query text so that texts differing only in literals, case and
    white space share one fingerprint."""
    no_strings = F.regexp_replace(text, QUOTED_LITERAL, "?")
    no_numbers = F.regexp_replace(no_strings, NUMBER_LITERAL, "?")
    spaced = F.regexp_replace(F.lower(no_numbers), r"\s+", " ")
    return F.trim(spaced)
