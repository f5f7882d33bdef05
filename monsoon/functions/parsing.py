"""Reading landed text: missing tokens, numbers and offset timestamps.

All functions return built-in Column expressions, so parsing runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" once surrounding white space is removed.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "None")

# A decimal number: optional sign, digits with optional fraction or a fraction
# alone, and an optional exponent. Anything else ("1d", "27,4", "1_0") is text.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date and time with a space or "T", then an optional +HH:MM / -HH:MM offset.
TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"([+-]([01][0-9]|2[0-3]):[0-5][0-9])?$"
)

# White space removed around landed texts: space, tab, line breaks, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space, tabs included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_missing_text(c: Column, trimmed: Column | None = None) -> Column:
    """True when a landed measure text is null or a missing token.

    ``trimmed`` may pass an already trimmed copy of ``c`` to avoid trimming twice.
    """
    t = trim_space(c) if trimmed is None else trimmed
    return c.isNull() | t.isin(*MISSING_TOKENS)


def is_non_numeric_text(c: Column, trimmed: Column | None = None) -> Column:
    """True when a text is present but is not a decimal number."""
    t = trim_space(c) if trimmed is None else trimmed
    return ~is_missing_text(c, t) & ~t.rlike(NUMBER_PATTERN)


def parse_number(c: Column, trimmed: Column | None = None) -> Column:
    """The value of a numeric text; null for missing or non-numeric text."""
    t = trim_space(c) if trimmed is None else trimmed
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """Stored NaN means missing."""
    return F.when(~F.isnan(c), c)


def parse_local_time(text: Column, local_offset_seconds: int, trimmed: Column | None = None) -> Column:
    """Parse a landed timestamp text into the local wall clock.

    A text without offset is UTC. The result is ``timestamp_ntz``; texts that do
    not name a real date and time give null. The computation does not depend on
    the session time zone. One pattern check validates the layout; the date and time are
    then read in one cast, and the offset's fields at fixed positions.
    """
    t = trim_space(text) if trimmed is None else trimmed

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    wall = F.substring(t, 1, 19).try_cast("timestamp_ntz")
    has_offset = F.length(t) == 25
    sign = F.when(F.substring(t, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(has_offset, sign * (part(21, 2) * 3600 + part(24, 2) * 60)).otherwise(F.lit(0))
    shift = F.lit(local_offset_seconds) - offset
    return F.when(t.rlike(TIME_PATTERN), F.timestamp_add("SECOND", shift, wall))


def local_epoch_micros(local_time: Column, local_offset_seconds: int) -> Column:
    """Microseconds since the epoch of the instant a local wall-clock time stands for."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, local_time) - F.lit(local_offset_seconds * 1_000_000)


def local_time_from_epoch_seconds(seconds: Column, local_offset_seconds: int) -> Column:
    """The local wall clock of an epoch-seconds instant, as ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds + F.lit(local_offset_seconds), epoch)


def local_midnight_instant_micros(day: Column, local_offset_seconds: int) -> Column:
    """Epoch microseconds of local midnight starting ``day``."""
    return local_epoch_micros(day.cast("timestamp_ntz"), local_offset_seconds)
