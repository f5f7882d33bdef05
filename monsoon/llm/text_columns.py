"""Column expressions on whole texts that stay cheap per character."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def whole_text() -> Column:
    """The column ``text``, with null as the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def without_white_space(text: Column) -> Column:
    """The text without blanks, tabs and line ends.

    A replacement for each character searches bytes; ``translate`` would build a string for each one.
    """
    return reduce(lambda rest, c: F.replace(rest, F.lit(c), F.lit("")), WHITE_SPACE, text)
