"""Elapsed-time strings (``H:MM:SS``) to milliseconds and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more hour digits, then minutes and seconds 00-59; nothing else.
CLOCK_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"


def parse_clock_ms(text: Column) -> Column:
    """``H:MM:SS`` as milliseconds; NULL for NULL or malformed input."""
    hours = F.regexp_extract(text, CLOCK_PATTERN, 1)
    minutes = F.regexp_extract(text, CLOCK_PATTERN, 2)
    seconds = F.regexp_extract(text, CLOCK_PATTERN, 3)
    total = F.try_multiply(
        F.try_add(F.try_multiply(hours.try_cast("bigint"), F.lit(3600)),
                  minutes.cast("bigint") * 60 + seconds.cast("bigint")),
        F.lit(1000))
    return F.when(text.rlike(CLOCK_PATTERN), total)


def format_clock(ms: Column) -> Column:
    """Milliseconds as ``H:MM:SS`` with unpadded hours (whole seconds)."""
    secs = F.floor(ms / 1000).cast("bigint")
    return F.format_string(
        "%d:%02d:%02d", F.floor(secs / 3600).cast("bigint"),
        F.floor(secs % 3600 / 60).cast("bigint"), (secs % 60).cast("bigint"))
