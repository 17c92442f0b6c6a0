"""Epoch-second columns rendered as UTC text and back, and batch-day bounds.

All rules are UTC. Text uses the fixed pattern below, which sorts like the
instant it names for four-digit years.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from spokeline.schema import SECONDS_PER_DAY

# Text form of an instant: four-digit year, zero-padded fields, UTC.
EPOCH_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The same pattern as a regular expression, for exact-match checks.
EPOCH_TEXT_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def format_epoch(c: Column | str) -> Column:
    """Epoch seconds -> 'yyyy-MM-dd HH:mm:ss' in the (UTC) session zone; null stays null."""
    return F.from_unixtime(F.col(c) if isinstance(c, str) else c, EPOCH_TEXT_PATTERN)


def parse_epoch(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' UTC text -> epoch seconds; null for any other text.

    Never raises: text that does not match the pattern exactly gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    ts = F.try_to_timestamp(c, F.lit(EPOCH_TEXT_PATTERN))
    return F.when(c.rlike(EPOCH_TEXT_REGEX), F.unix_seconds(ts))


def day_start(d: Column | str) -> Column:
    """Epoch seconds of a date's UTC midnight (independent of the session zone)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.unix_date(d).cast("bigint") * F.lit(SECONDS_PER_DAY)


def date_parts(d: Column | str) -> list[Column]:
    """Zero-padded year, month and day text of a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    ]


def date_from_parts(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Rebuild the batch date from zero-padded partition text."""
    return F.to_date(F.concat_ws("-", F.col(year), F.col(month), F.col(day)))
