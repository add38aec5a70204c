"""Timestamp parsing and UTC bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with a mandatory offset: date, 'T' or space, time with up to six
# fractional digits, then 'Z' or +hh:mm / -hh:mm (also +hhmm and +hh).
ISO_8601_WITH_OFFSET = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)$"
)


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with an offset as a UTC instant; anything else is null."""
    return F.when(F.regexp_like(text, F.lit(ISO_8601_WITH_OFFSET)),
                  F.try_to_timestamp(F.regexp_replace(text, " ", "T")))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


# Zone names feeds use in RFC-822 dates, as numeric offsets.
RFC822_ZONES = {
    "GMT": "+0000", "UT": "+0000", "UTC": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700",
}


def rfc822_timestamp(text: Column) -> Column:
    """RFC-822 feed dates ('Tue, 03 Mar 2026 10:05:00 GMT', '+0200', 'EST') as UTC.

    The weekday is optional and ignored; named zones become numeric offsets,
    so one pattern (with or without seconds) reads every form.
    """
    body = F.regexp_replace(F.trim(text), r"^[A-Za-z]{3},\s*", "")
    body = F.regexp_replace(body, r"\s+", " ")
    # Single-digit days are padded so one pattern fits both.
    body = F.regexp_replace(body, r"^(\d) ", "0$1 ")
    for name, offset in RFC822_ZONES.items():
        body = F.regexp_replace(body, f" {name}$", f" {offset}")
    return F.coalesce(
        F.try_to_timestamp(body, F.lit("dd MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(body, F.lit("dd MMM yyyy HH:mm Z")),
    )


def whole_seconds(ts: Column) -> Column:
    """Cut a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))
