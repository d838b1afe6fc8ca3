"""Parsing measurement values out of series files, tool logs and timed runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A duration written as optional minutes then seconds: "95", "2m31", "03.846".
DURATION_PATTERN = r"^(?:([0-9]+)m)?([0-9]+(?:\.[0-9]+)?)$"

# A plain decimal number: digits with an optional fraction.
DECIMAL_PATTERN = r"^[0-9]+(?:\.[0-9]+)?$"

# Whole epoch seconds, optionally negative.
INTEGER_PATTERN = r"^-?[0-9]+$"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(raw) -> Column:
    """Seconds from text mixing '95' and '2m31' notation; null otherwise.

    Blanks around the value are trimmed first. The minutes part is optional.
    """
    t = F.trim(_col(raw))
    ok = t.rlike(DURATION_PATTERN)
    minutes = F.regexp_extract(t, DURATION_PATTERN, 1)
    seconds = F.regexp_extract(t, DURATION_PATTERN, 2)
    value = (
        F.when(minutes == "", F.lit(0.0)).otherwise(minutes.cast("double")) * 60
        + seconds.cast("double")
    )
    return F.when(ok, value)


# First and last second that a timestamp can hold.
TIMESTAMP_RANGE = (-62135596800, 253402300799)


def decimal_value(raw) -> Column:
    """A plain decimal number as a double, or null."""
    r = _col(raw)
    return F.when(r.rlike(DECIMAL_PATTERN), r.cast("double"))


def epoch_seconds(raw) -> Column:
    """A timestamp from text holding whole epoch seconds, or null; also null outside the years 1 to 9999."""
    seconds = F.when(_col(raw).rlike(INTEGER_PATTERN), _col(raw).try_cast("long"))
    return F.when(seconds.between(*TIMESTAMP_RANGE), F.timestamp_seconds(seconds))


def _after_first(text: Column, marker: str) -> Column:
    """The text after the first occurrence of ``marker``, or null if absent."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, F.substring(text, pos + F.lit(len(marker)), 1 << 30))


def raw_tool_value(tool, text) -> Column:
    """The text that holds a tool's measured value, or null when none matches.

    * linpack: the last blank-separated field once trailing white space
      (carriage returns included) is removed;
    * memsweep: the digits and dots after the first ``seconds: ``;
    * fio: the digits and dots after the first ``iops=`` and optional blanks;
    * wget: the first run of digits, ``h``, ``m`` and ``.`` between ``=`` and ``s``.
    """
    tool, text = _col(tool), _col(text)
    linpack = F.regexp_extract(text, r"(\S+)\s*\z", 1)
    memsweep = F.regexp_extract(_after_first(text, "seconds: "), r"^([0-9.]+)", 1)
    fio = F.regexp_extract(_after_first(text, "iops="), r"^[ \t]*([0-9.]+)", 1)
    wget = F.regexp_extract(text, r"=([0-9hm.]+)s", 1)
    raw = (
        F.when(tool == "linpack", linpack)
        .when(tool == "memsweep", memsweep)
        .when(tool == "fio", fio)
        .when(tool == "wget", wget)
    )
    return F.when(raw != "", raw)


def tool_value(tool, raw) -> Column:
    """Read a raw tool value: a plain decimal, or for wget also 'XmY' seconds."""
    tool, raw = _col(tool), _col(raw)
    return F.when(tool == "wget", duration_seconds(raw)).otherwise(decimal_value(raw))


def fio_metric(text) -> Column:
    """disk-random-read when the first line holding 'iops=' starts with 'read:'."""
    text = _col(text)
    line_head = F.regexp_extract(text, r"([^\n]*)iops=", 1)
    return F.when(line_head.rlike(r"^[ \t]*read:"), F.lit("disk-random-read")).otherwise(
        F.lit("disk-random-write")
    )


def tool_metric(tool, text) -> Column:
    """The series metric a tool's log feeds."""
    tool, text = _col(tool), _col(text)
    return (
        F.when(tool == "linpack", F.lit("cpu"))
        .when(tool == "memsweep", F.lit("mem"))
        .when(tool == "fio", fio_metric(text))
        .when(tool == "wget", F.lit("nginx"))
    )


def int_div(a, b) -> Column:
    """Integer division rounding toward zero, as SQL ``a div b``."""
    return F.call_function("div", _col(a), _col(b))


def elapsed_ms(start_ns, end_ns) -> Column:
    """(end - start) nanoseconds integer-divided by 1,000,000, toward zero."""
    return int_div(_col(end_ns) - _col(start_ns), F.lit(1000000))


def truncated_rate(megabytes, ms) -> Column:
    """MB/s truncated to three decimals: (MB·1,000,000 div ms) / 1000.

    Null when the size is unknown or no whole millisecond elapsed.
    """
    mb, ms = _col(megabytes), _col(ms)
    rate = int_div(mb.cast("long") * 1000000, ms) / 1000.0
    return F.when(mb.isNotNull() & (ms > 0), rate)
