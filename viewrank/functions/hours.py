"""Column expressions for hour keys, dump file names and report locations.

Hours are ``TIMESTAMP_NTZ`` values holding UTC.  Every expression here avoids
the session time zone: keys are parsed field by field with
``try_make_timestamp_ntz`` and formatted from their zone-less
date fields, so a daylight-saving change in the session zone cannot move an
hour.  Invalid text gives null, never an error and never a default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.schemas import DEFAULT_REPORT_PREFIX



def interval_hours(n: int) -> Column:
    """A literal interval of ``n`` hours."""
    return F.expr(f"INTERVAL {int(n)} HOURS")


# A key is exactly yyyy-MM-dd-HH in ASCII digits; the 1-based positions of
# its year, month, day and hour fields.
_HOUR_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_HOUR_KEY_FIELDS = ((1, 4), (6, 2), (9, 2), (12, 2))
# A dump is named pageviews-yyyyMMdd-HH0000.gz for the end of its hour.
_DUMP_NAME_PATTERN = r"^pageviews-[0-9]{8}-[0-9]{2}0000\.gz\z"
_DUMP_NAME_FIELDS = ((11, 4), (15, 2), (17, 2), (20, 2))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hour_from_fields(text: Column, pattern: str, positions) -> Column:
    # One regex check of the fixed-width layout, then plain substrings.
    fields = [F.substring(text, pos, size).try_cast("int") for pos, size in positions]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*fields, F.lit(0), F.lit(0)))


def parse_hour_key(key: Column | str) -> Column:
    """``yyyy-MM-dd-HH`` text to an hour, or null unless it is a real UTC hour.

    Hour 24, February 30, one-digit fields, full-width digits, spaces and any
    trailing text all give null.
    """
    return _hour_from_fields(_col(key), _HOUR_KEY_PATTERN, _HOUR_KEY_FIELDS)


def _text(ts: Column) -> Column:
    # A zone-less timestamp cast to text is "yyyy-MM-dd HH:mm:ss" whatever the
    # session zone; date_format would render it through the session zone,
    # which moves hours that do not exist there.
    return ts.cast("string")


def format_hour_key(hour: Column | str) -> Column:
    """An hour as its ``yyyy-MM-dd-HH`` key."""
    text = _text(_col(hour))
    return F.concat(F.substring(text, 1, 10), F.lit("-"), F.substring(text, 12, 2))


def dump_file_hour(file_name: Column | str) -> Column:
    """The hour a dump file covers: the time in its name minus one hour.

    ``pageviews-20260301-000000.gz`` covers 2026-02-28 23:00; the shift rolls
    the day, month and year.  A name that is not a dump name gives null.
    """
    return _hour_from_fields(_col(file_name), _DUMP_NAME_PATTERN, _DUMP_NAME_FIELDS) - interval_hours(1)


def dump_file_key(file_name: Column | str) -> Column:
    """The ``yyyy-MM-dd-HH`` key of the hour a dump file covers.

    Evaluated for every view row, so it stays small and avoids timestamp
    formatting: for end hours 01 to 23 the key is the name's own digits with
    the hour less one; only an end hour of 00 goes back one calendar day.
    """
    name = _col(file_name)
    day = F.try_to_date(F.substring(name, 11, 8), "yyyyMMdd")
    end_hour = F.substring(name, 20, 2).try_cast("int")
    dash = F.lit("-")
    same_day = F.concat(
        F.substring(name, 11, 4), dash, F.substring(name, 15, 2), dash, F.substring(name, 17, 2), dash,
        F.lpad((end_hour - F.lit(1)).cast("string"), 2, "0"),
    )
    day_before = F.concat(F.date_sub(day, 1).cast("string"), F.lit("-23"))
    valid = name.rlike(_DUMP_NAME_PATTERN) & day.isNotNull() & (end_hour < 24)
    return F.when(valid, F.when(end_hour > 0, same_day).otherwise(day_before))


def dump_file_end(file_name: Column | str) -> Column:
    """The time in a dump file name, which is the end of its hour."""
    return _hour_from_fields(_col(file_name), _DUMP_NAME_PATTERN, _DUMP_NAME_FIELDS)


def dump_file_name(hour: Column | str) -> Column:
    """The name of the dump of an hour, taken from the hour plus one hour."""
    text = _text(_col(hour) + interval_hours(1))
    stamp = F.translate(F.substring(text, 1, 10), "-", "")
    return F.concat(F.lit("pageviews-"), stamp, F.lit("-"), F.substring(text, 12, 2), F.lit("0000.gz"))


def dump_dir_url(hour: Column | str, root: str) -> Column:
    """``root/yyyy/yyyy-MM`` of the hour plus one hour: the dump's directory."""
    text = _text(_col(hour) + interval_hours(1))
    return F.concat(F.lit(root.rstrip("/") + "/"), F.substring(text, 1, 4), F.lit("/"), F.substring(text, 1, 7))


def dump_url(hour: Column | str, root: str) -> Column:
    """Full location of the dump of an hour under ``root``."""
    return F.concat(dump_dir_url(hour, root), F.lit("/"), dump_file_name(hour))


def report_dir(
    bucket: Column | str,
    hour: Column | str,
    prefix: str = DEFAULT_REPORT_PREFIX,
    scheme: str = "s3a",
) -> Column:
    """``scheme://BUCKET/prefix/datetime=KEY``: the report directory of an hour.

    The hour is not shifted; the report is named for the start of its hour.
    """
    return F.concat(
        F.lit(f"{scheme}://"),
        _col(bucket),
        F.lit(f"/{prefix.strip('/')}/datetime="),
        format_hour_key(hour),
    )


def hour_floor(ts: Column | str) -> Column:
    """A zone-less timestamp cut down to its hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
