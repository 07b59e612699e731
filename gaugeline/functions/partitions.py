"""The ``year``, ``month`` and ``day`` partition columns, and filters for partition pruning."""

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.times import to_utc

DATE_PARTITION_COLUMNS = ["year", "month", "day"]
DATE_PARTITION_PATTERN = r"year=(\d{4})/month=(\d\d)/day=(\d\d)"


def date_partition_values(timestamp: Column | str) -> dict[str, Column]:
    """Derive zero-padded partition columns from a timestamp, for use with ``withColumns``."""
    year = F.year(timestamp)
    # date_format is slow, so use it only for years that need padding or a sign.
    four_digit_year = F.when(year.between(1000, 9999), year.cast("string"))
    return {
        "year": four_digit_year.otherwise(F.date_format(timestamp, "yyyy")),
        "month": F.lpad(F.month(timestamp).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(timestamp).cast("string"), 2, "0"),
    }


def partition_date() -> Column:
    """Build a date from a row's partition columns."""
    return F.make_date(*(F.col(name).cast("int") for name in DATE_PARTITION_COLUMNS))


def date_partition_path(day: date) -> str:
    """Return a date's partition path relative to the table root. Paths sort chronologically."""
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


def folder_day(path: str) -> date | None:
    """Parse the date from a path's ``date_partition_path`` segment, or return None if absent."""
    match = re.search(DATE_PARTITION_PATTERN, path)
    return match and date(*map(int, match.groups()))


def row_partition_path(partition_by: Sequence[str]) -> Column:
    """Build a row's partition path. Partition values must be dates or numbers."""
    return F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in partition_by
        ),
    )


def in_year(year: int) -> Column:
    """Build a partition filter for one year."""
    return F.col("year") == f"{year:04}"


def on_day(day: date) -> Column:
    """Build a partition filter for one day."""
    return F.expr(
        f"year = '{day.year:04}' AND month = '{day.month:02}' AND day = '{day.day:02}'"
    )


def between_days(start: date | None = None, end: date | None = None) -> Column:
    """Build a partition filter from ``start`` to ``end`` inclusive. Both bounds are optional."""
    bounds = [_date_bound_sql(day, op) for day, op in ((start, ">"), (end, "<")) if day]
    return F.expr(" AND ".join(bounds) or "true")


def at_or_after(cutoff: datetime) -> Column:
    """Build a filter for readings at or after ``cutoff``, including future-dated ones.

    Spark cannot infer that readings are partitioned by event date, so a partition predicate is
    added explicitly. This keeps a short lookback from listing and scanning the full history.
    """
    cutoff = to_utc(cutoff)
    return between_days(cutoff.date()) & (F.col("event_timestamp") >= cutoff)


def _date_bound_sql(day: date, op: str) -> str:
    """Build an inclusive date bound from simple comparisons, for metastore and Parquet pushdown."""
    year = f"'{day.year:04}'"
    month = f"'{day.month:02}'"
    within_year = f"month {op} {month} OR month = {month} AND day {op}= '{day.day:02}'"
    return f"(year {op} {year} OR year = {year} AND ({within_year}))"
