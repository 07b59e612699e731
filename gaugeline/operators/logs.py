"""Metrics and failure summaries from function logs. Matches are case-sensitive substrings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, floor_time
from gaugeline.plans.materialize import materialize_lookup, materialize

# Substrings matched by the log filters.
ERROR_TERM = "ERROR"
WRITE_PHRASE = "records written"

# Always masked: tokens containing a digit (numbers, timestamps, ids and paths) other than JSON
# keys and exception names, and hexadecimal ids that happen to have no digit. These vary between
# occurrences of the same message.
_MASK = "<*>"
_TOKEN_CHAR_PATTERN = r"[\w.:/+-]"
_EXCEPTION_PATTERN = (
    r"[A-Za-z_][\w.]*(?:Error|Exception|Failure|Fault|Timeout|Warning)\b"
)
_TOKEN_START_PATTERN = rf'(?:(?<!{_TOKEN_CHAR_PATTERN})(?!(?<="):)|(?<=":))'
_JSON_KEY_PATTERN = rf'{_TOKEN_CHAR_PATTERN}++"\s*:'
_VARIABLE_PATTERN = rf"(?U){_TOKEN_START_PATTERN}(?={_TOKEN_CHAR_PATTERN}*?\d)(?!{_EXCEPTION_PATTERN}|{_JSON_KEY_PATTERN}){_TOKEN_CHAR_PATTERN}*\w|\b[a-f]{{6,}}+\b"
# Quoted text may be masked, except JSON keys, sentences and exception names, which identify errors.
_SLOT_PATTERN = r"""(?U)"[^"\n]*+"(?:\s*:)?|(?<!\w)'[^'\n]*+'(?!\w)|<\*>"""
_PRESERVED_LITERAL_PATTERN = rf'^".*(?::$| )|^.{_EXCEPTION_PATTERN}'


def is_error(term: str = ERROR_TERM) -> Column:
    """Return whether a log entry's message contains the error term."""
    return F.col("message").contains(term)


def log_metrics(
    logs: DataFrame, period: timedelta = MINUTE, term: str = ERROR_TERM
) -> DataFrame:
    """Count total, error and write entries per log group and period.

    Each entry counts once, regardless of how many matches it has or what record count it reports.
    """
    return logs.groupBy(
        "log_group", floor_time("ts", period).alias("period_start")
    ).agg(
        F.count("*").alias("entry_count"),
        F.count_if(is_error(term)).alias("error_count"),
        F.count_if(F.col("message").contains(WRITE_PHRASE)).alias("write_count"),
    )


def log_error_counts(
    logs: DataFrame, term: str = ERROR_TERM, period: timedelta = MINUTE
) -> DataFrame:
    """Count error entries per log group and period. Periods with entries but no errors report 0."""
    counts = log_metrics(logs, period, term)
    return counts.select(
        "log_group", "period_start", F.col("error_count").alias("value")
    )


def log_write_counts(
    logs: DataFrame, log_group: str, period: timedelta = MINUTE
) -> DataFrame:
    """Count one log group's write entries per period. This counts batches, not records."""
    counts = log_metrics(logs.filter(F.col("log_group") == log_group), period)
    return counts.select("period_start", F.col("write_count").alias("value"))


def mask_message(message: Column) -> Column:
    """Mask timestamps, numbers and ids throughout a message.

    Masked lines are deduplicated, so stack traces that differ only in depth compare equal.
    """
    masked = F.regexp_replace(message, _VARIABLE_PATTERN, _MASK)
    lines = F.array_remove(F.split(masked, r"\r?\n\s*+"), "")
    return F.array_join(F.array_distinct(lines), " | ")


def error_templates(
    logs: DataFrame, term: str = ERROR_TERM, max_values: int = 10
) -> DataFrame:
    """Extract error templates per log group, each with a count, time range and example message.

    Numbers and ids are masked. Quoted text is masked where messages with the same structure have
    an id at that position, or more than ``max_values`` distinct values. JSON keys, sentences and
    exception names are always preserved.
    """
    aggregates = [
        F.sum("entry_count").alias("entry_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    ]
    entries = logs.filter(is_error(term)).select(
        "log_group",
        mask_message(F.col("message")).alias("masked"),
        F.lit(1).alias("entry_count"),
        F.col("ts").alias("first_seen"),
        F.col("ts").alias("last_seen"),
        F.col("message").alias("example"),
    )
    messages = materialize(
        entries.groupBy("log_group", "masked")
        .agg(*aggregates)
        .withColumn("frame", F.split("masked", _SLOT_PATTERN))
        .withColumn("slots", F.regexp_extract_all("masked", F.lit(_SLOT_PATTERN), 0))
        .withColumn("shape", F.xxhash64("log_group", "frame"))
    )
    is_variable = (F.count_distinct("text") > max_values) | F.some(
        F.col("text") == _MASK
    )
    variable_slots = (
        messages.select("shape", F.posexplode("slots").alias("position", "text"))
        .groupBy("shape", "position")
        .agg(is_variable.alias("open"))
        .filter("open")
        .groupBy("shape")
        .agg(F.collect_set("position").alias("varying"))
    )

    def append_slot(segment: Column, position: Column) -> Column:
        slot = F.get("slots", position)
        is_masked = F.array_contains("varying", position) & ~slot.rlike(
            _PRESERVED_LITERAL_PATTERN
        )
        return F.concat_ws("", segment, F.when(is_masked, _MASK).otherwise(slot))

    return (
        messages.join(materialize_lookup(variable_slots), "shape", "left")
        .groupBy(
            "log_group",
            F.array_join(F.transform("frame", append_slot), "").alias("template"),
        )
        .agg(*aggregates)
        .orderBy(F.desc("entry_count"), "log_group", "template")
    )
