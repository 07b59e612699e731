"""Spark session settings."""

from pyspark.sql import SparkSession

# Settings that affect query results or output files.
REQUIRED_SPARK_CONF = {
    # Dates, hours and times without an offset are UTC throughout.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads with duplicate keys are still valid JSON; keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that take effect only when a session starts.
STARTUP_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Prevent checkpoint files from accumulating in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_GROUP_ROWS_KEY = "spark.gaugeline.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.gaugeline.maxBroadcastBytes"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_SPARK_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a configured session. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("gaugeline")
    return configure_session(
        builder.config(map=STARTUP_SPARK_CONF | (settings or {})).getOrCreate()
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task may sort.

    Larger groups are split, which does not affect results.
    """
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "250000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a computed table is broadcast, not shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 << 20)))
