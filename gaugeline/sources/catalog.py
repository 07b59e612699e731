"""Register the lake's zones as external tables so that SQL users can query them by name.

The raw zone is registered as a text table, ``telemetry_raw_lines``, and ``telemetry_raw`` is a
view that parses its lines exactly as the load jobs do. Spark's JSON source would return events
that those jobs reject.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.functions.partitions import DATE_PARTITION_COLUMNS, row_partition_path
from gaugeline.functions.payloads import unpack_sql
from gaugeline.schemas import BOOLEAN, INT, PROCESSED_TABLE, RAW_EVENT, STRING, struct
from gaugeline.sources.raw_zone import PARTITIONED_LINE_SCHEMA
from gaugeline.sources.storage import ensure_dir, qualify_path
from gaugeline.sources.tables import create_literal_table

_DESCRIBE_SCHEMA = struct(
    col_name=STRING, position=INT, data_type=STRING, is_partition=BOOLEAN
)
_LINES_TABLE_SUFFIX = "_lines"


@dataclass(frozen=True)
class Zone:
    """A data lake zone and the definition of its external table."""

    name: str
    table: str
    file_format: str
    schema: StructType

    def path(self, root: str) -> str:
        """Return the zone's directory in the lake at ``root``."""
        return f"{root}/{self.name}/telemetry"


RAW_ZONE = Zone(
    "raw", "telemetry_raw", r"text OPTIONS (lineSep '\n')", PARTITIONED_LINE_SCHEMA
)
PROCESSED_ZONE = Zone("processed", "telemetry_processed", "parquet", PROCESSED_TABLE)
ZONES = (RAW_ZONE, PROCESSED_ZONE)


def quote_identifier(*parts: str) -> str:
    """Quote a database or table identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default under the warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    spark.sql(
        statement
        if location is None
        else f"{statement} {_location_clause(spark, location)}"
    )


def register_table(
    spark: SparkSession,
    zone: Zone,
    database: str,
    table: str,
    path: str,
    written_partitions: Sequence[str] | None = None,
) -> None:
    """Register a date-partitioned external table and sync it with the files at ``path``.

    The table is created if missing and recreated if its location differs. Writers can pass
    partition directory names as ``written_partitions`` to avoid full partition discovery.
    """
    qualified_name = quote_identifier(
        database, table + _LINES_TABLE_SUFFIX if zone is RAW_ZONE else table
    )
    if spark.catalog.tableExists(qualified_name) and not _table_location_matches(
        spark, qualified_name, path
    ):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is no external table, so it cannot be pointed at {path}"
            )
        spark.sql(f"DROP TABLE {qualified_name}")
    if not spark.catalog.tableExists(qualified_name):
        spark.sql(
            f"CREATE TABLE {qualified_name} ({zone.schema.toDDL()}) USING {zone.file_format} "
            f"PARTITIONED BY ({', '.join(DATE_PARTITION_COLUMNS)}) {_location_clause(spark, ensure_dir(spark, path))}"
        )
        written_partitions = None

    if written_partitions is None:
        spark.sql(f"MSCK REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    for partitions in batched(written_partitions or [], 100):
        specs = (
            partition.replace("=", "='").replace("/", "', ") + "'"
            for partition in partitions
        )
        partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
        spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partition_clauses}")
    spark.catalog.refreshTable(qualified_name)
    if zone is RAW_ZONE:
        lines_query = rf"SELECT * FROM {qualified_name} WHERE line RLIKE r'\S'"
        events_query = unpack_sql(
            lines_query, "line", RAW_EVENT, DATE_PARTITION_COLUMNS
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database, table)} AS {events_query}"
        )


def register_tables(spark: SparkSession, database: str, root: str) -> None:
    """Register a lake's database and both tables. Rerun to pick up new date partitions."""
    create_database(spark, database, root)
    for zone in ZONES:
        register_table(spark, zone, database, zone.table, zone.path(root))


def list_registered_partitions(
    spark: SparkSession, database: str, table: str
) -> DataFrame:
    """Return the ``partition_path`` of each of a table's partitions in the catalog."""
    backing_table = _resolve_backing_table(spark, database, table)
    return spark.sql(f"SHOW PARTITIONS {backing_table}").toDF("partition_path")


def partition_counts(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Return the row count of each registered partition of a table, including empty ones."""
    partition_path = row_partition_path(DATE_PARTITION_COLUMNS).alias("partition_path")
    table_df = spark.table(quote_identifier(database, table))
    counts_df = (
        table_df.groupBy(*DATE_PARTITION_COLUMNS)
        .count()
        .select(partition_path, "count")
    )
    partitions_df = list_registered_partitions(spark, database, table)
    return partitions_df.join(counts_df, "partition_path", "left").select(
        F.lit(table).alias("table_name"),
        "partition_path",
        F.coalesce("count", F.lit(0)).alias("row_count"),
    )


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Return each column's name, position and data type, and whether it is a partition column."""
    columns = spark.catalog.listColumns(quote_identifier(database, table))
    backing_columns = spark.catalog.listColumns(
        _resolve_backing_table(spark, database, table)
    )
    partition_columns = {
        column.name for column in backing_columns if column.isPartition
    }
    rows = [
        (column.name, position, column.dataType, column.name in partition_columns)
        for position, column in enumerate(columns, 1)
    ]
    return create_literal_table(spark, rows, _DESCRIBE_SCHEMA)


def run_sql(
    spark: SparkSession, root: str, statement: str, database: str = "telemetry"
) -> DataFrame:
    """Run Spark SQL over a lake's ``telemetry_raw`` and ``telemetry_processed``.

    The tables are registered first, so this also works in a session without a metastore.
    """
    register_tables(spark, database, root)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _resolve_backing_table(spark: SparkSession, database: str, table: str) -> str:
    """Return the quoted name of the text table behind a raw zone view, or of the table itself."""
    lines_table = quote_identifier(database, table + _LINES_TABLE_SUFFIX)
    return (
        lines_table
        if spark.catalog.tableExists(lines_table)
        else quote_identifier(database, table)
    )


def _table_location_matches(
    spark: SparkSession, qualified_name: str, path: str
) -> bool:
    details = {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    }
    location = details.get("Location")
    return location is not None and qualify_path(spark, location) == qualify_path(
        spark, path
    )


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
