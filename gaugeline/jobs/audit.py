"""Smoke check after a deployment or load: verify that data files exist and tables are queryable."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources.catalog import ZONES, Zone, quote_identifier
from gaugeline.sources.storage import exists


def audit_lake(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Report each zone's data file count, table registration status and row count.

    A missing zone, table or database is reported with zero counts.
    """
    return reduce(
        DataFrame.unionByName,
        (_audit_zone(spark, zone, root, database) for zone in ZONES),
    )


def _audit_zone(spark: SparkSession, zone: Zone, root: str, database: str) -> DataFrame:
    table_name = quote_identifier(database, zone.table)
    is_registered = spark.catalog.tableExists(table_name)
    files_df = table_df = spark.range(0)
    if exists(spark, zone.path(root)):
        # This only lists files, without reading contents. Marker and checksum files are excluded.
        files_df = spark.read.load(
            zone.path(root), "binaryFile", recursiveFileLookup=True
        )
        if is_registered:
            table_df = spark.table(table_name)
    return files_df.agg(F.count("*").alias("file_count")).select(
        F.lit(zone.name).alias("zone"),
        F.lit(zone.table).alias("table_name"),
        F.lit(is_registered).alias("table_exists"),
        (F.col("file_count") > 0).alias("has_data"),
        "file_count",
        table_df.agg(F.count("*")).scalar().alias("row_count"),
    )
