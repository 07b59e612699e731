"""Maintenance jobs that clean the processed table and compact the raw zone."""

import math
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    DATE_PARTITION_PATTERN,
    date_partition_path,
    folder_day,
    row_partition_path,
)
from gaugeline.functions.times import DAY, to_utc
from gaugeline.jobs.load import store_readings
from gaugeline.operators.districts import (
    compute_district_repairs,
    apply_district_repairs,
)
from gaugeline.operators.versions import deduplicate
from gaugeline.plans.materialize import materialize, materialize_lookup_with_metrics
from gaugeline.schemas import STRING, struct
from gaugeline.sources import catalog, raw_zone, storage
from gaugeline.sources.bookmark import COMPACTED, Bookmark
from gaugeline.sources.tables import create_literal_table, read_table, write_partitions

_BYTE_ORDER_MARK = "\ufeff"


def write_deduplicated(
    readings: DataFrame,
    target: str,
    database: str | None = None,
    table: str = catalog.PROCESSED_ZONE.table,
) -> DataFrame:
    """Deduplicate and write complete date partitions, and return the table at ``target``.

    ``target`` may be the source table of the readings. The files include a ``copies`` column that
    is not part of the declared schema. If ``database`` is given, the catalog is updated.
    """
    deduplicated = deduplicate(readings)
    store_readings(deduplicated, target, "overwrite", database, table, gathered=True)
    return read_table(readings.sparkSession, target, deduplicated.schema)


def write_repaired_districts(
    readings: DataFrame,
    target: str,
    radius_m: int = 500,
    database: str | None = None,
    table: str = catalog.PROCESSED_ZONE.table,
) -> DataFrame:
    """Fix misspelled or missing districts, write complete date partitions, and return the repairs.

    ``target`` may be the source table of the readings. If ``database`` is given, the catalog is
    updated.
    """
    repairs = materialize(compute_district_repairs(readings, radius_m))
    store_readings(
        apply_district_repairs(readings, repairs), target, "overwrite", database, table
    )
    return repairs


def compact_loaded_dates(
    spark: SparkSession,
    zone: str,
    checkpoint: str,
    last: date | None = None,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact a live raw zone in place without causing the scheduled load to reprocess data.

    Selects date partitions up to ``last`` that have too many files and are fully loaded according
    to ``checkpoint``. No files may arrive in those partitions during compaction, so today and
    yesterday are skipped by default. Returns the report from ``compact_raw_zone``.
    """

    def needs_compaction(partition_dir: str) -> bool:
        target_file_count = math.ceil(
            storage.folder_state(spark, partition_dir)[-1] / file_bytes
        )
        return (
            storage.count_glob_matches(spark, f"{partition_dir}/[^_.]*")
            > target_file_count
        )

    bookmark = Bookmark(spark, zone, checkpoint)
    candidate_dirs = raw_zone.list_partition_dirs(
        spark, zone, date.min, last or (to_utc() - 2 * DAY).date()
    )
    partition_dirs = list(filter(needs_compaction, candidate_dirs))
    if partition_dirs:
        unloaded = bookmark.unseen(partition_dirs).select(
            F.regexp_extract("file", DATE_PARTITION_PATTERN, 0)
        )
        pending_dates = {folder_day(path) for (path,) in unloaded.distinct().collect()}
        partition_dirs = [
            path for path in partition_dirs if folder_day(path) not in pending_dates
        ]

    # Bookmark the new files as loaded before writing them, so a failure at any point is safe.
    prefix = f"{COMPACTED}-{uuid.uuid4().hex}"
    entries = [
        [f"{date_partition_path(folder_day(path))}/{prefix}"] for path in partition_dirs
    ]
    bookmark.note(create_literal_table(spark, entries, struct(file=STRING)))
    return compact_raw_zone(
        raw_zone.scan_partition_dirs(spark, zone, partition_dirs),
        zone,
        file_bytes,
        prefix,
    )


def compact_raw_zone(
    lines: DataFrame, target: str, file_bytes: int = 128 << 20, prefix: str = "part"
) -> DataFrame:
    """Compact complete date partitions from ``scan_raw_lines`` into files of about ``file_bytes``.

    Line contents are preserved. Partitions are overwritten, so reruns are idempotent, and their
    file counts never increase. Returns each date's file counts before and after, with line and byte
    counts read back from the new files. If a scheduled load reads the zone, use
    ``compact_loaded_dates`` instead.
    """
    target_file_count = F.ceil(F.sum(F.octet_length("line") + 1) / file_bytes)
    plan = lines.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.count_distinct("file_id").alias("files_before"),
        F.least(target_file_count, F.count_distinct("file_id")).alias("files"),
    )
    # The plan has one row per date. Number the output files globally so each gets its own task.
    plan, metrics = materialize_lookup_with_metrics(
        plan.withColumn(
            "end", F.sum("files").over(Window.orderBy(*DATE_PARTITION_COLUMNS))
        ),
        tasks=F.max("end"),
        folders=F.collect_set(row_partition_path(DATE_PARTITION_COLUMNS)),
    )
    task_id = (
        F.col("end") - 1 - F.pmod(F.xxhash64("file_id", "line_no"), F.col("files"))
    )
    repartitioned = lines.join(plan, DATE_PARTITION_COLUMNS).repartitionById(
        metrics["tasks"] or 1, task_id.cast("int")
    )

    # Readers strip a byte order mark (BOM) at the start of a file. To preserve lines that start
    # with one, sort them last, and prepend an extra BOM if the file has no other lines.
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    is_first = F.monotonically_increasing_id() % (1 << 33) == 0
    extra_bom = F.when(F.col("is_first") & has_bom, _BYTE_ORDER_MARK).otherwise("")
    sorted_lines = repartitioned.sortWithinPartitions(
        *DATE_PARTITION_COLUMNS, has_bom
    ).withColumn("is_first", is_first)
    output_lines = sorted_lines.select(
        F.concat(extra_bom, "line").alias("line"), *DATE_PARTITION_COLUMNS
    )
    write_partitions(
        output_lines, target, DATE_PARTITION_COLUMNS, "overwrite", "text", prefix
    )

    partition_dirs = [f"{target}/{path}" for path in metrics["folders"]]
    output_stats = (
        raw_zone.scan_partition_dirs(lines.sparkSession, target, partition_dirs)
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(
            F.count_distinct("file_id").alias("files_after"),
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line")).alias("byte_count"),
        )
    )
    return plan.select(*DATE_PARTITION_COLUMNS, "files_before").join(
        output_stats, DATE_PARTITION_COLUMNS
    )
