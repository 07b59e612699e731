"""Scheduled incremental load, whose cost scales with new data rather than total history.

Each run collects the modification time, file count and size of every date partition, then checks
only the changed partitions against the bookmark to find unprocessed files. The plan is saved before
any data is loaded, so a run restarted after a failure resumes the same plan. Files are listed and
read on the executors, so driver memory does not grow with the number of files.
"""

import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.jobs.load import LoadCounts, load_events, publish_partitions
from gaugeline.plans.materialize import materialize_with_metrics
from gaugeline.schemas import INT, LONG, STRING, struct
from gaugeline.sources import catalog, storage, tables
from gaugeline.sources.bookmark import Bookmark, list_zone_dirs
from gaugeline.sources.raw_zone import parse_lines
from gaugeline.sources.zone_files import get_folder_stats, read_lines

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = struct(
    run_no=INT,
    files_read=LONG,
    records_read=LONG,
    rows_dropped=LONG,
    rows_valid=LONG,
    partitions_written=LONG,
)


def run_incremental_etl(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    database: str,
    table: str = catalog.PROCESSED_ZONE.table,
    max_batch_bytes: int = 256 << 30,
    max_batch_files: int = 100_000,
) -> LoadCounts:
    """Clean and load files that no previous run has processed, then update the catalog.

    Unprocessed files are loaded regardless of age. A backlog is split into batches of roughly
    ``max_batch_bytes`` and ``max_batch_files``. The counts are returned and added to the run log.
    """
    bookmark = Bookmark(spark, source, checkpoint)
    run_no = storage.count_glob_matches(spark, f"{checkpoint}/log/[0-9]*.json") + 1
    run_dir = f"{checkpoint}/runs/{run_no}"
    plan = storage.read_metadata(spark, f"{run_dir}/plan.json")
    is_resumed = plan is not None
    if not is_resumed:
        previous_plan = (
            storage.read_metadata(spark, f"{checkpoint}/runs/{run_no - 1}/plan.json")
            or {}
        )
        plan = _plan_incremental_load(
            bookmark,
            run_dir,
            previous_plan.get("states", {}),
            max_batch_bytes,
            max_batch_files,
        )
        storage.write_note(spark, f"{run_dir}/plan.json", plan)

    counts, written_partitions = LoadCounts(), set()
    for step in plan["steps"]:
        step_result = storage.read_metadata(spark, f"{run_dir}/step-{step}.json")
        if step_result is None:
            manifest_path = f"{run_dir}/{plan['id']}/step={step}"
            files_df = tables.read_table(
                spark, manifest_path, struct(file=STRING, length=LONG)
            )
            events_df = parse_lines(read_lines(files_df, source))
            step_result = load_events(
                events_df, target, "append", f"load-{plan['id']}-{step}", is_resumed
            )
            bookmark.note(files_df)
            storage.write_note(spark, f"{run_dir}/step-{step}.json", step_result)
        counts = LoadCounts(*map(sum, zip(counts, step_result[0])))
        written_partitions.update(step_result[1])

    publish_partitions(spark, target, database, table, sorted(written_partitions))
    log_entry = dict(
        zip(
            RUN_LOG_SCHEMA.names,
            [run_no, plan["files"], *counts, len(written_partitions)],
        )
    )
    storage.write_note(spark, f"{checkpoint}/log/{run_no}.json", log_entry)
    log.info("read %d records, dropped %d readings and kept %d", *counts)
    return counts


def read_run_log(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return file, record, reading and partition counts for each completed incremental run."""
    if not storage.exists(spark, f"{checkpoint}/log"):
        return tables.empty_table(spark, RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).json(f"{checkpoint}/log").orderBy("run_no")


def _plan_incremental_load(
    bookmark: Bookmark,
    run_dir: str,
    previous_stats: dict,
    max_bytes: int,
    max_files: int,
) -> dict:
    """Find unprocessed files, write a manifest partitioned by step, and return the load plan."""
    spark = bookmark.spark
    zone_dirs = list_zone_dirs(spark, bookmark.zone)
    # Collect stats before listing files, so the next run detects any file that arrives in between.
    dir_stats = get_folder_stats(spark, bookmark.zone, zone_dirs)
    changed_dirs = [
        path for path, stats in dir_stats.items() if previous_stats.get(path) != stats
    ]
    plan = {"id": uuid.uuid4().hex, "states": dir_stats, "files": 0, "steps": []}
    if not changed_dirs:
        return plan
    new_files_df, totals = materialize_with_metrics(
        bookmark.unseen(changed_dirs), files=F.count("*"), length=F.sum("length")
    )
    if not totals["files"]:
        return plan
    num_steps = math.ceil(
        max(totals["length"] / max_bytes, totals["files"] / max_files)
    )
    manifest_df = new_files_df.select(
        "file", "length", tables.hash_bucket(["file"], num_steps).alias("step")
    )
    tables.overwrite_partitions(manifest_df, f"{run_dir}/{plan['id']}", ["step"])
    step_paths = storage.glob_paths(spark, f"{run_dir}/{plan['id']}/step=*")
    return plan | {
        "files": totals["files"],
        "steps": [path.rpartition("=")[2] for path in step_paths],
    }
