"""Test harness that runs a streaming job incrementally, stopping the query after each run."""

from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeline.sources.tables import create_file_stream_reader
from tests.support import write_parquet_file


class StreamHarness:
    """Manage the input, target and checkpoint paths for ``start(stream, target, checkpoint)``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        schema: StructType,
        start: Callable[[DataFrame, str, str], StreamingQuery],
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.start = start
        self.inbox = folder / "inbox"
        self.target = str(folder / "target")
        self.checkpoint = str(folder / "checkpoint")

    def run(self, rows: Sequence[dict] | None = None) -> list[int]:
        """Write any given rows, process all available input, and return the executed batch IDs."""
        if rows is not None:
            write_parquet_file(self.inbox, list(rows), self.schema)
        stream = create_file_stream_reader(self.spark, self.schema).parquet(
            str(self.inbox)
        )
        query = self.start(stream, self.target, self.checkpoint)
        query.awaitTermination()
        return [
            progress.batchId
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash between its write and checkpoint commit."""
        commits_dir = Path(self.checkpoint) / "progress" / "commits"
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        assert self.run() == [last_batch_id]
