"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the output of the previous stage and the directory containing the ``labels`` and
``benchmark`` tables. All stages treat null text as empty, process text of any length without
truncation, and return an empty DataFrame for empty input. Every stage except the last returns
exactly its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.decontamination import drop_contaminated
from gaugeline.llm.mixing import mix_sources
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.queries import held_out, load, read_token_index
from gaugeline.llm.token_files import write_token_files
from gaugeline.llm.toxicity import drop_toxic, fit_toxicity
from gaugeline.sources.storage import create_unique_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any with a toxic passage.

    Each row is scored on its own text, even if its id is null or duplicated. Empty texts are kept,
    and a score of exactly 0.5 counts as toxic.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, load(spark, sf_dir, "labels").filter(~held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one row, as are all texts without words. Null ids sort last, and
    ties between different texts are broken by fingerprint.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values.

    Each row is checked on its own text, even if its id is null or duplicated. Empty texts are kept.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target proportions and shuffle. Copies keep the original id.

    A null source is treated as a separate source. Duplicate rows get the same number of copies and
    are adjacent in the output.
    """
    return mix_sources(docs, numbered=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the shuffled order and return their index with a ``folder`` column.

    Every row is written, including duplicates and null ids. Empty text is encoded as just the
    end-of-document token.
    """
    output_dir = create_unique_dir(spark, "tokens")
    write_token_files(docs, output_dir, keep_order=True)
    return read_token_index(spark, output_dir).withColumn("folder", F.lit(output_dir))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    output_dir = create_unique_dir(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
