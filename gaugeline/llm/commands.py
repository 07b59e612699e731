"""CLI commands for the corpus operators. Tables are passed as Parquet paths."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.cli.main import run_command
from gaugeline.cli.options import build_parser
from gaugeline.llm import (
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
    warc,
)
from gaugeline.llm.near_duplicates import SimilarityJoinSettings


def extract_text(spark: SparkSession, pages: str) -> DataFrame:
    """Extract each web page's main text as a document, with its host as the ``source``."""
    return html_text.extract_main_text(spark.read.parquet(pages)).select(
        F.col("page_id").alias("doc_id"),
        "text",
        F.try_parse_url("url", F.lit("HOST")).alias("source"),
    )


def write_warc(
    spark: SparkSession,
    pages: str,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write web pages to WARC files in ``folder``, and list the files written."""
    return warc.write_warc(
        spark.read.parquet(pages), folder, captured_at, file_bytes=file_bytes
    )


def score_quality(spark: SparkSession, docs: str, trusted: str) -> DataFrame:
    """Add text statistics and a ``kept`` flag that requires similarity to ``trusted`` documents."""
    docs_df = spark.read.parquet(docs)
    return quality.apply_quality_rules(
        docs_df, quality.fit_quality(docs_df, spark.read.parquet(trusted))
    )


def find_secrets(
    spark: SparkSession, docs: str, credentials: str | None = None
) -> DataFrame:
    """List the location and kind of every secret without exposing its value.

    Formats are learned from ``credentials`` (``kind``, ``value``) if given, and otherwise from
    rule-based matches in the documents.
    """
    docs_df = spark.read.parquet(docs)
    model = secret_scan.fit_formats(
        docs_df, spark.read.parquet(credentials) if credentials else None
    )
    return secret_scan.scan_secrets(docs_df, model).select(
        "doc_id", F.inline("secrets")
    )


def find_toxicity(
    spark: SparkSession, docs: str, labels: str, drop: bool = False
) -> DataFrame:
    """Add a ``score`` and the toxic ``passages``, or ``drop`` the toxic documents.

    The model is trained on the documents listed in ``labels`` (``doc_id``, ``toxic``).
    """
    docs_df = spark.read.parquet(docs)
    model = toxicity.fit_toxicity(docs_df, spark.read.parquet(labels))
    return (
        toxicity.drop_toxic(docs_df, model)
        if drop
        else toxicity.score_toxicity(docs_df, model)
    )


def find_duplicates(
    spark: SparkSession,
    docs: str,
    threshold: float = SimilarityJoinSettings.threshold,
    recall: float = SimilarityJoinSettings.recall,
    drop: bool = False,
) -> DataFrame:
    """List each document's near-duplicate class, or ``drop`` all but one document per class."""
    docs_df = spark.read.parquet(docs)
    settings = SimilarityJoinSettings(threshold=threshold, recall=recall)
    if drop:
        return near_duplicates.drop_near_duplicates(docs_df, settings)
    return near_duplicates.assign_near_duplicate_classes(docs_df, settings)


def find_leaks(
    spark: SparkSession, docs: str, benchmark: str, drop: bool = False
) -> DataFrame:
    """Add a ``leaks`` column of matched benchmark items, or ``drop`` the contaminated documents."""
    docs_df = spark.read.parquet(docs)
    benchmark_df = spark.read.parquet(benchmark)
    if drop:
        return decontamination.drop_contaminated(docs_df, benchmark_df)
    return decontamination.flag_contamination(docs_df, benchmark_df)


def mix_sources(
    spark: SparkSession,
    docs: str,
    weights: Sequence[str] = (),
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source to its target share, and shuffle the result.

    ``weights`` use the format ``web=0.7 books=0.3``. If omitted, shares are proportional to source
    size raised to the power of ``1 / temperature``.
    """
    parsed_weights = (weight.rpartition("=") for weight in weights)
    shares = {source: float(share) for source, _, share in parsed_weights} or None
    docs_df = spark.read.parquet(docs)
    return mixing.mix_sources(
        docs_df, shares, temperature=temperature, epochs=epochs, seed=seed
    )


def count_tokens(
    spark: SparkSession, docs: str, tokenizer: str | None = None
) -> DataFrame:
    """Add each document's token count as ``n_tokens``."""
    return token_counts.count_tokens(spark.read.parquet(docs), tokenizer)


def write_token_files(
    spark: SparkSession,
    docs: str,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    keep_order: bool = False,
) -> DataFrame:
    """Write the documents' token IDs to ``folder``, and list the files written.

    Documents are sorted by ``doc_id``. Set ``keep_order`` for a mix, which is already shuffled.
    """
    return token_files.write_token_files(
        spark.read.parquet(docs),
        folder,
        tokenizer,
        end_id=end_id,
        keep_order=keep_order,
    )


SECTIONS = {
    "web pages": [extract_text, write_warc, warc.read_warc],
    "filters": [
        score_quality,
        find_secrets,
        find_toxicity,
        find_duplicates,
        find_leaks,
    ],
    "training data": [
        mix_sources,
        count_tokens,
        write_token_files,
        token_files.read_token_files,
    ],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    description = (
        "Preparing text corpora for language models. Tables are Parquet paths."
    )
    run_command(build_parser(SECTIONS, "gaugeline.llm", description), argv)
