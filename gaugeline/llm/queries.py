"""Queries that run each corpus operator with default settings on a snapshot of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import quality, secret_scan, token_files, toxicity, warc
from gaugeline.llm.decontamination import flag_contamination
from gaugeline.llm.html_text import extract_main_text
from gaugeline.llm.mixing import mix_sources
from gaugeline.llm.near_duplicates import assign_near_duplicate_classes
from gaugeline.llm.token_counts import count_tokens
from gaugeline.plans.materialize import materialize_lookup
from gaugeline.sources.snapshot import table_path
from gaugeline.sources.storage import create_unique_dir

CONTEXT_TOKENS = 1024
# Snapshot pages have no capture timestamp, so use a fixed one.
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return whether a document is in the 20% split whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return assign_near_duplicate_classes(load(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS copy_of,
           regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([coalesce(array_to_string(words[i:i + 4], ' '), '')
                                  FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM texts),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, other, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)),
reach AS (
    FROM links UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, class_id, n_links, copy_of
FROM texts JOIN (SELECT doc_id, min(other) AS class_id FROM reach GROUP BY ALL) USING (doc_id)
           JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY ALL) USING (doc_id)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled document mix, weighting each source by the square root of its size."""
    return mix_sources(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    docs = load(spark, data_dir, "documents")
    flagged = flag_contamination(docs, load(spark, data_dir, "benchmark"))
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.n_words"), F.lit(0)).alias("n_matched_words"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts, a digest of those matches, and all secret spans."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    docs = load(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.fit_formats(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, load(spark, data_dir, "labels").filter(~held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags, using documents labelled high quality as trusted text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        load(spark, data_dir, "labels").filter(F.col("quality") == 1).select("doc_id")
    )
    model = quality.fit_quality(
        docs, docs.join(materialize_lookup(trusted_ids), "doc_id", "left_semi")
    )
    scored = quality.apply_quality_rules(docs, model)
    return scored.select(*scored.drop("text", "log_ratio").columns, "log_ratio")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and checksum each document."""
    output_dir = create_unique_dir(spark, "tokens")
    token_files.write_token_files(load(spark, data_dir, "documents"), output_dir)
    return read_token_index(spark, output_dir)


def read_token_index(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's offset, token count and checksum of decoded ids from token files."""
    tokens_df = token_files.read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    output_dir = create_unique_dir(spark, "warc")
    warc.write_warc(load(spark, data_dir, "pages"), output_dir, CAPTURED_AT)
    return warc.read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
             if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) original
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    return count_tokens(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
