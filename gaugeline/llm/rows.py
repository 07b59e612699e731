"""Helpers for joining findings back to documents whose ids may be null or duplicated."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.workers import sanitize_text


def text_key() -> Column:
    """Return a 128-bit fingerprint of ``text``."""
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the join key (``doc_id``, ``text_key``) and ``text``. Duplicate rows share a key."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        sanitize_text().alias("text"),
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` and ``text_key``. ``findings`` columns overwrite same-named columns."""
    temp_col = f"finding_{uuid.uuid4().hex}"
    finding = F.col(temp_col)
    same_id = F.col("doc_id").cast("long").eqNullSafe(finding["doc_id"])
    packed = findings.select(F.struct("*").alias(temp_col))
    joined = docs.join(
        packed, same_id & text_key().eqNullSafe(finding["text_key"]), how
    )
    if temp_col not in joined.columns:
        return joined
    value_cols = [
        column for column in findings.columns if column not in ("doc_id", "text_key")
    ]
    return joined.withColumns({column: finding[column] for column in value_cols}).drop(
        temp_col
    )
