"""Helpers for building small synthetic test corpora."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGE = pa.schema({"page_id": pa.int64(), "html": pa.string(), "url": pa.string()})
LABEL = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32(), "quality": pa.int32()})
ITEM = pa.schema({"item_id": pa.int64(), "text": pa.string()})

_SYLLABLES = "ba ko ri mu sel tan vo lé nix pur ga zö hin wa ly ost".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, words))


def make_arrow_table(rows: list[tuple], schema: pa.Schema = DOCUMENT) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blanks, duplicate rows and ids, multibyte text and a long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (None, generate_text(9004, 60)),
        (None, None),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9006, 70)),
        (-9007, "İstanbul ẞ 日本語 \U0001f600 é \x00 x"),
        (9008, generate_text(9008, 200_000) + " " + "z" * 5000),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus a map with a dotted name."""
    conflicting_columns = {name: F.lit("theirs") for name in names}
    return df.withColumns(
        conflicting_columns | {"odd.name": F.create_map(F.lit("k"), F.lit(1))}
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def read_shard_files(directory: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in directory.glob("shard-*")}
