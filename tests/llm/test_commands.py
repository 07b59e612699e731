"""Tests for the corpus CLI commands. The pages, toxic phrase and credential are synthetic."""

import pyarrow.parquet as pq
import pytest

from gaugeline.llm.commands import main
from tests.llm.support import (
    ITEM,
    LABEL,
    PAGE,
    make_arrow_table,
    generate_text,
    token_ids,
)

CLEAN_TEXTS = {n: generate_text(n, 100) for n in range(100)}
TOXIC_TEXTS = {
    n: f"{generate_text(n, 50)} grumpfel quazzock dreckling" for n in range(100, 130)
}
COPY = {200: f"{CLEAN_TEXTS[1]} more"}
LEAK = {300: f"{generate_text(300, 60)} {generate_text(999, 30)}"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command and reads its output table. ``~`` is ``tmp_path``."""

    def run_command(output_table: str, command: str) -> list[dict]:
        main(
            f"{command} --parquet ~/{output_table}".replace("~", str(tmp_path)).split()
        )
        return pq.read_table(tmp_path / output_table).to_pylist()

    return run_command


def test_pipeline_converts_pages_to_token_files(run, tmp_path):
    pages = [
        (n, f"<nav>Home</nav><p>{text}</p>", f"https://{'ab'[n % 2]}.example/{n}")
        for n, text in (CLEAN_TEXTS | TOXIC_TEXTS | COPY | LEAK).items()
    ]
    labels = [(n, int(n in TOXIC_TEXTS)) for n in CLEAN_TEXTS | TOXIC_TEXTS]
    pq.write_table(make_arrow_table(pages, PAGE), tmp_path / "pages")
    pq.write_table(make_arrow_table(labels, LABEL), tmp_path / "labels")
    pq.write_table(
        make_arrow_table([(1, generate_text(999, 30))], ITEM), tmp_path / "items"
    )

    run("texts", "extract-text --pages ~/pages")
    run("polite", "find-toxicity --docs ~/texts --labels ~/labels --drop")
    run("unique", "find-duplicates --docs ~/polite --drop")
    clean_docs = run("kept", "find-leaks --docs ~/unique --benchmark ~/items --drop")
    assert {row["doc_id"]: row["text"] for row in clean_docs} == CLEAN_TEXTS

    mix = run("mix", "mix-sources --docs ~/kept --weights a.example=1 b.example=0")
    assert {row["source"] for row in mix} == {"a.example"}
    token_counts = run("counted", "count-tokens --docs ~/mix")
    assert all(row["n_tokens"] == len(token_ids(row["text"])) for row in token_counts)

    run("files", "write-token-files --docs ~/mix --folder ~/tokens --keep-order")
    stored = run("stored", "read-token-files --folder ~/tokens")
    lengths = sorted((row["doc_id"], row["n_tokens"] - 1) for row in stored)
    assert lengths == sorted((row["doc_id"], row["n_tokens"]) for row in token_counts)


def test_warc_round_trip(run, tmp_path):
    pq.write_table(
        make_arrow_table([(1, "<p>é</p>", "https://a.example")], PAGE),
        tmp_path / "pages",
    )
    run(
        "files",
        "write-warc --pages ~/pages --folder ~/warc --captured-at 2026-01-03T12:00",
    )
    (record,) = run("records", "read-warc --folder ~/warc")
    assert record["payload"].decode() == "<p>é</p>"


def test_secret_report_omits_values_and_quality_filter_rejects_short_text(
    run, tmp_path
):
    pq.write_table(
        make_arrow_table([(1, CLEAN_TEXTS[1]), (2, "token=made-up-value")]),
        tmp_path / "docs",
    )
    (secret,) = run("secrets", "find-secrets --docs ~/docs")
    assert (secret["doc_id"], secret["kind"], secret["end"]) == (2, "assign", 19)
    assert "made-up" not in str(secret)
    quality_results = run("verdicts", "score-quality --docs ~/docs --trusted ~/docs")
    assert {row["doc_id"]: row["kept"] for row in quality_results} == {
        1: True,
        2: False,
    }
