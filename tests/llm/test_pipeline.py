"""End-to-end pipeline tests on a small corpus with synthetic toxic text and benchmark data."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    ITEM,
    LABEL,
    make_arrow_table,
    make_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column

TOXIC_PHRASE = "grumpfel quazzock dreckling"


def write_snapshot(snapshot_dir, docs=(), labels=(), items=()) -> str:
    pq.write_table(make_arrow_table(docs), snapshot_dir / "documents.parquet")
    pq.write_table(make_arrow_table(labels, LABEL), snapshot_dir / "labels.parquet")
    pq.write_table(make_arrow_table(items, ITEM), snapshot_dir / "benchmark.parquet")
    return str(snapshot_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100), "en", "web" if n % 4 else "books")
        for n in range(200)
    ]
    toxic_rows = [
        (n, f"{generate_text(n, 50)} {TOXIC_PHRASE}") for n in range(200, 240)
    ]
    duplicate_rows = [
        (300, generate_text(1, 100)),
        (301, generate_text(2, 100) + " more"),
    ]
    contaminated_rows = [(400, f"{generate_text(400, 80)} {generate_text(999, 30)}")]
    labels = [(n, int(n >= 200)) for n in range(100, 230)]
    snapshot_dir = write_snapshot(
        tmp_path, labels=labels, items=[(1, generate_text(999, 30))]
    )
    rows = (
        clean_rows
        + toxic_rows
        + duplicate_rows
        + contaminated_rows
        + edge_case_documents()
    )
    docs = input_df = with_conflicting_columns(
        make_df(spark, rows), "score", "copy", "shuffle_key", "folder", "row"
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema.simpleString() == input_df.schema.simpleString()
        stage(spark, docs, snapshot_dir).write.parquet(f"{snapshot_dir}/{name}")
        docs = spark.read.parquet(f"{snapshot_dir}/{name}")
        ids_by_stage[name] = sorted(column(docs, "doc_id"), key=str)

    assert {row[0] for row in rows} - set(ids_by_stage["toxicity"]) == set(
        range(200, 240)
    )
    assert set(ids_by_stage["toxicity"]) - set(ids_by_stage["near_duplicates"]) == {
        300,
        301,
        9002,
        9003,
    }
    assert set(ids_by_stage["near_duplicates"]) - set(
        ids_by_stage["decontamination"]
    ) == {400}
    assert (
        set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"])
        and len(ids_by_stage["mixing"]) > 400
    )
    assert ids_by_stage["token_files"] == ids_by_stage["mixing"]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    index_df = corpus_pipeline.run(spark, write_snapshot(tmp_path))
    assert index_df.isEmpty()
    assert index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32", "folder"]
