"""Tests for toxic passage detection. Made-up words stand in for toxic language."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import queries
from gaugeline.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.support import (
    LABEL,
    make_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, collect_dicts, collect_tuples

TOXIC_PHRASE = "Grumpfel you quazzock and dreckling"
BENIGN_PHRASE = "uncommon yet harmless phrase"


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (n, f"{generate_text(n, 40)} {TOXIC_PHRASE} {generate_text(-n, 40)}")
        for n in range(30)
    ]
    clean_rows = [(n, f"you and {generate_text(n, 80)}") for n in range(30, 230)]
    labels = [(n, int(n < 30)) for n in range(230)] + [
        (0, 0),
        (None, 1),
        (31, None),
        (9001, 0),
    ]
    toxic_rows += [
        (n, f"{generate_text(0, 300)} {BENIGN_PHRASE} {TOXIC_PHRASE} {n}")
        for n in range(300, 340)
    ]
    labels += [(n, 1) for n in range(300, 340)]
    docs = with_conflicting_columns(
        make_df(spark, toxic_rows + clean_rows + edge_case_documents()),
        "toxic",
        "text_key",
    )
    return fit_toxicity(docs, make_df(spark, labels, LABEL))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_recursive_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]

    def find_best_segments(low: int, high: int) -> list[tuple]:
        spans = [
            (a, b)
            for a in range(low, high)
            for b in range(a, high)
            if prefix_sums[b + 1] > prefix_sums[a]
        ]
        if not spans:
            return []
        a, b = max(
            spans,
            key=lambda x: (prefix_sums[x[1] + 1] - prefix_sums[x[0]], x[0] - x[1]),
        )
        return [
            *find_best_segments(low, a),
            (a, b, prefix_sums[b + 1] - prefix_sums[a]),
            *find_best_segments(b + 1, high),
        ]

    positive_indices = [position for position, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b], score) for a, b, score in segments
    ] == find_best_segments(0, len(scores))


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    uppercase_passage = f"{TOXIC_PHRASE}, {TOXIC_PHRASE}s".upper()
    text = f"é {generate_text(1, 5000)} {uppercase_passage} {generate_text(2, 50_000)} {TOXIC_PHRASE} {TOXIC_PHRASE}. {generate_text(3, 100)}"
    (row,) = collect_dicts(score_toxicity(make_df(spark, [(1, text)]), model))
    assert [text[x["start"] : x["end"]] for x in row["passages"]] == [
        uppercase_passage,
        f"{TOXIC_PHRASE} {TOXIC_PHRASE}",
    ]
    assert row["score"] > 0.99


def test_rare_benign_words_from_duplicated_toxic_text_score_zero(spark, model):
    assert collect_tuples(
        score_toxicity(make_df(spark, [(1, BENIGN_PHRASE)]), model), "score"
    ) == [(0.0,)]


def test_fit_drops_near_duplicates_but_keeps_texts_that_only_share_a_passage(spark):
    shared_passage = generate_text(500, 200)
    texts = [f"{shared_passage} {generate_text(n, 60)}" for n in range(40)]
    texts += [
        f"{shared_passage} {generate_text(40, 60)} {n}" for n in range(20)
    ] + texts[:5]
    rows = [*enumerate(texts), (100, texts[0])]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in rows]
    clean_total, toxic_total = fit_toxicity(
        make_df(spark, rows), make_df(spark, labels, LABEL)
    ).totals

    def compute_expected_total(training_texts: list[str]) -> int:
        return 1 + sum(len(set(text.split())) for text in training_texts)

    assert (clean_total, toxic_total) == (
        compute_expected_total(texts[:1]),
        compute_expected_total(texts[:41]),
    )


def test_edge_case_rows_score_zero_and_only_toxic_rows_are_dropped(spark, model):
    toxic_rows = [(None, TOXIC_PHRASE), (9005, TOXIC_PHRASE), (9005, TOXIC_PHRASE)]
    docs = with_conflicting_columns(
        make_df(spark, edge_case_documents() + toxic_rows), "score", "passages", "row"
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.schema.simpleString() == docs.schema.simpleString()
    expected = [(*row, 0.0, []) for row in edge_case_documents()]
    scored_df = score_toxicity(filtered_df, model)
    assert_same_rows(
        collect_tuples(scored_df, "doc_id", "text", "score", "passages"), expected
    )


def test_scores_are_zero_without_training_labels(spark):
    model = fit_toxicity(make_df(spark, []), make_df(spark, [], LABEL))
    assert collect_tuples(
        score_toxicity(make_df(spark, [(1, TOXIC_PHRASE)]), model), "score"
    ) == [(0.0,)]
    assert score_toxicity(make_df(spark, []), model).isEmpty()


def test_accuracy_on_held_out_sample_labels(spark):
    labels = pq.read_table(f"{data_dir('sf0.1')}/labels.parquet").to_pandas()
    scored_pdf = queries.toxicity_scores(spark, data_dir("sf0.1")).toArrow().to_pandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.n_passages > 0)).all()
    )
    positive_rates = (
        scored_pdf[scored_pdf.held_out].merge(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005
