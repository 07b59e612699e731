"""Tests for the Chosen Path similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations, islice

import numpy as np
import pytest

from gaugeline.llm import chosen_paths, near_duplicates
from gaugeline.llm.near_duplicates import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    assign_near_duplicate_classes,
    find_similar_pairs,
)
from tests.llm.support import (
    make_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, collect_tuples


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(zip(*(words[offset:] for offset in range(5)))) or frozenset(
        [tuple(words)]
    )


def expected_duplicate_pairs(rows: list[tuple]) -> list[tuple[int, int, float]]:
    shingle_sets = [shingles(text) for _, text in rows]
    overlaps = (
        (i, j, len(shingle_sets[i] & shingle_sets[j]))
        for i, j in combinations(range(len(rows)), 2)
    )
    scored_pairs = (
        (i, j, overlap / (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap))
        for i, j, overlap in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    pairs = expected_duplicate_pairs(rows)
    clusters = [{i} for i in range(len(rows))]
    for i, j, _ in pairs:
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged

    def get_min_doc_id(members) -> int | None:
        return min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        )

    return [
        (
            doc_id,
            get_min_doc_id(clusters[i]),
            sum(i in pair[:2] for pair in pairs),
            get_min_doc_id(
                j for j, row in enumerate(rows) if (row[1] or "") == (text or "")
            ),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus with several kinds of overlap.

    Includes a large, loosely connected cluster, a transitive chain, a passage shared by many
    documents, duplicates, and pairs at the similarity threshold.
    """
    chain_words = generate_text(2, 400).split()
    boundary_words = generate_text(3, 54).split()
    texts = [
        apply_random_edits(generate_text(1, 150), seed, seed % 5) for seed in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + seed, 40)}" for seed in range(80)
    ]
    texts += [" ".join(boundary_words[:length]) for length in (54, 44, 35)]
    texts += ["Two words", "two  WORDS", "two other"]
    return list(enumerate(texts))


def test_clusters_and_link_counts_match_brute_force(spark, corpus):
    rows = (
        corpus
        + edge_case_documents()
        + [(9009, apply_random_edits(edge_case_documents()[-1][1], 0, 3000))]
    )
    docs = with_conflicting_columns(
        make_df(spark, rows), "node", "text_key", "class_id", "size", "cell"
    )
    assert_same_rows(
        collect_tuples(assign_near_duplicate_classes(docs)), expected_clusters(rows)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_returns_each_pair_once_with_deep_bucket_splits_and_small_cells(spark, corpus):
    distinct_rows = sorted(
        (doc_id, text) for text, doc_id in {t: i for i, t in corpus[::-1]}.items()
    )
    expected = [
        (distinct_rows[i][0], distinct_rows[j][0], jaccard)
        for i, j, jaccard in expected_duplicate_pairs(distinct_rows)
    ]
    assert 0.8 in [jaccard for *_, jaccard in expected]
    pairs_df = find_similar_pairs(
        make_df(spark, corpus), SimilarityJoinSettings(bucket_limit=20, cell_nodes=8)
    )
    assert_same_rows(collect_tuples(pairs_df), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (7, generate_text(1, 100)),
        (3, apply_random_edits(generate_text(1, 100), 1, 1)),
        *edge_case_documents()[:-1],
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "leads", "text_key", "row", "_key"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    expected = [rows[index] for index in (1, 2, 5, 7, 9, 10)]
    assert_same_rows(collect_tuples(deduplicated_df, "doc_id", "text"), expected)


def test_merging_large_cluster_first_matches_brute_force(spark, corpus):
    """Most variants are highly similar; the rest match few other documents, or none."""
    texts = [
        apply_random_edits(generate_text(5, 150), seed, 1 if seed % 4 else 2 + seed % 3)
        for seed in range(200)
    ]
    rows = corpus + list(enumerate(texts, 1000))
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows), SimilarityJoinSettings(cell_nodes=8)
    )
    assert sorted(column(deduplicated_df, "doc_id")) == sorted(
        {row[1] for row in expected_clusters(rows)}
    )


def test_deduplicating_large_dense_cluster_compares_each_text_three_times(
    spark, monkeypatch
):
    comparison_counts = []
    original_tally_links = near_duplicates._tally_links

    def spy_tally_links(tiles, settings):
        comparison_counts.append(tiles.count())
        return original_tally_links(tiles, settings)

    monkeypatch.setattr(near_duplicates, "_tally_links", spy_tally_links)
    docs = make_df(spark, [(n, f"{generate_text(1, 100)} {n}") for n in range(1000)])
    assert column(
        drop_near_duplicates(docs, SimilarityJoinSettings(cell_nodes=20)), "doc_id"
    ) == [0]
    assert sum(comparison_counts) == 3 * 1000


def test_empty_input_returns_no_clusters(spark):
    assert assign_near_duplicate_classes(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize("passes", [1, 2])
def test_planned_runs_meet_target_recall_at_similarity_threshold(passes):
    hash_pool = np.random.default_rng(5).integers(
        1 << 62, size=(2000, 100), dtype=np.uint64
    )
    shingle_hashes = np.stack([hash_pool[:, :90], hash_pool[:, 10:]], axis=1).ravel()
    minhashes = chosen_paths.compute_minhashes(
        shingle_hashes, np.arange(0, len(shingle_hashes), 90)
    )
    paths, set_ids = np.zeros(len(minhashes), np.uint64), np.arange(len(minhashes))
    for runs in islice(chosen_paths.runs_per_pass(0.8, 0.99), passes):
        paths, set_ids = chosen_paths.extend_paths(paths, set_ids, minhashes, 0.8, runs)
    paths_by_side = [
        set(zip(set_ids[mask] // 2, paths[mask]))
        for mask in (set_ids % 2 == 0, set_ids % 2 == 1)
    ]
    assert len(
        {pair_id for pair_id, _ in paths_by_side[0] & paths_by_side[1]}
    ) >= 0.99 * len(hash_pool)


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        SimilarityJoinSettings(recall=1.0)
