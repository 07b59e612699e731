"""Tests for source mixing: source shares, Poisson sample counts, and shuffle order."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeline.llm.mixing import mix_sources, poisson_count, compute_source_rates
from tests.llm.support import make_df, edge_case_documents, with_conflicting_columns
from tests.support import assert_same_rows, column, collect_tuples

SOURCE_SIZES = {"web": 6400, "books": 1600, None: 400, "rare": 1}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return make_df(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    )


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    expected = [
        (source, size**0.5 / 141, size**0.5 / 141 * 8401 / size)
        for source, size in SOURCE_SIZES.items()
    ]
    assert_same_rows(
        collect_tuples(compute_source_rates(docs), "source", "share", "rate"),
        expected,
        1e-6,
    )


def test_mix_is_weighted_shuffled_and_independent_of_partitioning(docs):
    def collect_mixed_rows(df) -> list[tuple]:
        weights = {"web": 1, None: 2, "rare": 1, "absent": 5}
        mixed_df = mix_sources(df, weights, epochs=2)
        return collect_tuples(mixed_df, "source", "doc_id", "copy", "shuffle_key")

    rows = collect_mixed_rows(docs)
    counts = Counter(source for source, *_ in rows)
    assert counts == pytest.approx({"web": 4200, None: 8401, "rare": 4200}, rel=0.06)
    assert sorted(row[2] for row in rows if row[0] == "rare") == list(
        range(counts["rare"])
    )
    assert [row[3] for row in rows] == sorted(row[3] for row in rows)
    assert Counter(source for source, *_ in rows[:1000])[None] == pytest.approx(
        500, abs=60
    )

    distinct_web_count = len({doc_id for source, doc_id, *_ in rows if source == "web"})
    assert distinct_web_count == pytest.approx(
        6400 * (1 - math.exp(-4200 / 6400)), rel=0.05
    )
    assert collect_mixed_rows(docs.repartition(7)) == rows


@pytest.mark.parametrize("mean", [0.0, 0.3, 8.0])
def test_poisson_count_matches_inverse_cdf(spark, mean):
    samples_df = spark.range(10_000).select(
        poisson_count(F.lit(mean), F.col("id") / 10_000).alias("k")
    )
    counts = Counter(column(samples_df, "k"))
    for k in range(30):
        assert (
            abs(counts[k] - 10_000 * math.exp(-mean) * mean**k / math.factorial(k)) <= 1
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_mix_handles_edge_case_rows(spark):
    rows = [*edge_case_documents(), (1, None, None, "only empty texts")]
    docs = with_conflicting_columns(
        make_df(spark, rows), "rate", "count", "copy", "row", "key", "size"
    )
    mixed_df = mix_sources(docs, epochs=20)
    assert mixed_df.columns == [*docs.drop("copy").columns, "copy", "shuffle_key"]
    assert set(collect_tuples(mixed_df, "doc_id", "text", "rate")) == {
        (*row, "theirs") for row in rows[:-1]
    }


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_df(spark, [])).isEmpty()


def test_rejects_negative_weight(docs):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs, {"web": -1})
