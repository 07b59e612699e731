"""Tests for quality rules. Low-quality examples are deliberately corrupted text."""

import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from gaugeline.llm import queries
from gaugeline.llm.quality import apply_quality_rules, fit_quality
from tests.llm.support import (
    make_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    column,
    data_dir,
    physical_plan,
    collect_tuples,
)

STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def statistics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [x for x in text.split("\n") if re.search(word_pattern, x)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {i + k for i, x in enumerate(trigrams) if counts[x] > 1 for k in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(n, generate_text(n, 400)) for n in range(300)]
    noisy_rows = [
        (n, generate_text(n, 400).replace(" ", "### ")) for n in range(300, 340)
    ]
    return fit_quality(
        make_df(spark, clean_rows + noisy_rows + [(None, None)]),
        make_df(spark, clean_rows[:200]),
    )


def test_statistics_match_python_reference(spark, model):
    repeated_phrase = " ".join(f"w{n}" for n in range(15))
    texts = ["a", "a b", "a a a a", "a b c\na b c\n\n \n \na b c\r\n<#> &\x0bx\x1cy"]
    texts += ["ab c d a bc d"]
    texts += [
        f"{repeated_phrase} {generate_text(1, filler_length)} {repeated_phrase}"
        for filler_length in (19, 20, 29, 30)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    docs = with_conflicting_columns(
        make_df(spark, rows), "n_words", "kept", "words", "log_ratio"
    )
    actual = collect_tuples(apply_quality_rules(docs, model), "doc_id", *STAT_COLUMNS)
    assert_same_rows(
        actual, [(doc_id, *statistics(text or "")) for doc_id, text in rows]
    )


def test_filters_by_similarity_to_trusted_text_with_inclusive_threshold(spark, model):
    texts = [
        generate_text(1000, 300),
        generate_text(1001, 300).replace(" ", "### "),
        generate_text(1002, 49),
    ]
    docs = make_df(spark, list(enumerate(texts)))
    (_, clean_passed), (noisy_score, noisy_passed), (_, short_passed) = collect_tuples(
        apply_quality_rules(docs, model), "log_ratio", "kept"
    )
    assert (clean_passed, noisy_passed, short_passed) == (True, False, False)
    lenient_model = replace(model, threshold=noisy_score)
    assert column(apply_quality_rules(docs, lenient_model), "kept") == [
        True,
        True,
        False,
    ]


def test_heavily_duplicated_clean_text_does_not_change_model(spark, model):
    clean_rows = [(n, generate_text(n, 400)) for n in range(300)]
    noisy_rows = [
        (n, generate_text(n, 400).replace(" ", "### ")) for n in range(300, 340)
    ]
    duplicate_rows = [(1000 + n, clean_rows[0][1]) for n in range(171)]
    docs = make_df(spark, clean_rows + noisy_rows + duplicate_rows + [(None, None)])
    model_with_duplicates = fit_quality(
        docs, make_df(spark, clean_rows[:200] + duplicate_rows[:68])
    )
    assert (
        model_with_duplicates.threshold == model.threshold
        and model_with_duplicates == model
    )
    filtered_df = apply_quality_rules(docs, model_with_duplicates).where("kept")
    assert sorted(column(filtered_df, "doc_id")) == [
        doc_id for doc_id, _ in clean_rows + duplicate_rows
    ]


def test_outliers_in_trusted_text_do_not_loosen_threshold(spark):
    clean_rows = [(n, generate_text(n, 400)) for n in range(300)]
    noisy_rows = [
        (n, generate_text(n, 400).replace(" ", "### ")) for n in range(300, 340)
    ]
    outlier_rows = [(n, f"stray{n} " * 400) for n in range(400, 430)]
    fitted_model = fit_quality(
        make_df(spark, clean_rows + noisy_rows + outlier_rows),
        make_df(spark, clean_rows[:200] + outlier_rows),
    )
    filtered_df = apply_quality_rules(
        make_df(spark, clean_rows + noisy_rows), fitted_model
    ).where("kept")
    assert sorted(column(filtered_df, "doc_id")) == list(range(300))


def test_only_base_rules_apply_without_trusted_text(spark):
    model = fit_quality(make_df(spark, []), make_df(spark, []))
    assert column(
        apply_quality_rules(make_df(spark, [(1, generate_text(1, 99))]), model), "kept"
    ) == [True]
    assert apply_quality_rules(make_df(spark, []), model).isEmpty()


def test_sample_predictions_match_labels_without_python_udfs_or_shuffle(spark):
    predictions_df = queries.quality_verdicts(spark, data_dir("sf0.1"))
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(predictions_df))
    labels = pq.read_table(f"{data_dir('sf0.1')}/labels.parquet").to_pandas()
    labeled_pdf = predictions_df.toArrow().to_pandas().merge(labels)
    pass_rates = labeled_pdf[~labeled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
