"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeline.llm import queries
from gaugeline.llm.decontamination import drop_contaminated, flag_contamination
from gaugeline.llm.template_matches import (
    MatchSettings,
    WindowTable,
    find_batch_leaks,
    build_window_tables,
)
from tests.llm.support import (
    ITEM,
    make_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    column,
    data_dir,
    collect_dicts,
    collect_tuples,
)

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the market and {1} walks {5} {7} to the mill. If {2} turns back halfway "
    "how much farther than {3} does she walk, and when does {8} meet {9} again"
)


def make_question(
    name_a="Alice", name_b="Bob", distance_a="12", distance_b="7", unit="miles"
) -> str:
    return QUESTION_TEMPLATE.format(
        name_a,
        name_b,
        name_a,
        name_b,
        distance_a,
        distance_b,
        unit,
        unit,
        name_a,
        name_b,
    )


BENCHMARK_ITEMS = [
    (1, make_question()),
    (1, make_question()),
    (2, generate_text(2, 50)),
    (None, "what is 17 times 23 exactly"),
    (4, "thank you"),
    (5, None),
    (6, ""),
]
# Each case is (passage, expected), where expected is (item_id, reworded), or None for no leak.
CASES = {
    "verbatim": (make_question(), (1, False)),
    "shouted": (make_question().upper().replace(" ", "!! "), (1, False)),
    "lower case": (make_question().lower(), (1, False)),
    "other values": (
        make_question("Mary Ann", "Émile", "1,250.5", "twenty one", "km"),
        (1, True),
    ),
    "names that do not correspond": (
        QUESTION_TEMPLATE.format(
            "Ann", "Ben", "Cy", "Dee", 1, 2, "km", "hours", "Ed", "Flo"
        ),
        None,
    ),
    "a long excerpt": (" ".join(generate_text(2, 50).split()[10:23]), (2, False)),
    "a short excerpt": (" ".join(generate_text(2, 50).split()[10:19]), None),
    "a short item": ("What is 17 times 23, exactly", (None, False)),
    "an everyday phrase": ("thank you", None),
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        f"{generate_text(9, 30)} {passage} {generate_text(8, 30)}"
        for passage, _ in CASES.values()
    ]
    halves = [
        " ".join(generate_text(2, 50).split()[part])
        for part in (slice(0, 7), slice(7, 14))
    ]
    return [*enumerate(texts + halves), *edge_case_documents()]


@pytest.fixture(scope="module")
def flagged(spark, rows) -> list[dict]:
    docs = with_conflicting_columns(
        make_df(spark, rows), "leaks", "contaminated", "text_key", "item_id"
    )
    return collect_dicts(
        flag_contamination(docs, make_df(spark, BENCHMARK_ITEMS, ITEM))
    )


@pytest.mark.parametrize(("number", "name"), list(enumerate(CASES)))
def test_flags_leaks_with_offsets(flagged, number, name):
    (row,) = (row for row in flagged if row["doc_id"] == number)
    passage, expected = CASES[name]
    assert row["contaminated"] == (expected is not None)
    text = row["text"]
    actual = [
        (leak["item_id"], leak["reworded"], text[leak["start"] : leak["end"]])
        for leak in row["leaks"]
    ]
    assert actual == ([(*expected, passage)] if expected else [])


def test_preserves_edge_case_rows_and_does_not_match_across_documents(flagged, rows):
    other_rows = [row for row in flagged if row["doc_id"] not in range(len(CASES))]
    assert len(flagged) == len(rows) and not any(
        row["contaminated"] for row in other_rows
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_shuffle_join_finds_same_leaks_as_broadcast(spark, rows, flagged):
    joined = flag_contamination(
        make_df(spark, rows), make_df(spark, BENCHMARK_ITEMS, ITEM)
    )
    expected = [(row["doc_id"], row["leaks"]) for row in flagged]
    assert_same_rows(collect_tuples(joined, "doc_id", "leaks"), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_drops_only_contaminated_rows_when_ids_are_duplicated_or_null(spark):
    clean = edge_case_documents()[:-1]
    contaminated = [
        (None, make_question()),
        (9005, generate_text(2, 50)),
        (1, f"{generate_text(1, 100_000)} {make_question()}"),
    ]
    actual = drop_contaminated(
        make_df(spark, clean + contaminated * 2), make_df(spark, BENCHMARK_ITEMS, ITEM)
    )
    assert_same_rows(collect_tuples(actual, "doc_id", "text"), clean)


def find_leaked_items(items: list[str], texts: list[str]) -> dict[int, list[int]]:
    """Map the index of each contaminated text to the indexes of the benchmark items it contains."""
    tables = build_window_tables(
        pa.table({"item_id": range(len(items)), "item": items}), MatchSettings()
    )
    docs = pa.record_batch(
        {"doc_id": range(len(texts)), "text_key": texts, "text": texts}
    )
    matches = find_batch_leaks(docs, tables).to_pylist()
    return {
        row["doc_id"]: sorted(leak["item_id"] for leak in row["leaks"])
        for row in matches
    }


@pytest.fixture
def judged(monkeypatch) -> list[int]:
    """Spy on ``WindowTable._verify`` and record the hit count of each text-item comparison."""
    hit_counts = []
    original_verify = WindowTable._verify

    def verify_spy(table, tokens, item, text_positions, item_positions, width):
        hit_counts.append(len(text_positions))
        return original_verify(
            table, tokens, item, text_positions, item_positions, width
        )

    monkeypatch.setattr(WindowTable, "_verify", verify_spy)
    return hit_counts


def test_matches_units_written_as_words_suffixes_or_symbols():
    amounts = ["5 dollars", "$1,250.50", "€7", "9€", "7km", "2.5KG", "30%"]
    questions = [
        f"Tom gives {x} for a pen and {x} for a book so what does Tom give"
        for x in amounts
    ]
    no_unit = questions[0].replace("5 dollars", "5th")
    all_ids = list(range(len(questions)))
    actual = find_leaked_items(
        questions, [*questions, no_unit, "$", "1", "%", "7", "km", ""]
    )
    assert actual == dict.fromkeys(all_ids, all_ids)


def make_race_question(*runners: tuple) -> str:
    sentences = (
        f"{name} runs {distance} km in {minutes} minutes."
        for name, distance, minutes in runners
    )
    return f"{' '.join(sentences)} Who is faster"


@pytest.mark.parametrize("runners", [2, 3])
@pytest.mark.parametrize("shuffled", [False, True], ids=["in place", "by shuffle"])
def test_detects_slot_heavy_item_with_substituted_values(
    spark, request, shuffled, runners
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    item = make_race_question(
        *[("Alice", 5, 30), ("Bob", 8, 45), ("Cleo", 2, 11)][:runners]
    )
    variant = make_race_question(
        *[("Dana", 7, 50), ("Emil", 3, 20), ("Finn", 9, 61)][:runners]
    )
    docs = make_df(
        spark, [(1, f"{generate_text(1, 30)} {variant} {generate_text(2, 30)}")]
    )
    (row,) = collect_dicts(flag_contamination(docs, make_df(spark, [(1, item)], ITEM)))
    actual = [
        (row["text"][leak["start"] : leak["end"]], leak["consistency"])
        for leak in row["leaks"]
    ]
    assert actual == [(variant, 1.0)]


def test_slot_matches_require_enough_literal_words():
    def make_amounts(first: int) -> str:
        return ", ".join(f"{first + n} kg" for n in range(20))

    texts = [
        f"{prefix} {make_amounts(50)}"
        for prefix in ("now add up these", "add up these", "we sell")
    ]
    assert find_leaked_items([f"now add up these {make_amounts(1)}"], texts) == {0: [0]}
    assert find_leaked_items(
        [make_amounts(1)], [make_amounts(50), make_amounts(1)]
    ) == {1: [0]}


def test_common_phrase_yields_no_candidates_but_counts_toward_match_length(judged):
    phrase = "which of the following statements is true about the"
    items = [f"{phrase} w{n} {generate_text(n, 20)}" for n in range(500)]
    assert find_leaked_items(items, [f"{phrase} cat. " * 300]) == {} and not judged
    at_threshold, below_threshold = (
        " ".join(items[7].split()[:length]) for length in (13, 12)
    )
    assert find_leaked_items(items, [at_threshold, below_threshold]) == {0: [7]}


def test_long_common_phrase_matches_all_items_containing_it():
    items = [f"{generate_text(0, 13)} {generate_text(n, 20)}" for n in range(1, 31)]
    assert find_leaked_items(items, [generate_text(0, 13)]) == {0: list(range(30))}


def test_hit_count_is_bounded_for_repetitive_item(judged):
    assert find_leaked_items(["la " * 100], ["la " * 200_000]) == {0: [0]}
    assert sum(judged) < 100_000


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_df(spark, [(1, make_question())]), make_df(spark, [], ITEM)
        ).count()
        == 1
    )
    assert flag_contamination(
        make_df(spark, []), make_df(spark, BENCHMARK_ITEMS, ITEM)
    ).isEmpty()


def test_sample_data_leaks_match_13_gram_overlap(spark):
    def get_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    sample_dir = data_dir("sf0.01")
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(get_ngrams, items))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"] for doc in docs if benchmark_ngrams & get_ngrams(doc["text"])
    }
    actual = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert set(column(actual, "doc_id")) == expected != set()
