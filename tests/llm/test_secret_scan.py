"""Tests for secret scanning. All credentials are randomly generated test data."""

import hashlib
import random
import re
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeline.llm import queries, secret_scan
from gaugeline.llm.automata import learn_automaton
from gaugeline.llm.secret_scan import fit_formats, scan_secrets
from tests.llm.support import (
    make_arrow_table,
    make_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

CREDENTIAL = pa.schema({"kind": pa.string(), "value": pa.string()})
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(seed: int, length: int, alphabet: str = MIXED) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def log_likelihood(automaton, text: str) -> float:
    data = np.frombuffer(text.encode(), np.uint8)
    return automaton.log_likelihood(data, np.array([0]), np.array([len(data)]))[0]


def test_automaton_merges_prefix_tree_into_prefix_and_loop():
    automaton = learn_automaton(
        [f"demo_{random_string(seed, 24, HEX)}" for seed in range(300)]
    )
    assert len(automaton.log_end) <= 8
    unseen_suffix = random_string(1000, 24, HEX)
    assert log_likelihood(automaton, f"demo_{unseen_suffix}") == pytest.approx(
        -24 * np.log(16), abs=6
    )
    for invalid_value in (
        f"dome_{unseen_suffix}",
        f"demo_{unseen_suffix}z",
        f"demo_{unseen_suffix[:9]}",
    ):
        assert log_likelihood(automaton, invalid_value) == -np.inf


def test_rule_spans_match_python_regex_reference(spark, tmp_path):
    def scan_with_regex(text: str) -> tuple:
        keyword_pattern = "(password|passwd|secret|token|api_?key)"
        assignment_pattern = (
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        )
        matches_by_kind = {
            "assign": [
                x
                for x in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(x[2]) >= 12
            ],
            "access": [
                x for x in re.finditer("AKIA[A-Z0-9]+", text) if len(x[0]) >= 18
            ],
            "hex": [x for x in re.finditer("[0-9a-f]+", text) if len(x[0]) >= 16],
        }
        spans = [
            (x.start(), f"{k}:{x.start()}:{x.end()}")
            for k in matches_by_kind
            for x in matches_by_kind[k]
        ]
        serialized_spans = ",".join(
            span for _, span in sorted(spans, key=lambda span: span[0])
        )
        return (
            *map(len, matches_by_kind.values()),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    access_key = "AKIA" + random_string(1, 16, string.ascii_uppercase)
    texts = [
        f'\U0001f600é API_KEY" : "{random_string(2, 20, HEX)}" and {access_key} {access_key[:17]}',
        f"token=short.secret={random_string(3, 12)} passwd=a.secret = {random_string(4, 12)}",
        f"ſecret={random_string(5, 12)} toKen={random_string(6, 12)} password\n={random_string(7, 12)}",
        f"{random_string(8, 15, HEX)} x{random_string(9, 16, HEX)}X {random_string(10, 40, HEX).upper()}",
        f"{generate_text(11, 100_000)} {random_string(12, 3000, HEX)}",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    pq.write_table(make_arrow_table(rows), tmp_path / "documents.parquet")
    actual = collect_tuples(queries.secret_spans(spark, str(tmp_path)).drop("spans"))
    assert_same_rows(
        actual, [(doc_id, *scan_with_regex(text or "")) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    "labelled", [True, False], ids=["given examples", "examples by rule"]
)
def test_learned_format_detects_secret_missed_by_rules(spark, labelled):
    examples = [f"demo_{random_string(seed, 30)}" for seed in range(40)]
    unseen_secret = f"demo_{random_string(99, 30)}"
    texts = [
        f"{generate_text(n, 80).replace(' ', '', 40)} token: {x}"
        for n, x in enumerate(examples)
    ]
    texts.append(
        f"é use {unseen_secret}. Not {generate_text(50, 30).replace(' ', '')} nor demo_{'bakorimu' * 4}"
    )
    docs = with_conflicting_columns(
        make_df(spark, list(enumerate(texts))), "secrets", "kind"
    )
    credential_rows = [("demo", value) for value in examples] + [
        (None, unseen_secret),
        ("demo", None),
    ]
    model = fit_formats(
        docs, make_df(spark, credential_rows, CREDENTIAL) if labelled else None
    )

    *assignment_rows, last_row = collect_dicts(
        scan_secrets(docs, model).orderBy("doc_id")
    )
    assert {secret["kind"] for row in assignment_rows for secret in row["secrets"]} == {
        "assign"
    }
    actual = [
        (x["kind"], last_row["text"][x["start"] : x["end"]])
        for x in last_row["secrets"]
    ]
    assert actual == [("like_demo" if labelled else "like_assign", unseen_secret)]


# Generators for synthetic credential formats.
SECRET_GENERATORS = {
    "dotted": lambda seed: f"eyJ{random_string(seed, 20)}.{random_string(seed + 100, 60)}.{random_string(seed + 200, 43)}",
    "with an equals sign": lambda seed: f"demo_{random_string(seed, 20)}={random_string(seed + 100, 20)}",
    "long": lambda seed: f"demo_{random_string(seed, 900)}",
}


def extract_secrets(spark, model, texts: list[str]) -> list[list[str]]:
    rows = collect_dicts(
        scan_secrets(make_df(spark, list(enumerate(texts))), model).orderBy("doc_id")
    )
    return [
        [row["text"][x["start"] : x["end"]] for x in row["secrets"]] for row in rows
    ]


@pytest.mark.parametrize("name", SECRET_GENERATORS)
def test_long_and_multipart_formats_are_learned_and_fully_matched(spark, name):
    model = fit_formats(
        make_df(spark, [(n, f"token: {SECRET_GENERATORS[name](n)}") for n in range(40)])
    )
    unseen_secret = SECRET_GENERATORS[name](99)
    background_df = make_df(
        spark, [(n, generate_text(n, 300).replace(" ", "")) for n in range(40)]
    )
    model = replace(model, background=fit_formats(background_df).background)
    texts = [
        unseen_secret,
        f"é use {unseen_secret}. Then",
        f"auth={unseen_secret}",
        f"so...{unseen_secret}==",
    ]
    assert extract_secrets(spark, model, texts) == [[unseen_secret]] * len(texts)


def test_detects_secrets_next_to_punctuation_and_of_any_length(spark):
    credentials_df = make_df(
        spark, [("demo", f"demo_{random_string(n, 30)}") for n in range(40)], CREDENTIAL
    )
    model = fit_formats(
        make_df(spark, [(1, generate_text(1, 3000).replace(" ", ""))]), credentials_df
    )
    short_secret = f"demo_{random_string(99, 30)}"
    long_secret = f"demo_{random_string(98, 50_000)}"
    texts = [
        f"a.b.c={short_secret}.d.e",
        f"{short_secret}.",
        f".{short_secret}",
        "",
        long_secret,
    ]
    assert extract_secrets(spark, model, texts) == [[short_secret]] * 3 + [
        [],
        [long_secret],
    ]


def test_training_character_budget_is_split_between_long_and_short_formats(
    spark, monkeypatch
):
    values = [random_string(n, 20) for n in range(300)] + [
        random_string(n, 1000) for n in range(30)
    ]
    monkeypatch.setattr(
        secret_scan, "learn_automaton", lambda examples: sorted(map(len, examples))
    )
    credentials_df = make_df(spark, [("demo", value) for value in values], CREDENTIAL)
    model = fit_formats(make_df(spark, []), credentials_df, max_characters=10_000)
    assert model.automata == {"demo": [20] * 250 + [1000] * 5}


def test_empty_input_yields_no_formats_or_secrets(spark):
    model = fit_formats(make_df(spark, []))
    assert model.automata == {} and scan_secrets(make_df(spark, []), model).isEmpty()
