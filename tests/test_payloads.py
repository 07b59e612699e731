"""Fuzz tests comparing the payload parsers with Python's json module on corrupted events."""

import json
import random

import pytest
from pyspark.sql import functions as F

from gaugeline.functions import payloads
from gaugeline.schemas import RAW_EVENT, STRING, struct
from tests.support import collect_dicts, make_event_line, table, collect_tuples

INVALID_VALUES = [
    None,
    7,
    -2.5,
    True,
    "",
    "12.5",
    "NaN",
    'é"\\',
    [],
    [1],
    [{"lat": 1}],
    {},
]
INVALID_VALUES += [{"a": {"b": [1]}}, {"checksum": "0"}]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate events with random invalid values. Half also get random deletions or insertions."""
    rng = random.Random(9)

    def fuzz_value(value):
        if rng.random() < 0.15:
            return rng.choice(INVALID_VALUES)
        if isinstance(value, dict):
            return {
                key: fuzz_value(value[key])
                for key in rng.sample(list(value), len(value))
            }
        return value

    def corrupt_json(text: str) -> str:
        start = rng.choice([0, len(text), rng.randrange(len(text))])
        end = start + rng.choice([0, 0, 1, 30, 1000])
        return (
            text[:start] + rng.choice(["", *"{}[],:\"' 0\t", "},{", "]}"]) + text[end:]
        )

    event = json.loads(make_event_line(metrics={"a": 1, "b": 2.5}, unknown={"deep": 1}))
    dump_options = {"separators": (",", ":"), "ensure_ascii": False}
    well_formed_texts = [
        json.dumps(fuzz_value(event), **dump_options) for _ in range(3000)
    ]
    return well_formed_texts + [corrupt_json(text) for text in well_formed_texts]


def parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_schema_fields(event: dict) -> tuple:
    """Return the device ID, location fields and metrics expected under the declared schema."""

    def is_number(value) -> bool:
        return type(value) in (int, float)

    def to_string(value) -> str | None:
        is_null_or_string = value is None or isinstance(value, str)
        return value if is_null_or_string else json.dumps(value, separators=(",", ":"))

    location = event.get("location") if isinstance(event.get("location"), dict) else {}
    metrics = event.get("metrics")
    is_numeric_map = isinstance(metrics, dict) and all(
        v is None or is_number(v) for v in metrics.values()
    )
    return (
        to_string(event.get("device_id")),
        *(
            location[axis] if is_number(location.get(axis)) else None
            for axis in ("lat", "lon")
        ),
        to_string(location.get("district")),
        list(metrics.items()) if is_numeric_map else None,
    )


def test_only_strict_json_objects_parse_and_stay_valid_after_prepending_field(
    spark, texts
):
    text = F.col("text")
    is_json_object = payloads.parse_json_object(text).isNotNull()
    updated_json = F.when(
        is_json_object, payloads.prepend_json_field(text, "added", F.lit("x"))
    )
    df = table(spark, [{"text": text} for text in texts], struct(text=STRING))
    for row in collect_dicts(df.withColumn("new", updated_json)):
        expected = parse_strict_json_object(row["text"])
        assert (row["new"] is None) == (expected is None), row["text"]
        assert expected is None or json.loads(row["new"]) == {"added": "x"} | expected


def test_schema_fields_are_parsed_independently(spark, texts):
    df = table(spark, [{"text": text} for text in texts], struct(text=STRING))
    events = payloads.unpack(df, "text", RAW_EVENT)
    actual = collect_tuples(events, "device_id", "location.*", "metrics")
    for text, fields in zip(texts, actual, strict=True):
        assert fields == expected_schema_fields(
            parse_strict_json_object(text) or {}
        ), text
