"""Inspection and editing of JSON payloads whose keys are not known in advance.

Payloads are inspected as variants, which distinguish ``0`` from ``"0"`` and null from a missing
key. They are edited as text to preserve every key, value and digit that a device sent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gaugeline.functions.literals import literal
from gaugeline.schemas import STRING, struct

# Maps Spark variant type names to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "DECIMAL": "number",
    "BIGINT": "number",
    "DOUBLE": "number",
    "OBJECT": "object",
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_OPENING_BRACE = r"^\s*\{\s*"
# Spark's parsers ignore anything after the first value. To detect trailing content, wrap the text
# in an envelope whose second item is the checksum only if the text is exactly one valid value.
_BEFORE_TEXT = '{"items":['
_BEFORE_CHECKSUM = ',{"checksum":"'
_CLOSING = '"}]}'


def parse_json_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one strict JSON object."""
    checksum = F.xxhash64(text).cast("string")
    parts = [
        F.lit(_BEFORE_TEXT),
        text,
        F.lit(_BEFORE_CHECKSUM),
        checksum,
        F.lit(_CLOSING),
    ]
    is_single_value = (
        F.get_json_object(F.concat(*parts), "$.items[1].checksum") == checksum
    )
    return F.when(text.rlike(_OPENING_BRACE) & is_single_value, F.try_parse_json(text))


def unpack(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse a JSON string column and replace it with the fields in ``schema``.

    Unknown keys are ignored, and non-string values in string fields are kept as JSON text. Any
    other type mismatch nulls only the affected field. If the text is not exactly one strict JSON
    object, every field is null.
    """
    passthrough_cols = [column for column in df.columns if column != json_col]
    return reduce(
        lambda acc, projection: acc.selectExpr(*projection),
        _build_unpack_projections(json_col, schema, passthrough_cols),
        df,
    )


def unpack_sql(
    query: str, json_col: str, schema: StructType, passthrough_cols: Sequence[str]
) -> str:
    """Build view SQL that applies ``unpack`` to ``query``, keeping ``passthrough_cols``."""
    for projection in _build_unpack_projections(json_col, schema, passthrough_cols):
        query = f"SELECT {', '.join(projection)} FROM ({query})"
    return query


def _build_unpack_projections(
    json_col: str, schema: StructType, passthrough_cols: Sequence[str]
) -> list[list[str]]:
    """Build the sequence of projections that unpacks a JSON column."""
    envelope_schema = struct(
        items=ArrayType(struct(schema, checksum=STRING)), faulty=STRING
    )
    options = ", ".join(f"'{key}', '{value}'" for key, value in _JSON_OPTIONS.items())
    envelope_expr = f"concat('{_BEFORE_TEXT}', `{json_col}`, '{_BEFORE_CHECKSUM}', _checksum, '{_CLOSING}')"
    parse_expr = (
        f"from_json({envelope_expr}, '{envelope_schema.toDDL()}', map({options}))"
    )
    # from_json tolerates some syntax errors just as it does type mismatches, so recheck the few
    # records it flags as corrupt with a strict parser.
    is_valid_json = (
        f"_parsed.faulty IS NULL OR try_parse_json(`{json_col}`) IS NOT NULL"
    )
    fields = [
        f"if(_is_intact, get(_parsed.items, 0).`{x}`, NULL) AS `{x}`"
        for x in schema.names
    ]
    return [
        ["*", f"string(xxhash64(`{json_col}`)) AS _checksum"],
        # The generator blocks predicate pushdown, so filters do not parse the JSON again.
        ["*", f"explode(array({parse_expr})) AS _parsed"],
        [
            "*",
            f"get(_parsed.items, 1).checksum = _checksum AND ({is_valid_json}) AS _is_intact",
        ],
        [*fields, *(f"`{column}`" for column in passthrough_cols)],
    ]


def get_json_field(document: Column | str, key: str) -> Column:
    """Return a top-level field as a variant. The result is SQL null only if the key is missing."""
    return F.try_variant_get(document, f"$['{key}']", "variant")


def get_json_fields(document: Column | str) -> Column:
    """Return an object's fields as a map of variants, or null if the value is not an object."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def json_type_of(schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type, such as ``number`` or ``object``."""
    type_name = F.substring_index(F.substring_index(schema, "<", 1), "(", 1)
    return literal(_JSON_TYPES)[type_name]


def get_json_string(document: Column | str, key: str) -> Column:
    """Return a top-level string field, or null if it is missing or not a JSON string."""
    value = get_json_field(document, key)
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_blank(value: Column) -> Column:
    """Check whether a value is missing, ``null``, ``""``, zero, ``false``, ``[]`` or ``{}``."""
    blank_values = ["null", '""', "0", "0.0", "-0.0", "false", "[]", "{}"]
    return value.isNull() | F.to_json(value).isin(blank_values)


def prepend_json_field(text: Column, key: str, value: Column) -> Column:
    """Prepend a string field to a serialized JSON object. ``value`` must not need escaping."""
    separator = F.when(text.rlike(_OPENING_BRACE + r"\}"), "").otherwise(", ")
    prefix = F.concat(F.lit(f'{{"{key}": "'), value, F.lit('"'), separator)
    return F.regexp_replace(text, _OPENING_BRACE, prefix)


def remove_line_breaks(text: Column) -> Column:
    """Remove line breaks, which are insignificant in strict JSON and base64."""
    return F.replace(F.replace(text, F.lit("\n")), F.lit("\r"))
