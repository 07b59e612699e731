"""Normalize district spellings and impute missing districts."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.geo import to_cartesian
from gaugeline.plans.materialize import materialize_lookup, materialize
from gaugeline.plans.proximity import join_nearest_within_radius

_LOCATION_COLUMNS = ["latitude", "longitude"]


def compute_district_repairs(readings: DataFrame, radius_m: int = 500) -> DataFrame:
    """Return ``repaired_district``, ``action`` and a reading count per location and raw district.

    Names that differ only in case, surrounding spaces or Unicode form are normalized to their
    most frequent spelling. A null or blank district is imputed from the nearest location within
    ``radius_m`` that has one. Ties are broken by the lexicographically smallest name.
    """
    district_counts = materialize(
        readings.groupBy(*_LOCATION_COLUMNS, "district")
        .agg(F.count("*").alias("reading_count"))
        .withColumn(
            "folded", F.nullif(F.trim(F.lower(_normalize_nfc("district"))), F.lit(""))
        )
    )
    canonical_names = materialize_lookup(
        _most_frequent(district_counts, ["folded"], "district").toDF("folded", "name")
    )
    normalized = district_counts.join(canonical_names, "folded", "left")
    has_district = F.col("name").isNotNull()

    labeled = _most_frequent(normalized.filter(has_district), _LOCATION_COLUMNS, "name")
    unlabeled = normalized.filter(~has_district).select(*_LOCATION_COLUMNS).distinct()
    query_points, targets = (
        materialize(df.withColumns(to_cartesian(*_LOCATION_COLUMNS)))
        for df in (unlabeled, labeled)
    )
    nearest = join_nearest_within_radius(query_points, targets, [], radius_m)
    imputed = nearest.groupBy(*_LOCATION_COLUMNS).agg(
        F.min("target.name").alias("nearby")
    )

    action = (
        F.when(F.col("name") == F.col("district"), "kept")
        .when(has_district, "respelled")
        .when(F.col("nearby").isNotNull(), "located")
        .otherwise("unknown")
    )
    repaired = F.coalesce("name", "nearby").alias("repaired_district")
    return normalized.join(imputed, _LOCATION_COLUMNS, "left").select(
        *_LOCATION_COLUMNS,
        "district",
        repaired,
        action.alias("action"),
        "reading_count"
    )


def apply_district_repairs(readings: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply ``compute_district_repairs`` output to readings, joining only changed districts."""
    join_key = F.struct(*_LOCATION_COLUMNS, "district")
    changes = repairs.filter(~F.col("district").eqNullSafe(F.col("repaired_district")))
    changes = materialize_lookup(
        changes.select(join_key.alias("given"), "repaired_district")
    )
    is_changed = F.col("given").isNotNull()
    district = F.when(is_changed, F.col("repaired_district")).otherwise(
        F.col("district")
    )
    joined = readings.join(changes, join_key == F.col("given"), "left")
    return joined.withColumn("district", district).select(*readings.columns)


def _most_frequent(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    counts = df.groupBy(*keys, column).agg((-F.sum("reading_count")).alias("rank"))
    return counts.groupBy(*keys).agg(
        F.min(F.struct("rank", column))[column].alias(column)
    )


def _normalize_nfc(column: str) -> Column:
    """Normalize a string column to Unicode NFC, for which Spark has no built-in function."""

    # Nested so the UDF is pickled by value and executors do not need this package installed.
    @F.arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", x) for x in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return to_nfc(column)
