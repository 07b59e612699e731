"""Profile raw device payloads: fields and types, flat payloads and late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.partitions import partition_date
from gaugeline.functions.payloads import (
    json_type_of,
    get_json_field,
    get_json_fields,
    get_json_string,
)
from gaugeline.functions.times import parse_iso
from gaugeline.operators.ingest import with_parsed_json
from gaugeline.schemas import RAW_EVENT


def crawl_fields(lines: DataFrame) -> DataFrame:
    """Count each field path and JSON type, two levels deep, with first and last landing times.

    This exposes schema drift (unknown keys and type changes) that the declared schema hides.
    """
    first = F.min("first_landed")
    last = F.max("last_landed")
    time_bounds = [first.alias("first_landed"), last.alias("last_landed")]
    # Skip schema inference for objects, since it would describe every nested field.
    outer_type = F.when(
        F.col("inner").isNull(), F.schema_of_variant("value")
    ).otherwise("OBJECT")
    field_counts = (
        with_parsed_json(lines, "line")
        .select("landed_at", "landed_at", F.explode(get_json_fields("document")))
        .toDF("first_landed", "last_landed", "key", "value")
        .withColumn("inner", get_json_fields("value"))
        .withColumn("type", outer_type)
        .select(
            "*",
            F.posexplode_outer("inner").alias("position", "inner_key", "inner_value"),
        )
        .groupBy(
            "key",
            "type",
            "inner_key",
            F.schema_of_variant("inner_value").alias("inner_type"),
        )
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("count"),
            F.count("position").alias("inner_count"),
            *time_bounds,
        )
    )
    outer_columns = ["key", "type", "count"]
    inner_columns = [
        F.concat("key", F.lit("."), "inner_key"),
        "inner_type",
        "inner_count",
    ]
    unpivoted = F.stack(F.lit(2), *outer_columns, *inner_columns).alias(
        "path", "type", "count"
    )
    return (
        field_counts.select(unpivoted, "first_landed", "last_landed")
        .filter(F.col("path").isNotNull())
        .groupBy("path", json_type_of(F.col("type")).alias("json_type"))
        .agg(F.sum("count").alias("occurrences"), *time_bounds)
    )


def recover_flat_payloads(lines: DataFrame) -> DataFrame:
    """Extract readings from payloads with top-level numeric fields instead of ``metrics``.

    These payloads are accepted and landed, but the regular load produces no readings from them.
    """
    metrics = get_json_field("document", "metrics")
    is_number = json_type_of(F.schema_of_variant("value")) == "number"
    return (
        with_parsed_json(lines, "line")
        .filter(metrics.isNull() | F.is_variant_null(metrics))
        .select(
            get_json_string("document", "device_id").alias("device_id"),
            parse_iso(get_json_string("document", "timestamp")).alias(
                "event_timestamp"
            ),
            F.explode(get_json_fields("document")).alias("metric_name", "value"),
        )
        .dropna(subset=["device_id", "event_timestamp"])
        .filter(is_number & ~F.col("metric_name").isin(RAW_EVENT.names))
        .withColumn("metric_value", F.col("value").try_cast("double"))
        .drop("value")
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Count events and distinct devices per arrival date and event date, with the lag in days."""
    return (
        raw.groupBy(
            partition_date().alias("arrival_date"),
            F.to_date(parse_iso(F.col("timestamp"))).alias("event_date"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("device_id").alias("unique_devices"),
        )
        .withColumn("days_late", F.datediff("arrival_date", "event_date"))
        .select(
            "arrival_date", "event_date", "days_late", "event_count", "unique_devices"
        )
    )
