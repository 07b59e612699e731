"""Upsample and downsample the sources of a corpus to match their target weights."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.evaluation import with_pushdown_barrier
from gaugeline.plans.materialize import (
    materialize_with_metrics,
    materialize_lookup_with_metrics,
)

# Larger means are sampled as a sum of Poisson variables, which is also Poisson distributed.
_MAX_POISSON_MEAN = 8
# At that mean, the probability of a higher count is below the resolution of the uniform sample.
_MAX_POISSON_COUNT = 48
# Past this limit, partitions grow in size instead, unless the session is configured for more.
_MAX_PARTITIONS = 1 << 16


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` of the mix and sampling ``rate`` of each ``source``.

    Shares are proportional to ``weights``. Sources without a weight get a zero share, and weights
    without data are redistributed among the other sources. If no weights are given, shares are
    proportional to size raised to ``1 / temperature``, which upweights small sources. The target
    size of the mix is ``epochs`` times the corpus size. ``size`` is the per-document size
    expression and defaults to bytes of text; null and negative sizes count as 0.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    text_bytes = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
    sources = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.greatest(text_bytes if size is None else size, F.lit(0))).alias("size"),
        F.sum(text_bytes).alias("text_bytes"),
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(x))
            for name, x in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sources, totals = materialize_with_metrics(
        sources.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)),
        size=F.sum("size").cast("double"),
        weight=F.sum("weight"),
    )
    share = F.col("weight") / (totals["weight"] or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (totals["size"] or 0.0), "size"), F.lit(0.0)
    )
    # Round to single precision so that the summation order of the weights does not affect sampling.
    return sources.withColumns(
        {"share": share, "rate": rate.cast("float").cast("double")}
    ).drop("weight")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    partition_bytes: int = 32 << 20,
    numbered: bool = True,
) -> DataFrame:
    """Poisson-sample documents at the rates from ``compute_source_rates`` and shuffle the result.

    Each document's copy count is the inverse CDF of a hash of the seed, id and text, so it is
    deterministic, and can be 0 at any rate. Each row gets a zero-based ``copy`` index and a
    ``shuffle_key`` that globally orders the result, in partitions of about ``partition_bytes``.
    Existing columns with those names are replaced and all others are kept. If ``numbered`` is
    false, neither column is added and the rows are unchanged.

    A null source is treated as its own source, and null text as empty. A source with only empty
    texts gets a zero share, and long texts are not truncated. Rows with the same id and text get
    the same count, and their copies tie in the sort order. Empty input yields empty output.
    """
    rates = compute_source_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size
    )
    rates, metrics = materialize_lookup_with_metrics(
        rates,
        mixed_bytes=F.sum(F.col("rate") * F.col("text_bytes")),
        top_rate=F.max("rate"),
    )
    docs_with_rates = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("own_source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity"),
    ).join(rates, F.col("own_source").eqNullSafe(F.col("source")))

    num_draws = F.ceil(F.col("rate") / _MAX_POISSON_MEAN).cast("int")
    counts = F.transform(
        F.sequence(F.lit(1), num_draws),
        lambda draw: poisson_count(
            F.col("rate") / num_draws, _hash_to_uniform("identity", draw)
        ),
    )
    num_copies = F.when(
        num_draws > 0, F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)
    ).otherwise(0)
    sampled = docs_with_rates.select(
        "row", "identity", with_pushdown_barrier(num_copies).alias("count")
    )
    sampled = sampled.filter(F.col("count") > 0)

    spark = docs.sparkSession
    num_partitions = min(
        math.ceil((metrics["mixed_bytes"] or 0) / partition_bytes), _MAX_PARTITIONS
    )
    num_partitions = max(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    copies = _explode_copies(
        sampled, num_partitions, spread=(metrics["top_rate"] or 0) > _MAX_POISSON_MEAN
    )
    keyed = copies.select(
        "row", "copy", _hash_to_uniform("identity", -1 - F.col("copy")).alias("key")
    )
    # The keys are uniform, so equal-width ranges give a total order without a sampling pass.
    partitioned = keyed.repartitionById(
        num_partitions, (F.col("key") * num_partitions).cast("int")
    )
    row = F.col("row")
    if numbered:
        row = row.dropFields("copy", "shuffle_key")
        row = row.withField("copy", F.col("copy")).withField(
            "shuffle_key", F.col("key")
        )
    return (
        partitioned.sortWithinPartitions("key").select(row.alias("row")).select("row.*")
    )


def poisson_count(mean: Column, uniform: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``uniform``. Supports means up to 8."""

    def make_state(count: Column, pmf: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), pmf.alias("mass"), remaining.alias("left")
        )

    def advance(acc: Column, _: Column) -> Column:
        count = acc["count"] + 1
        next_state = make_state(
            count, acc["mass"] * mean / count, acc["left"] - acc["mass"]
        )
        return F.when(acc["left"] >= acc["mass"], next_state).otherwise(acc)

    initial = make_state(F.lit(0), F.exp(-mean), uniform)
    return F.aggregate(F.array_repeat(F.lit(0), _MAX_POISSON_COUNT), initial, advance)[
        "count"
    ]


def _hash_to_uniform(*cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 12) / float(1 << 52)


def _explode_copies(sampled: DataFrame, num_partitions: int, spread: bool) -> DataFrame:
    """Explode to one row per copy. If ``spread``, first repartition skewed documents in chunks."""
    count = F.col("count")
    chunk_size = _MAX_POISSON_COUNT
    chunks = sampled.withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_size)))
    )
    if spread:
        skewed = chunks.filter(count > chunk_size).repartition(
            num_partitions, "identity", "first"
        )
        chunks = chunks.filter(count <= chunk_size).unionByName(skewed)
    last_copy = F.least(F.col("first") + chunk_size, count) - 1
    return chunks.withColumn("copy", F.explode(F.sequence("first", last_copy)))
