"""Quality rules using only Spark built-ins: text statistics and similarity to trusted text.

Unigrams and bigrams are hashed into buckets, giving one multinomial distribution for trusted text
and one for the raw corpus (as in Xie et al., 2023). A document's score is the mean log-likelihood
ratio of its n-grams. Sums use integer arithmetic, so results do not depend on row order.
"""

from bisect import bisect_left
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.evaluation import with_pushdown_barrier
from gaugeline.llm.rows import text_key
from gaugeline.llm.workers import sanitize_text
from gaugeline.plans.materialize import materialize_lookup, materialize_with_metrics

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOLS_PATTERN = r"[#*$%&|<>]+"
# Log-ratios are stored in thousandths of a nat.
_SCALE = 1000
_NUM_FOLDS = 5
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class QualityModel:
    """Comma-separated per-bucket log-ratios and the minimum passing score."""

    buckets: int
    log_ratios: str
    threshold: float = float("-inf")


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 1 << 15,
    prior: float = 2.0,
    num_stddevs: float = 6.0,
    min_margin: float = 0.1,
    min_words: int = 50,
) -> QualityModel:
    """Fit an n-gram model on all ``docs`` and the ``trusted`` texts, and calibrate its threshold.

    Texts are deduplicated, so duplicates affect neither the model nor the threshold. Both
    distributions are smoothed with ``prior`` pseudo-counts per bucket, after scaling the raw counts
    to the size of the trusted corpus. Trusted texts are hashed into five folds, and each text with
    at least ``min_words`` words is scored with its fold's trusted counts held out. The threshold is
    ``num_stddevs`` standard deviations, and at least ``min_margin`` nats, below the median score.
    The standard deviation is estimated from the MAD, which is robust to outliers. If no trusted
    text is long enough, every score passes. The model holds ``buckets`` small integers regardless
    of corpus size.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int")
    trusted = _deduplicate_texts(trusted).withColumn("fold", fold)
    raw = _deduplicate_texts(docs).withColumn("fold", F.lit(_NUM_FOLDS))
    folds = [f"fold_{fold_id}" for fold_id in range(_NUM_FOLDS)]
    sums = {
        name: F.sum(
            F.when(F.col("fold") == fold_id, F.col("count")).otherwise(0)
        ).alias(name)
        for fold_id, name in enumerate([*folds, "raw"])
    }
    counts, totals = materialize_with_metrics(
        _count_ngrams_by_bucket(raw.union(trusted), buckets)
        .groupBy("bucket")
        .agg(*sums.values()),
        **{name: F.sum(name) for name in sums},
    )

    def log_ratio(train_folds: list[str]) -> Column:
        expected = F.col("raw") * (
            sum(totals[name] or 0 for name in train_folds) / (totals["raw"] or 1)
        )
        ratio = (sum(map(F.col, train_folds)) + prior) / (expected + prior)
        return F.round(_SCALE * F.log(ratio)).cast("int")

    fold_sets = [
        folds,
        *([name for name in folds if name != held_out] for held_out in folds),
    ]
    bucket_ratios = dict(
        counts.select("bucket", F.array(*map(log_ratio, fold_sets))).collect()
    )
    tables = zip(
        *(bucket_ratios.get(bucket, [0] * len(fold_sets)) for bucket in range(buckets))
    )
    full_table, *cv_tables = (",".join(map(str, table)) for table in tables)
    model = QualityModel(buckets, full_table)

    score = _mean_log_ratio(
        QualityModel(buckets, ",".join(cv_tables)), F.col("fold") * buckets
    )
    calibration_df = _with_ngrams(trusted).filter(F.size("words") >= min_words)
    # Round the scores so that the histogram size does not grow with the number of texts.
    scores = calibration_df.select(
        with_pushdown_barrier(F.round(score, 4)).alias("score")
    )
    histogram = scores.groupBy("score").count().collect()
    if not histogram:
        return model
    median = _histogram_median(histogram)
    stddev = _MAD_TO_STDDEV * _histogram_median(
        [(abs(x - median), count) for x, count in histogram]
    )
    return replace(model, threshold=median - max(num_stddevs * stddev, min_margin))


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``text`` statistics, the mean ``log_ratio`` per n-gram, and pass/fail flags.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars``,
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in a trigram that occurs more than once).
    ``base_failed`` flags documents with too few words or too much repetition. ``kept`` is true for
    the remaining documents whose score is at or above the model's threshold.

    Null text is treated as empty: all its metrics are 0 and it fails. Long texts are not truncated.
    All rows are returned, including duplicates, and existing columns with these names are replaced.
    """
    df = _with_repeat_candidates(
        _with_ngrams(docs.select("text", F.struct("*").alias("row")))
    )
    df = df.withColumn(
        "lines",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)),
    )
    without_symbols = F.regexp_replace("text", _SYMBOLS_PATTERN, "")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.octet_length("text") - F.octet_length(without_symbols),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    metrics = with_pushdown_barrier(
        F.struct(*count_cols, _mean_log_ratio(model).alias("log_ratio"))
    )
    passthrough = F.col("row").dropFields(*counts, "log_ratio").alias("row")
    df = df.select(passthrough, metrics.alias("measures")).select("row.*", "measures.*")
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    failed = (F.col("n_words") < min_words) | repetitive
    return df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= model.threshold),
        }
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct ``text`` values, grouping only the texts with a duplicate fingerprint."""
    texts = docs.select(sanitize_text().alias("text"), text_key().alias("key"))
    dup_keys = materialize_lookup(
        texts.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    deduplicated = texts.join(dup_keys, "key", "left_semi").select("text").distinct()
    return texts.join(dup_keys, "key", "left_anti").select("text").union(deduplicated)


def _histogram_median(histogram: list[tuple[float, int]]) -> float:
    values, counts = zip(*sorted(histogram))
    ranks = list(accumulate(counts))
    return (
        sum(values[bisect_left(ranks, (ranks[-1] + offset) // 2)] for offset in (1, 2))
        / 2
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Split ``text`` into ``words`` and add unigram (``singles``) and bigram (``pairs``) hashes.

    Spark interprets higher-order function lambdas per element, so the lambdas here and below are
    kept minimal and each array gets its own column.
    """
    normalized = F.regexp_replace("text", r"[\x09-\x0D]", " ")
    return (
        df.withColumn("text", sanitize_text())
        .withColumn(
            "words", with_pushdown_barrier(F.array_remove(F.split(normalized, " "), ""))
        )
        .withColumn("singles", F.transform("words", lambda word: F.hash(word)))
        .withColumn(
            "pairs",
            F.zip_with(
                "singles", _array_drop_first("singles", 1), lambda a, b: F.hash(a, b)
            ),
        )
    )


def _array_drop_first(array_col: str, n: int) -> Column:
    return F.slice(array_col, n + 1, F.size(array_col))


def _count_ngrams_by_bucket(texts: DataFrame, buckets: int) -> DataFrame:
    ngram = F.explode(F.concat("singles", "pairs")).alias("ngram")
    ngrams = _with_ngrams(texts).select("fold", ngram)
    return ngrams.groupBy(
        "fold", F.pmod("ngram", F.lit(buckets)).alias("bucket")
    ).count()


def _mean_log_ratio(model: QualityModel, offset: Column | int = 0) -> Column:
    """Return the mean log-ratio of a row's n-grams, using the buckets starting at ``offset``."""
    # The optimizer constant-folds this into a single array literal.
    table = F.split(F.lit(model.log_ratios), ",").cast("array<long>")
    total = F.aggregate(
        F.concat("singles", "pairs"),
        F.lit(0).cast("long"),
        lambda acc, ngram: acc + table[F.pmod(ngram, F.lit(model.buckets)) + offset],
    )
    return total / (2.0 * _SCALE * F.greatest(F.size("pairs"), F.lit(1)))


def _with_repeat_candidates(df: DataFrame) -> DataFrame:
    """Add ``suspects``: the trigrams whose hash repeats within the document, sorted by text."""

    def pair_if_same_hash(tag: Column, next_tag: Column) -> Column:
        return F.when(
            F.shiftright(tag.bitwiseXOR(next_tag), 32) == 0, F.array(tag, next_tag)
        )

    def resolve_trigram(tag: Column) -> Column:
        position = tag.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = F.concat_ws(
            " ", *(F.col("words")[position + offset] for offset in range(3))
        )
        return F.struct(trigram.alias("window"), position.alias("position"))

    third_words = _array_drop_first("singles", 2)
    trigrams = F.slice(
        F.zip_with("pairs", third_words, lambda a, b: F.hash(a, b)),
        1,
        F.size(third_words),
    )
    tags = F.transform(
        "triples", lambda x, i: F.shiftleft(x.cast("long"), 32).bitwiseOR(i)
    )
    has_duplicates = F.size(F.array_distinct("triples")) < F.size("triples")
    dup_tags = F.flatten(
        F.array_compact(
            F.zip_with("tags", _array_drop_first("tags", 1), pair_if_same_hash)
        )
    )
    return (
        df.withColumn("triples", trigrams)
        .withColumn(
            "tags", F.when(has_duplicates, F.sort_array(tags)).otherwise(F.array())
        )
        .withColumn(
            "suspects",
            F.sort_array(F.transform(F.array_distinct(dup_tags), resolve_trigram)),
        )
    )


def _count_repeated_words() -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return trigram["window"].isin(
            *(F.get("suspects", i + offset)["window"] for offset in (-1, 1))
        )

    def word_positions(trigram: Column) -> Column:
        return F.array(*(trigram["position"] + offset for offset in range(3)))

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter("suspects", is_repeated), word_positions))
        )
    )
