"""Near-duplicate detection using a Chosen Path Jaccard self-join on word shingles.

1. Identical texts are deduplicated into one *node*, so exact duplicates add no further cost.
2. Nodes are bucketed by Chosen Path hashing over several runs. Small buckets are searched by brute
   force on sketches. Large buckets are split recursively, unless their members are too similar for
   splitting to separate them. This step shuffles only ids and sketches.
3. Candidate nodes are partitioned into *cells* of bounded size, and cells that share a candidate
   group are compared exactly, in pairs called *tiles*. Each node pair falls in one tile however
   many runs found it, so a tile can count its edges instead of emitting them.
4. Deduplication needs the classes but not every edge. In that case, the cells of a large cluster
   are first compared only with their neighbours, and nodes connected this way are not compared
   with each other again.

There are no false positives. A pair at the threshold is found with probability ``recall``, and the
false negative rate falls steeply as similarity increases.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations, groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import chosen_paths, words
from gaugeline.llm.rows import join_findings, select_keyed_texts
from gaugeline.llm.workers import map_partitions, split_batches
from gaugeline.plans.components import connected_components
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize_coalesced,
    materialize_lookup_with_metrics,
)

_CELL_BYTES = 8 << 20
_MIN_CELL_SIZE = 100
_NODES_PER_TASK = 20_000
_SIMILARITY_SAMPLE_SIZE = 6
# Clusters that fill more cells than this are worth connecting before their tiles are built.
_LARGE_CLUSTER_THRESHOLD = 8
# Sentinel ``piece`` value for nodes not known to belong to a large connected component.
_NO_COMPONENT = -1


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity criteria and partitioning settings for the self-join."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    # Buckets of up to this many nodes are searched by brute force.
    bucket_limit: int = 250
    # Buckets with a mean similarity of at least (1 - slack) * threshold are also brute-forced.
    slack: float = 0.2
    cell_nodes: int = 800

    def __post_init__(self):
        sizes = (self.shingle_words, self.bucket_limit, self.cell_nodes)
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and min(sizes) > 0):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), and sizes positive"
            )


def assign_near_duplicate_classes(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets reaches the threshold.
    Shingles are built from lowercased words split on whitespace. ``n_links`` is the number of other
    rows linked to the document, ``class_id`` is the lowest id in its connected component, and
    ``copy_of`` is the lowest id with identical text.

    Null text is treated as empty. A text shorter than a shingle becomes a single shingle, so all
    texts without words form one class. Long texts are not truncated. Repeated rows count as exact
    duplicates. ``class_id`` is null only if every id in the class is null. Empty input yields empty
    output, and other columns are ignored.
    """
    classified = _assign_classes(docs, settings, _find_all_edges)
    return classified.select("doc_id", "class_id", "n_links", "copy_of")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep only the row with the lowest id in each class from ``assign_near_duplicate_classes``.

    Ties between different texts are broken by fingerprint, and between repeated rows arbitrarily.
    """
    linked_docs = _assign_classes(docs, settings, _find_spanning_edges).filter(
        F.col("n_links") > 0
    )
    duplicate_keys, metrics = materialize_lookup_with_metrics(
        linked_docs.groupBy("doc_id", "text_key", "leads")
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
        .drop("count"),
        repeated=F.count_if("leads"),
    )
    unique_docs = join_findings(docs, duplicate_keys, "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    canonical_keys = duplicate_keys.filter("leads").select(
        "doc_id", "text_key", F.col("text_key").alias("_key")
    )
    repeated_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    repeated_docs = join_findings(repeated_docs, canonical_keys, "inner")
    return unique_docs.union(repeated_docs.dropDuplicates(["_key"]).select("row.*"))


def find_similar_pairs(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return similar pairs of distinct texts: ``doc_id``, ``other_id`` and their exact ``jaccard``.

    Each text is identified by its lowest id, the ``copy_of`` of ``assign_near_duplicate_classes``.
    """

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, left, right, jaccard in _iter_edges_by_tile(batches, settings):
            ids = pa.array([member["doc_id"] for member in members], pa.int64())
            yield pa.record_batch(
                {"a": ids.take(left), "b": ids.take(right), "jaccard": jaccard}
            )

    nodes = _build_nodes(_minhash_documents(docs, settings))
    groups = _find_candidate_groups(nodes, settings)
    cells = _assign_cells(_assign_clusters(groups, nodes, settings))
    tiles = _build_tiles(docs, cells, _find_probe_cells(groups, cells))
    return map_partitions(tiles, emit_pairs, "a long, b long, jaccard double").select(
        F.when(F.col("a") > F.col("b"), F.col("b"))
        .otherwise(F.col("a"))
        .alias("doc_id"),
        F.when(F.col("a") > F.col("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("other_id"),
        "jaccard",
    )


def _assign_classes(
    docs: DataFrame,
    settings: SimilarityJoinSettings,
    find_edges: Callable[..., DataFrame],
) -> DataFrame:
    hashed_docs = _minhash_documents(docs, settings)
    nodes = _build_nodes(hashed_docs)
    groups = _find_candidate_groups(nodes, settings)
    clusters = _assign_clusters(groups, nodes, settings)
    edge_counts = materialize_coalesced(find_edges(docs, groups, clusters, settings))
    linked_nodes = materialize_coalesced(
        edge_counts.groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(_find_components(edge_counts), "node")
        .join(nodes.drop("tokens"), "node", "right")
        .filter(F.col("partners").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    canonical_keys = materialize_lookup(
        linked_nodes.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    classes = linked_nodes.join(canonical_keys, "component").select(
        "text_key",
        F.col("doc_id").alias("copy_of"),
        F.col("leader.doc_id").alias("class_id"),
        (F.col("leader.text_key") == F.col("text_key")).alias("leading_text"),
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return hashed_docs.join(materialize_lookup(classes), "text_key", "left").select(
        "doc_id",
        "text_key",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        (F.col("leading_text") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias(
            "leads"
        ),
    )


def _minhash_documents(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Replace each row's text with its MinHash signature, stored in ``tokens``."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = chosen_paths.hash_shingles(
                batch["text"], settings.shingle_words
            )
            signatures = pa.array(
                map(np.ndarray.tobytes, chosen_paths.compute_minhashes(*shingle_sets)),
                pa.binary(),
            )
            yield batch.drop_columns(["text"]).append_column("tokens", signatures)

    texts = select_keyed_texts(docs).withColumn("size", F.octet_length("text"))
    schema = "doc_id long, text_key binary, size int, tokens binary"
    return materialize_coalesced(
        map_partitions(texts, add_signatures, schema), _NODES_PER_TASK
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, lowest doc id and ``copies`` count."""
    distinct_texts = rows.groupBy("text_key", "size", "tokens").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    nodes = distinct_texts.withColumn("node", F.monotonically_increasing_id())
    return materialize_coalesced(nodes, _NODES_PER_TASK)


def _find_candidate_groups(
    nodes: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Split recursively into candidate groups: ``group``, ``node`` and the ``lowest`` node id."""
    signatures = nodes.select("node", "tokens")
    frontier = signatures.withColumn("paths", F.array(F.lit(0).cast("long")))
    small_buckets, dense_groups = [], []
    for num_runs in chosen_paths.runs_per_pass(settings.threshold, settings.recall):
        members = _expand_frontier(frontier, settings.threshold, num_runs)
        bucket_sizes = members.groupBy("path").count()
        large_buckets, metrics = materialize_lookup_with_metrics(
            bucket_sizes.filter(F.col("count") > settings.bucket_limit),
            buckets=F.count("*"),
        )
        small_buckets.append(members.join(large_buckets, "path", "left_anti"))
        if not metrics["buckets"]:
            break
        large_bucket_nodes = materialize_coalesced(
            members.join(large_buckets, "path", "left_semi")
        )
        is_dense = _mean_similarity() >= (1 - settings.slack) * settings.threshold
        bucket_stats, metrics = materialize_lookup_with_metrics(
            large_bucket_nodes.groupBy("path").agg(
                is_dense.alias("dense"), F.min("node").alias("lowest")
            ),
            loose=F.count_if(~F.col("dense")),
        )
        large_bucket_nodes = large_bucket_nodes.join(bucket_stats, "path")
        dense_groups.append(
            large_bucket_nodes.filter("dense").select(
                F.col("path").alias("group"), "node", "lowest"
            )
        )
        if not metrics["loose"]:
            break
        sparse_by_node = large_bucket_nodes.filter(~F.col("dense")).groupBy("node")
        paths = materialize_lookup(
            sparse_by_node.agg(F.collect_list("path").alias("paths"))
        )
        frontier = materialize_coalesced(
            signatures.join(paths, "node"), _NODES_PER_TASK
        )
    small_groups = _search_small_buckets(
        reduce(DataFrame.union, small_buckets), settings
    )
    return materialize_coalesced(
        reduce(DataFrame.unionByName, dense_groups, small_groups).distinct()
    )


def _expand_frontier(frontier: DataFrame, threshold: float, num_runs: int) -> DataFrame:
    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), 1024):
                batch = input_batch[start : start + 1024]
                signatures = (
                    words.Utf8Buffer(batch["tokens"])
                    .data.view("<u2")
                    .reshape(len(batch), -1)
                )
                paths = batch["paths"].flatten().to_numpy().view(np.uint64)
                row_indexes = batch["paths"].value_parent_indices().to_numpy()
                paths, row_indexes = chosen_paths.extend_paths(
                    paths, row_indexes, signatures, threshold, num_runs
                )
                columns = [
                    batch["node"].to_numpy(),
                    *chosen_paths.compute_bit_sketches(signatures).T,
                ]
                yield pa.record_batch(
                    [
                        paths.view(np.int64),
                        *(column[row_indexes] for column in columns),
                    ],
                    ["path", "node", "low_bits", "high_bits"],
                )

    return map_partitions(
        frontier,
        expand_partition,
        "path long, node long, low_bits long, high_bits long",
    )


def _mean_similarity() -> Column:
    """Return an aggregate that estimates mean similarity from a hash-based sample of sketches."""
    sampled_sketches = [
        [
            F.min_by(bits, F.xxhash64("path", "node", F.lit(k)))
            for bits in ("low_bits", "high_bits")
        ]
        for k in range(_SIMILARITY_SAMPLE_SIZE)
    ]
    hamming_distances = [
        F.bit_count(a.bitwiseXOR(b))
        for pair in combinations(sampled_sketches, 2)
        for a, b in zip(*pair)
    ]
    return 1 - 2 * reduce(add, hamming_distances) / (64 * len(hamming_distances))


def _search_small_buckets(
    members: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Compare all sketch pairs in each bucket and group the nodes connected by similar sketches."""
    max_distance = chosen_paths.sketch_tolerance(settings.threshold, settings.recall)

    def build_groups(paths, nodes, low_bits, high_bits) -> pa.RecordBatch:
        candidate_pairs = [np.empty((2, 0), np.int64)]
        for left, right in chosen_paths.iter_equal_key_pairs(paths):
            distance = sum(
                np.bitwise_count(x[left] ^ x[right]) for x in (low_bits, high_bits)
            )
            candidate_pairs.append(np.array([left, right])[:, distance <= max_distance])
        roots = chosen_paths.label_components(
            len(nodes), *np.concatenate(candidate_pairs, axis=1)
        )
        # Derive each group id from its members so that a group found by several runs counts once.
        group_ids = np.zeros(len(nodes), np.uint64)
        np.add.at(group_ids, roots, words.mix64(nodes + 1))
        has_match = np.bincount(roots, minlength=1)[roots] > 1
        columns = {"group": group_ids[roots], "node": nodes, "lowest": nodes[roots]}
        return pa.record_batch(
            {k: x[has_match].view(np.int64) for k, x in columns.items()}
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((4, 0), np.uint64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [x.to_numpy().view(np.uint64) for x in batch.columns]]
            )
            last_bucket_start = np.argmax(buffer[0] == buffer[0, -1])
            yield build_groups(*buffer[:, :last_bucket_start])
            buffer = buffer[:, last_bucket_start:]
        yield build_groups(*buffer)

    buckets = members.repartition("path").sortWithinPartitions("path", "node")
    return map_partitions(
        buckets, search_partition, "group long, node long, lowest long"
    )


def _find_all_edges(
    docs: DataFrame,
    groups: DataFrame,
    families: DataFrame,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Count all edges within the groups, except those inside a known component (``piece``)."""
    cells = _assign_cells(families)
    return _tally_links(
        _build_tiles(docs, cells, _find_probe_cells(groups, cells)), settings
    )


def _find_spanning_edges(
    docs: DataFrame,
    groups: DataFrame,
    families: DataFrame,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Count a subset of edges that yields the same connected components as ``_find_all_edges``.

    The cells of a large cluster form a ring, so each text is compared in three tiles. A resulting
    component larger than one cell becomes a ``piece``, and its nodes are then compared only with
    nodes outside it.
    """

    def find_oversized(members: DataFrame, key: str, cells: int) -> DataFrame:
        return (
            members.groupBy(key)
            .agg((F.sum("load") > cells).alias("full"))
            .filter("full")
        )

    large_clusters, metrics = materialize_lookup_with_metrics(
        find_oversized(families, "family", _LARGE_CLUSTER_THRESHOLD), n=F.count("*")
    )
    if not metrics["n"]:
        return _find_all_edges(docs, groups, families, settings)
    cells = _assign_cells(families.join(large_clusters, "family", "left_semi"))
    ring_probes = cells.select(
        "node", F.array(*map(_cell_at_offset, (-1, 0, 1))).alias("cells")
    )
    ring_edge_counts = materialize_coalesced(
        _tally_links(_build_tiles(docs, cells, ring_probes), settings)
    )

    members = materialize_coalesced(
        families.join(_find_components(ring_edge_counts), "node", "left")
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    members = members.join(
        materialize_lookup(find_oversized(members, "component", 1)), "component", "left"
    )
    large_component = F.when(F.col("full"), F.col("component")).otherwise(_NO_COMPONENT)
    return ring_edge_counts.union(
        _find_all_edges(
            docs, groups, members.withColumn("piece", large_component), settings
        )
    )


def _find_components(edge_counts: DataFrame) -> DataFrame:
    spanning_edges = edge_counts.filter(F.col("node") != F.col("root")).select(
        "node", "root"
    )
    return connected_components(spanning_edges.toDF("a", "b"))


def _find_probe_cells(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """For each ``node``, find the ``cells`` outside its ``piece`` that share a group with it."""

    def is_outside_component(other: Column) -> Column:
        return (other["piece"] != F.col("piece")) | (other["piece"] == _NO_COMPONENT)

    assignments = materialize_coalesced(
        groups.join(cells, "node").select("group", "node", "piece", "cell")
    )
    group_cells = materialize_lookup(
        assignments.groupBy("group")
        .agg(F.collect_set(F.struct("piece", "cell")).alias("all"))
        .withColumn("piece", F.explode(F.array_distinct("all.piece")))
        .select(
            "group",
            "piece",
            F.filter("all", is_outside_component)["cell"].alias("cells"),
        )
    )
    return (
        assignments.join(group_cells, ["group", "piece"])
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("cells"))).alias("cells"))
    )


def _build_tiles(docs: DataFrame, cells: DataFrame, visits: DataFrame) -> DataFrame:
    """Replicate each candidate's text once per probe cell and partition the result by tile."""
    members = cells.select("doc_id", "text_key", "node", "copies", "cell")
    texts = join_findings(select_keyed_texts(docs).drop("text_key"), members, "inner")
    texts_with_probes = texts.dropDuplicates(["node"]).join(visits, "node")
    return (
        texts_with_probes.withColumn("other", F.explode("cells"))
        .withColumns(
            {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
        )
        .drop("cells", "other")
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "node")
    )


def _assign_clusters(
    groups: DataFrame, nodes: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Assign each candidate a cluster (``family``) and a ``load``, its fraction of cell capacity.

    Clustering does not affect correctness; co-locating near duplicates reduces the number of tiles.
    """
    parents = materialize_lookup(
        groups.groupBy("node").agg(F.min("lowest").alias("lowest"))
    )
    candidates = nodes.drop("tokens").join(parents, "node")
    clusters = materialize_coalesced(
        candidates.join(parents.toDF("lowest", "family"), "lowest")
    )
    load = F.greatest(F.col("size") / _CELL_BYTES, F.lit(1 / settings.cell_nodes))
    return clusters.withColumns(
        {"load": load, "piece": F.lit(_NO_COMPONENT).cast("long")}
    )


def _assign_cells(families: DataFrame) -> DataFrame:
    """Assign each candidate a ``cell``. Nodes in a cell share the same ``family`` and ``piece``."""
    # Split large clusters more finely than memory requires, so that every partition gets a tile.
    num_partitions = int(families.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_cells = F.least(
        F.count("*") / _MIN_CELL_SIZE, F.lit((2 * num_partitions) ** 0.5)
    )
    keys = ["family", "piece"]
    cell_counts = families.groupBy(keys).agg(
        F.ceil(F.greatest(F.sum("load"), min_cells)).alias("parts")
    )
    members = families.join(
        materialize_lookup(cell_counts.filter(F.col("parts") > 1)), keys, "left"
    )
    columns = ["doc_id", "text_key", "node", "copies", *keys, "parts"]
    return materialize_lookup(members.select(*columns, _cell_at_offset().alias("cell")))


def _cell_at_offset(further: int = 0) -> Column:
    """Return the cell at offset ``further`` from the node's own cell in its cluster's ring."""
    cell_index = F.pmod(F.xxhash64("node"), F.col("parts"))
    return F.xxhash64("family", "piece", F.pmod(cell_index + further, F.col("parts")))


def _iter_edges_by_tile(
    batches: Iterator[pa.RecordBatch], settings: SimilarityJoinSettings
) -> Iterator[tuple[tuple[dict, ...], np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's members, the endpoint indexes of its edges, and their similarities."""

    def iter_shingled_rows() -> Iterator[tuple[dict, np.ndarray]]:
        for batch in split_batches(batches):
            shingles, offsets = chosen_paths.hash_shingles(
                batch["text"], settings.shingle_words
            )
            yield from zip(
                batch.drop_columns(["text"]).to_pylist(),
                np.split(shingles, offsets[1:]),
            )

    for (low, high), tile in groupby(
        iter_shingled_rows(), lambda x: (x[0]["low"], x[0]["high"])
    ):
        members, shingle_sets = zip(*tile)
        jaccard = chosen_paths.jaccard_matrix(shingle_sets)
        if low != high:
            cell_ids = np.array([member["cell"] for member in members])
            jaccard[cell_ids[:, None] == cell_ids] = 0
        left, right = np.nonzero(jaccard >= settings.threshold)
        if len(left):
            yield members, left, right, jaccard[left, right]


def _tally_links(tiles: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Return the matching document count (``partners``) and ``root`` per tile and linked node."""

    def iter_tile_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for members, left, right, _ in _iter_edges_by_tile(batches, settings):
            nodes, copies = np.array(
                [(member["node"], member["copies"]) for member in members]
            ).T
            match_counts = np.zeros(len(nodes), np.int64)
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            roots = nodes[chosen_paths.label_components(len(nodes), left, right)]
            yield np.array([nodes, match_counts, roots])[:, match_counts > 0]

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_tile_counts(batches), 256):
            yield pa.record_batch(
                list(np.hstack(chunk).copy()), ["node", "partners", "root"]
            )

    return map_partitions(tiles, count_edges, "node long, partners long, root long")
