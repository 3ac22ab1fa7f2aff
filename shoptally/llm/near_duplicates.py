"""Exact and near-duplicate detection using Order MinHash and banded alignment.

Two texts are linked if they share a sketch, which puts them in the same bucket, and their alignment
meets the similarity threshold. Duplicate classes are the connected components of these links. Bucket
sizes are not capped, but buckets are never expanded into all pairs:

1. Texts with identical word sequences are collapsed into one node.
2. Each node is aligned with one leader, the most central node in its buckets. This resolves a large
   cluster of near-duplicates with one alignment per node.
3. In hot buckets, nodes with too many unique shingles to match any other node are pruned. This resolves
   large groups of documents that share only a template.
4. Buckets whose nodes still have different leaders are split into tiles of bounded size. Within a tile,
   an exact bound from a few parity bits per shingle rules out most nodes without reading their text.
5. The remaining pairs in a tile are aligned, closest first, skipping those already connected.

Step 4 compares the parity bits of a bucket's unresolved nodes with those of all its other nodes, so its
cost is still quadratic in the size of a cluster whose similarity is just below the threshold.
"""

import itertools
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from shoptally.llm import order_minhash
from shoptally.llm.tasks import (
    Batches,
    broadcast_if_few,
    join_documents,
    map_batches,
    map_texts,
    text_hash,
    sanitize_text,
)
from shoptally.llm.words import build_shingles, words
from shoptally.operators.graphs import connected_components
from shoptally.operators.joins import adaptive_join
from shoptally.session import get_cluster_parallelism
from shoptally.storage import Folder, materialize, scratch_folder

_SKETCH_TYPE = "struct<digest: binary, size: long, keys: array<long>, parity: binary>"
# Fixed per-node overhead added to a tile's load, in shingles. This also bounds the number of nodes per tile.
_NODE_LOAD = 1_000
# Above this many chunks, counting a node's shingles is cheaper than replicating it to all its tiles.
_HOT_BUCKET_CHUNKS = 12
# Parity bits per shingle once the texts are loaded; enough to filter out almost all dissimilar pairs.
_FINE_RESOLUTION = 32
_FOLLOWERS_PER_SALT = 1_000
_ROWS_PER_BATCH = 1_000


class SimilarityConfig(NamedTuple):
    """Near-duplicate matching parameters. By default, a pair at the threshold is missed with probability 3e-6."""

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 24
    picks: int = 4

    def sequences(self, texts: list[str]) -> list[np.ndarray]:
        return build_shingles(words(texts), self.shingle_words).by_text()


def find_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_load: int = 1 << 20,
) -> DataFrame:
    """Materialize `doc_id`, `text_hash`, `class_id`, `class_size` and `is_first` for each row of `docs`.

    The class id is the id of the class's first document, ordered by id with nulls last. Word comparison
    ignores case and punctuation, and a text shorter than a shingle is treated as a single shingle. Texts
    without words are duplicates only if they are equal ignoring whitespace; null is treated as empty.
    Repeated rows are duplicates and get the same values. Other columns are ignored, and empty input
    produces empty output. `tile_load` bounds the shingles on each side of a tile and does not affect the result.
    """
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        sketches = materialize(_sketch_documents(docs, config), scratch)
        nodes = materialize(_group_exact_duplicates(sketches), scratch)
        colliding = materialize(_find_colliding_nodes(nodes), scratch)
        texts = materialize(_get_node_texts(colliding, docs), scratch)

        followers = _link_to_leaders(
            colliding, texts, config, tile_load // _NODE_LOAD, scratch
        )
        labelled = colliding.join(followers, "node", "left").withColumn(
            "label", coalesce("leader", "node")
        )
        candidates = _filter_candidate_members(
            _assign_tiles(
                materialize(labelled, scratch), texts, config, tile_load, scratch
            ),
            config,
        )
        links = _align_in_tiles(adaptive_join(candidates, texts, ["node"]), config)
        return materialize(
            _assign_class_ids(
                sketches, nodes, _assign_components(followers, links, scratch)
            )
        )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one copy of the first document in each duplicate class, preserving all columns."""
    counts = (
        classes.filter("class_size > 1")
        .groupBy("doc_id", "text_hash", "is_first")
        .count()
    )
    duplicates = materialize(counts.filter("count > 1 OR NOT is_first"))
    unique_docs = join_documents(docs, broadcast_if_few(duplicates), "left_anti")
    repeated_first_keys = duplicates.filter("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    repeated_docs = join_documents(
        docs, broadcast_if_few(repeated_first_keys), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketcher = order_minhash.Sketcher(config.sketches, config.picks)

    def sketch_texts(texts: list[str]) -> Iterator[tuple]:
        for text, sequence in zip(texts, config.sequences(texts), strict=True):
            labelled = order_minhash.label_occurrences(sequence)
            digest = xxhash.xxh3_128_digest(
                sequence if len(sequence) else "".join(text.split()).encode()
            )
            yield digest, len(sequence), sketcher.keys(
                sequence, labelled
            ), order_minhash.parity(labelled)

    sketches = map_texts(sketch_texts, _SKETCH_TYPE, docs["text"]).alias("sketch")
    return docs.select(docs["doc_id"].cast("long"), text_hash(docs), sketches).select(
        "doc_id", "text_hash", "sketch.*"
    )


def _document_sort_key() -> Column:
    return struct(isnull("doc_id").alias("is_null"), "doc_id", "text_hash")


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct word sequence, with its `first` document and row count (`rows`)."""
    sketch_aggs = (first(name).alias(name) for name in ("size", "keys", "parity"))
    texts = sketches.groupBy("digest").agg(
        F.min(_document_sort_key()).alias("first"),
        count("*").alias("rows"),
        *sketch_aggs,
    )
    return texts.withColumn("node", monotonically_increasing_id())


def _explode_buckets(nodes: DataFrame, *columns: Column | str) -> DataFrame:
    return nodes.select(*columns, explode("buckets").alias("bucket"))


def _find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share `buckets` with other nodes. `centrality` is the total size of those buckets."""
    members = nodes.select("node", explode("keys").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    memberships = adaptive_join(members, shared_buckets, ["bucket"]).groupBy("node")
    return nodes.join(
        memberships.agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        ),
        "node",
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    doc_keys = broadcast_if_few(nodes.select("node", "first.doc_id", "first.text_hash"))
    texts = join_documents(docs, doc_keys, "inner").select(
        doc_keys["node"], sanitize_text(docs["text"]).alias("text")
    )
    return texts.dropDuplicates(["node"])


def _link_to_leaders(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    max_rejected: int,
    scratch: Folder,
) -> DataFrame:
    """Return verified (`node`, `leader`) links, at most one per node.

    Rejected nodes may form their own cluster, so leader selection is repeated among them until at most
    `max_rejected` remain or the acceptance rate is too low to justify another round.
    """

    def verify_pairs(node_texts: list[str], leader_texts: list[str]) -> Iterator[bool]:
        for pair in zip(
            config.sequences(node_texts), config.sequences(leader_texts), strict=True
        ):
            yield order_minhash.are_similar(*pair, config.similarity)

    is_similar = map_texts(verify_pairs, "boolean", col("text"), col("leader_text"))
    followers, pending = None, nodes
    while True:
        pairs = _join_pair_texts(materialize(_choose_leaders(pending), scratch), texts)
        compared = materialize(
            pairs.select("node", "leader", is_similar.alias("similar")), scratch
        )

        accepted = compared.filter("similar").drop("similar")
        followers = followers.union(accepted) if followers else accepted
        accepted_count, rejected_count = compared.agg(
            count_if("similar"), count_if(~compared.similar)
        ).first()
        if rejected_count <= max_rejected or 4 * accepted_count < rejected_count:
            return followers
        pending = nodes.join(compared.filter("NOT similar"), "node", "left_semi")


def _choose_leaders(nodes: DataFrame) -> DataFrame:
    """Choose the most central node in each node's buckets as its `leader`.

    A leader has fewer followers than its centrality, so a `salt` sized from that splits them into small groups.
    """
    members = _explode_buckets(
        nodes, "node", struct("centrality", "node").alias("rank")
    )
    leaders = members.groupBy("bucket").agg(F.max("rank").alias("best"))
    choices = (
        adaptive_join(members, leaders, ["bucket"])
        .groupBy("node")
        .agg(F.max("best").alias("best"))
    )
    salt = pmod(xxhash64("node"), ceil(col("best.centrality") / _FOLLOWERS_PER_SALT))
    return choices.select(
        "node", col("best.node").alias("leader"), salt.alias("salt")
    ).filter("node != leader")


def _join_pair_texts(choices: DataFrame, texts: DataFrame) -> DataFrame:
    leader_texts = (
        choices.select("leader", "salt")
        .distinct()
        .join(texts.toDF("leader", "leader_text"), "leader")
    )
    return choices.join(texts, "node").join(leader_texts, ["leader", "salt"])


def _assign_tiles(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_load: int,
    scratch: Folder,
) -> DataFrame:
    """Replicate nodes so that any two with a common bucket and different labels share at least one `tile`."""
    members = _explode_buckets(nodes, "node", "label", "size", "keys", "parity")
    mixed = materialize(_find_multi_label_buckets(members, tile_load), scratch)
    hot_buckets = mixed.filter(
        col("core_chunks") + col("stray_chunks") > _HOT_BUCKET_CHUNKS
    )
    if not hot_buckets.isEmpty():
        members = _prune_isolated_nodes(members, hot_buckets, texts, config, scratch)
        mixed = _find_multi_label_buckets(members, tile_load)
    return _deal(members, mixed)


def _find_multi_label_buckets(members: DataFrame, tile_load: int) -> DataFrame:
    """Return buckets with multiple labels. `core` is the highest-load label; `stray_chunks` covers the rest."""
    load = F.sum(col("size") + _NODE_LOAD).alias("load")
    labels = members.groupBy("bucket", "label").agg(
        load, F.min("size").alias("shortest")
    )
    buckets = labels.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("core"),
        ceil(F.max("load") / tile_load).alias("core_chunks"),
        ceil((F.sum("load") - F.max("load")) / tile_load).alias("stray_chunks"),
        F.min("shortest").alias("shortest"),
    )
    return buckets.filter("stray_chunks > 0")


def _prune_isolated_nodes(
    members: DataFrame,
    hot_buckets: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: Folder,
) -> DataFrame:
    """Remove nodes from `hot_buckets` that share too few shingles with all other hot-bucket nodes to match any."""

    def label_shingles(batch_texts: list[str]) -> Iterator[np.ndarray]:
        return (
            order_minhash.label_occurrences(sequence).view(np.int64)
            for sequence in config.sequences(batch_texts)
        )

    joined = adaptive_join(
        members, hot_buckets.select("bucket", "shortest"), ["bucket"], "left"
    )
    hot_nodes = (
        joined.filter("shortest IS NOT NULL")
        .groupBy("node", "size")
        .agg(F.min("shortest").alias("shortest"))
    )
    shingle = explode(map_texts(label_shingles, "array<long>", col("text"))).alias(
        "shingle"
    )
    by_shingle = (
        hot_nodes.join(texts, "node").select("node", shingle).groupBy("shingle")
    )
    unshared = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")

    size = col("size")
    similarity = config.similarity
    min_shared = (
        (size + greatest("shortest", size * similarity)) * similarity / (1 + similarity)
    )
    isolated = hot_nodes.join(unshared.groupBy("node").count(), "node").filter(
        size - col("count") < min_shared - 1e-6
    )
    isolated = materialize(
        isolated.select("node", lit(True).alias("is_loner")), scratch
    )
    return (
        joined.join(isolated, "node", "left")
        .filter("shortest IS NULL OR is_loner IS NULL")
        .select(members.columns)
    )


def _deal(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Hash-partition core and non-core nodes into chunks and pair them into tiles, skipping core-core pairs."""
    replicated = adaptive_join(members, mixed, ["bucket"]).selectExpr(
        "*",
        "if(label = core, stray_chunks + pmod(xxhash64(node), core_chunks), pmod(xxhash64(node), stray_chunks)) AS own",
        "explode(sequence(0, stray_chunks - 1 + if(label = core, 0, core_chunks))) AS other",
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return replicated.filter("own != other").select(
        tile.alias("tile"), *members.columns
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(
        get_cluster_parallelism(members.sparkSession), "tile"
    ).sortWithinPartitions("tile", "size")


def _iter_tiles(batches: Batches) -> Iterator[list[dict]]:
    def iter_rows() -> Iterator[dict]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                columns = (
                    column.to_numpy(zero_copy_only=False)
                    for column in batch.slice(offset, _ROWS_PER_BATCH)
                )
                yield from (
                    dict(zip(batch.schema.names, row, strict=True))
                    for row in zip(*columns, strict=True)
                )

    return (
        list(members)
        for _, members in itertools.groupby(iter_rows(), itemgetter("tile"))
    )


def _find_candidate_pairs(members: list[dict], similarity: float) -> np.ndarray:
    """Return the index pairs in a tile that need alignment, ordered by parity Hamming distance.

    `members` must be sorted by size. A pair that shares several buckets is only returned for the first one.
    """
    labels, sizes, keys = (
        np.array([member[name] for member in members])
        for name in ("label", "size", "keys")
    )
    earlier_keys = keys[:, : np.argmax(keys[0] == members[0]["bucket"])]
    window_ends = np.searchsorted(sizes, sizes / similarity + 1, "right")
    candidates, width = [np.empty((0, 3), np.int64)], 0
    for i, member in enumerate(members):
        others = i + np.flatnonzero(labels[i : window_ends[i]] != labels[i])
        if not len(others):
            continue
        if len(member["parity"]) != width:
            width, offset = len(member["parity"]), i
            bits = np.array(
                [
                    order_minhash.fold_parity(other["parity"], width)
                    for other in members[i:]
                ]
            )
        distances = np.bitwise_count(bits[others - offset] ^ bits[i - offset]).sum(
            axis=1, dtype=np.int64
        )
        matches = np.flatnonzero(
            distances
            <= order_minhash.max_edit_distance(sizes[others] + sizes[i], similarity)
        )
        if len(matches):
            matches = matches[
                (earlier_keys[others[matches]] != earlier_keys[i]).all(axis=1)
            ]
            candidates.append(
                np.column_stack(
                    [np.full(len(matches), i), others[matches], distances[matches]]
                )
            )
    pairs = np.concatenate(candidates)
    return pairs[np.argsort(pairs[:, 2]), :2]


def _filter_candidate_members(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members of each tile that appear in at least one candidate pair."""

    def filter_tiles(batches: Batches) -> Iterator[list]:
        for tile in _iter_tiles(batches):
            if candidates := [
                tile[i]
                for i in np.unique(_find_candidate_pairs(tile, config.similarity))
            ]:
                yield [
                    [candidate[name] for candidate in candidates]
                    for name in candidates[0]
                ]

    return map_batches(
        _partition_by_tile(members), filter_tiles, members.schema.simpleString()
    )


def _align_in_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return verified links (`a`, `b`) between labels, forming a spanning forest within each tile."""

    def align_tiles(batches: Batches) -> Iterator[list]:
        for tile in _iter_tiles(batches):
            sequences = [config.sequences([member["text"]])[0] for member in tile]
            for member, sequence in zip(tile, sequences, strict=True):
                member["parity"] = order_minhash.parity(
                    order_minhash.label_occurrences(sequence), _FINE_RESOLUTION
                )
            labels = np.array([member["label"] for member in tile])
            links = []
            for i, j in _find_candidate_pairs(tile, config.similarity):
                a, b = labels[i], labels[j]
                if a != b and order_minhash.are_similar(
                    sequences[i], sequences[j], config.similarity
                ):
                    labels[labels == max(a, b)] = min(a, b)
                    links.append((a, b))
            if links:
                yield list(zip(*links, strict=True))

    return map_batches(_partition_by_tile(members), align_tiles, "a long, b long")


def _assign_components(
    followers: DataFrame, links: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the `component` of each linked `node`. Leaf followers skip the connected components iteration."""
    leader_links = followers.join(
        followers.select(col("leader").alias("node")).distinct(), "node"
    )
    labels = connected_components(materialize(links.union(leader_links), scratch))
    labelled = adaptive_join(
        followers, labels.toDF("leader", "component"), ["leader"], "left"
    )
    return (
        labelled.select("node", coalesce("component", "leader").alias("component"))
        .union(labels)
        .distinct()
    )


def _assign_class_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    classes = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("class_size")
    )
    classes_by_digest = adaptive_join(
        labelled.select("digest", "component"), classes, ["component"]
    )
    return adaptive_join(sketches, classes_by_digest, ["digest"]).select(
        "doc_id",
        "text_hash",
        col("first.doc_id").alias("class_id"),
        "class_size",
        _document_sort_key().eqNullSafe(col("first")).alias("is_first"),
    )
