"""Exact and near-duplicate detection using ProbMinHash LSH banding and exact verification.

1. Sketch every text in one pass. Identical texts map to one node, regardless of how many rows contain them.
2. Bucket nodes whose signatures match in a band. Only the texts in shared buckets are read again.
3. Verify each node in a group with its leader, the smallest node across its buckets. This shuffles a text once
   and resolves nearly every group of duplicates, regardless of its size.
4. Exhaustively verify buckets that still contain several classes, in blocks of bounded size. A large group that
   collides in many bands is verified once, not once per band.

Tasks return only the edges that merge classes, never all similar pairs, and no candidate is missed:
any two near-duplicates that share a bucket end up in the same class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import list_array, iter_batch_slices
from shelfcast.llm.components import connected_components, merge_components
from shelfcast.llm.frames import (
    column,
    fingerprint,
    row_fingerprint,
    unique_column_name,
    text_bytes,
    with_text_columns,
)
from shelfcast.llm.hot_groups import group_totals, join_totals, with_totals
from shelfcast.llm.probminhash import (
    ROUNDING,
    fold_hashes,
    merge_similar,
    signatures,
    weighted_shingles,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.folders import stored

# Fixed per-text overhead in a verification task, measured in shingles.
_TEXT_OVERHEAD = 256


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate threshold and LSH candidate generation settings.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_slots) ** bands``: with
    the defaults, 6e-5 at 0.8 and 3e-7 at 0.85. ``block_shingles`` limits how much a task verifies at once;
    it never causes a pair that shares a bucket to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_shingles: int = 131_072

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots, self.block_shingles)
            < 1
        ):
            raise SettingsError(
                "the threshold must be in (0, 1] and all sizes positive"
            )


def near_duplicate_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one ``doc_id, class_id, class_size`` row per document.

    A class is a connected component of near-duplicate documents. Its id is its smallest ``doc_id`` and its
    size is its row count. Classes depend only on the text, ignoring case and whitespace. A text shorter
    than one shingle matches only texts with the same words, and all null and wordless texts form one class.
    Repeated rows are duplicates of each other; rows that share only an id are evaluated independently. A
    class id is null only if all ids in the class are null. Texts are compared in full at any length, other
    columns are ignored regardless of their names, and an empty input returns an empty DataFrame.
    """
    sketches, duplicates = _find_duplicates(documents, similarity, doc_id, text)
    labeled_df = Lookup(duplicates.drop("head_rows"), ["node"]).join(
        sketches.select("doc_id", "node"), "left"
    )
    return labeled_df.select(
        col("doc_id").alias(doc_id),
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per class from ``near_duplicate_classes``, with its columns unchanged.

    The row with the smallest id is kept, and ties are broken deterministically. Texts that appear in several
    rows with that id are rare and use a separate lookup, so all other texts are joined only once.
    """
    _, duplicates = _find_duplicates(documents, similarity, doc_id, text)
    node, class_id, head_rows, row_num = (
        unique_column_name(documents, name)
        for name in ("node", "class", "heads", "place")
    )
    class_lookup = Lookup(
        duplicates.select("node", "class_id", "head_rows").toDF(
            node, class_id, head_rows
        ),
        [node],
    )
    tie_lookup = Lookup(class_lookup.table.filter(col(head_rows) > 1), [node])
    keyed_df = documents.withColumn(node, fingerprint(text_bytes(text)))
    has_min_id = column(doc_id).eqNullSafe(col(class_id))
    unique_df = class_lookup.join(keyed_df, "left").filter(
        isnull(head_rows) | (has_min_id & (col(head_rows) == 1))
    )
    window = Window.partitionBy(node).orderBy(row_fingerprint(documents, text))
    tied_df = (
        tie_lookup.join(keyed_df)
        .filter(has_min_id)
        .withColumn(row_num, row_number().over(window))
    )
    return unique_df.union(tied_df.filter(col(row_num) == 1).drop(row_num)).drop(
        node, class_id, head_rows
    )


def _find_duplicates(
    documents: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row and the class of each text that has a duplicate."""
    keyed_df = documents.select(
        column(doc_id).alias("doc_id"),
        fingerprint(text_bytes(text)).alias("node"),
        text_bytes(text).alias("text"),
    )
    sketched_df = with_text_columns(
        keyed_df,
        "text",
        "size long, buckets array<long>",
        partial(_compute_sketches, similarity),
    )
    sketches = stored(sketched_df.drop("text"))

    nodes = sketches.drop("doc_id").dropDuplicates(["node"])
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    candidates = stored(
        join_totals(
            members, group_totals(members, "bucket").filter("count > 1"), "bucket"
        )
    )
    candidate_lookup = Lookup(candidates.select("node").distinct(), ["node"])
    texts = stored(
        candidate_lookup.join(keyed_df.drop("doc_id")).dropDuplicates(["node"])
    )

    followers = _assign_leaders(candidates)
    roots = connected_components(
        _verify(_assign_groups_by_leader(followers, similarity), texts, similarity)
    )
    unresolved_df = _prune_candidates(
        _find_unresolved_buckets(candidates, roots), texts, similarity
    )
    assignments = _assign_groups_by_block_pair(
        _merge_overlapping_buckets(unresolved_df, followers, roots, similarity),
        similarity,
    )
    return sketches, _assign_class_ids(
        sketches,
        stored(merge_components(roots, _verify(assignments, texts, similarity))),
    )


def _compute_sketches(similarity: Similarity, texts: pa.Array) -> list[pa.Array]:
    """Compute each text's size, which counts toward the block limit, and its bucket in every band."""
    shingles = weighted_shingles(texts, similarity.shingle_words)
    signature_matrix = signatures(shingles, similarity.bands * similarity.band_slots)
    bands = signature_matrix.reshape(
        len(texts), similarity.bands, similarity.band_slots
    )
    buckets = fold_hashes(bands).view(np.int64) + np.arange(similarity.bands)
    sizes = [len(text.keys) + _TEXT_OVERHEAD for text in shingles]
    return [sizes, list_array(buckets.ravel(), [similarity.bands] * len(texts))]


def _num_blocks(size: Column, similarity: Similarity) -> Column:
    return greatest(ceil(size / similarity.block_shingles), lit(1))


def _assign_leaders(candidates: DataFrame) -> DataFrame:
    """Return ``node, size, leader`` for nodes that share a bucket with a smaller node; the smallest is the leader."""
    bucket_leaders = with_totals(candidates, "bucket", leader=F.min("node"))
    return stored(
        bucket_leaders.groupBy("node", "size")
        .agg(F.min("leader").alias("leader"))
        .filter("node != leader")
    )


def _assign_groups_by_leader(followers: DataFrame, similarity: Similarity) -> DataFrame:
    """Group each node with its leader. A leader with many followers is replicated across block-sized groups."""
    leader_totals = group_totals(
        followers, "leader", blocks=_num_blocks(F.sum("size"), similarity)
    )
    block = pmod(xxhash64("node"), "blocks").alias("block")
    follower_blocks = join_totals(followers, leader_totals, "leader").select(
        "leader", block, "node"
    )
    leader_blocks = leader_totals.select(
        "leader", explode(sequence(lit(0), col("blocks") - 1)), "leader"
    )
    return follower_blocks.union(leader_blocks).select(
        xxhash64("leader", "block").alias("group"),
        "node",
        col("node").alias("root"),
        lit(True).alias("pivot"),
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_unresolved_buckets(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-class buckets, flagging those not in the bucket's largest class as ``outsider``."""
    members = _with_roots(candidates, roots)
    class_totals = members.groupBy("bucket", "root").agg(
        F.sum("size").alias("size"), count("*").alias("count")
    )
    bucket_totals = class_totals.groupBy("bucket").agg(
        F.sum("count").alias("count"),
        F.max(struct("size", "root"))["root"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("outside_size"),
    )
    unresolved_df = join_totals(members, bucket_totals, "bucket").filter(
        "outside_size > 0"
    )
    return stored(
        unresolved_df.withColumn("outsider", col("root") != col("largest")).drop(
            "largest"
        )
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune unrelated texts from buckets inflated by shared boilerplate, in linear time and without losing matches.

    The similarity of two texts is at most the weight of their shared shingles. If a text's shingles that occur
    in any other class weigh less than the threshold in total, it cannot match a text outside its class.
    """
    is_oversized = col("outside_size") > similarity.block_shingles
    oversized_df = members.filter(is_oversized)
    if oversized_df.isEmpty():
        return members

    def compute_shingle_arrays(batch: pa.Array) -> list[pa.Array]:
        shingles = weighted_shingles(batch, similarity.shingle_words)
        keys, weights = (np.concatenate(values) for values in zip(*shingles))
        return [
            list_array(values, [len(text.keys) for text in shingles])
            for values in (keys.view(np.int64), weights)
        ]

    member_texts = texts.join(
        oversized_df.select("node", xxhash64("root").alias("owner")).distinct(), "node"
    )
    shingled_df = with_text_columns(
        member_texts,
        "text",
        "key array<long>, weight array<double>",
        compute_shingle_arrays,
    )
    shingles = shingled_df.select("node", "owner", inline(arrays_zip("key", "weight")))
    repeated_keys = group_totals(
        shingles, "key", common=F.min("owner") != F.max("owner")
    ).filter("count > 1")
    shared_weights = (
        join_totals(shingles, repeated_keys, "key")
        .filter("common")
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )
    eligible_nodes = shared_weights.filter(
        col("weight") >= similarity.threshold - ROUNDING
    )
    return stored(
        members.filter(~is_oversized).unionByName(
            oversized_df.join(eligible_nodes, "node", "left_semi")
        )
    )


def _merge_overlapping_buckets(
    members: DataFrame, followers: DataFrame, roots: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge overlapping buckets when doing so reduces text replication.

    Buckets are grouped by ``family``, the smallest leader of their members. This combines a group's buckets across
    bands without chaining through the whole corpus. While all outsiders fit in one block, replication is only linear.
    """
    outsider_sizes = (
        members.filter("outsider").groupBy("bucket").agg(F.sum("size").alias("size"))
    )
    if outsider_sizes.filter(col("size") > similarity.block_shingles).isEmpty():
        return members
    member_leaders = members.select("bucket", "node", "size").join(
        followers.drop("size"), "node", "left"
    )
    member_families = with_totals(
        member_leaders, "bucket", family=xxhash64(F.min(coalesce("leader", "node")))
    )
    layouts = stack(lit(2), col("bucket"), lit(False), col("family"), lit(True)).alias(
        "bucket", "pooled"
    )
    layout_members = _find_unresolved_buckets(
        stored(member_families.select("node", "size", "family", layouts).distinct()),
        roots,
    )
    replicated_size = col("size") * _num_blocks(col("outside_size"), similarity)
    savings = F.sum(when(col("pooled"), -replicated_size).otherwise(replicated_size))
    return stored(
        with_totals(layout_members, "family", pays=savings > 0)
        .filter("pooled = pays")
        .select(*members.columns)
    )


def _assign_groups_by_block_pair(
    members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each outsider block with every other block in its bucket, skipping pairs within the largest class."""
    is_outsider = col("outsider")
    block = col("block")
    other_block = col("other")
    bucket_totals = group_totals(
        members,
        "bucket",
        outer=_num_blocks(F.sum(when(is_outsider, col("size"))), similarity),
        inner=_num_blocks(F.sum(when(~is_outsider, col("size"))), similarity),
        open=bool_or(is_outsider),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    unresolved_df = join_totals(members, bucket_totals, "bucket").filter("open")
    assignments = unresolved_df.select(
        "*",
        when(is_outsider, pmod(node_hash, n_outer))
        .otherwise(n_outer + pmod(node_hash, n_inner))
        .alias("block"),
        explode(
            sequence(
                lit(0), when(is_outsider, n_outer + n_inner).otherwise(n_outer) - 1
            )
        ).alias("other"),
    )
    group_key = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    )
    return assignments.filter(block != other_block).select(
        group_key.alias("group"), "node", "root", (block < other_block).alias("pivot")
    )


def _verify(seats: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges from each root to the smallest root connected to it by near-duplicates within a group.

    ``seats`` assigns nodes to verification groups, as ``group, node, root, pivot``.
    """

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                assignment_cols = (
                    batch[name][batch_slice].to_pylist()
                    for name in ("group", "root", "pivot")
                )
                yield from zip(
                    *assignment_cols,
                    weighted_shingles(
                        batch["text"][batch_slice], similarity.shingle_words
                    ),
                )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
        for _, group in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, roots, pivots, shingles = zip(*group)
            root_ids, labels = np.unique(np.array(roots, object), return_inverse=True)
            new_labels = merge_similar(
                shingles, labels, np.flatnonzero(pivots), similarity.threshold
            )
            yield from set(
                zip(
                    root_ids[labels[labels != new_labels]],
                    root_ids[new_labels[labels != new_labels]],
                )
            )

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 10_000):
            yield pa.record_batch(list(zip(*edges)), ["one", "other"])

    grouped_df = (
        seats.join(texts, "node")
        .drop("node")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return grouped_df.mapInArrow(iter_edge_batches, "one binary, other binary")


def _assign_class_ids(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node, class_id, class_size, head_rows`` for classes with more than one row.

    ``head_rows`` is the number of the node's rows that qualify as the class representative.
    """
    row_counts = sketches.groupBy("node", "doc_id").count()
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "node", "count")
    ).alias("head")
    nodes = _with_roots(
        row_counts.groupBy("node").agg(representative, F.sum("count").alias("count")),
        roots,
    )
    classes = group_totals(nodes, "root", head=F.min("head"), class_size=F.sum("count"))
    classes = classes.filter("class_size > 1")
    members = join_totals(roots, classes, "root").unionByName(
        classes.drop("count").withColumn("node", col("root"))
    )
    head_rows = when(col("node") == col("head.node"), col("head.count")).otherwise(0)
    return members.select(
        "node",
        col("head.doc_id").alias("class_id"),
        "class_size",
        head_rows.alias("head_rows"),
    )
