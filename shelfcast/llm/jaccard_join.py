"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

Self-joining one R-tree over the whole corpus would compare every part of it with every other, so Spark first
partitions the texts into *candidate groups* (the ``family`` column). No match can cross groups, so each group
is indexed separately.

1. Hash each text's shingles into buckets. Similar texts have at least one identical bucket, so texts that are
   transitively connected by identical buckets form a candidate group. Identical texts are deduplicated into
   one member, and texts with no candidates need no further processing.
2. Split groups larger than one block, such as those caused by shared boilerplate, by their rarest shingles.
3. Within a task, index the bucket count vectors of a block's members in an R-tree. Pairs whose sum of
   element-wise minima reaches the threshold are verified against their shingle sets.
4. For groups that still have multiple connected components, join their blocks pairwise, pruning pairs whose
   bounds rule out a match. Two blocks of the largest component are never compared.

No step samples or caps candidates, so no match is missed. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import GOLDEN_GAMMA, list_array, mix_bits
from shelfcast.llm.components import connected_components
from shelfcast.llm.count_tree import CountTree, count_vectors
from shelfcast.llm.frames import column, fingerprint, text_bytes, with_text_columns
from shelfcast.llm.shingle_sets import group_keys, shingle_sets
from shelfcast.operators.lookup import Lookup, salted_join
from shelfcast.operators.ranking import with_rows_before
from shelfcast.sources.folders import stored

# Fixed per-member task overhead, measured in shingles. Limits the number of short texts in a block.
_MEMBER_OVERHEAD = 256
_LINKS_PER_BATCH = 10_000
_LINK = ("one", "other", "overlap", "union")


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Two texts match if their intersection is at least ``min_percent`` percent of their union.

    ``block_shingles`` limits how much a task indexes at once and does not affect the result.
    """

    min_percent: int = 90
    shingle_words: int = 3
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.block_shingles) < 1
        ):
            raise SettingsError(
                "the percentage must be from 1 to 100 and all sizes positive"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.min_percent, 100)


class JaccardJoin:
    """Find exact and near-duplicate documents in a DataFrame.

    Each document is represented by the distinct shingles of its full, untruncated text, with A-Z lowercased. A text
    shorter than a shingle counts as one shingle. Null texts and texts with no words have empty sets and never match,
    even with each other. The threshold is inclusive. Duplicate rows match each other, and rows that share only an id
    are evaluated independently. Other columns are ignored regardless of name, and empty input gives empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        settings: JaccardSettings = JaccardSettings(),
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        content = text_bytes(text)
        docs_df = documents.select(column(doc_id), fingerprint(content), content).toDF(
            "doc_id", "digest", "text"
        )
        keyed_df = with_text_columns(
            docs_df,
            "text",
            "n_shingles long, keys array<long>",
            partial(_compute_sizes_and_keys, settings),
        )
        self._settings = settings
        self._rows = stored(keyed_df.drop("text"))

        # A short digest collision only puts two texts in the same group; the full digest still distinguishes them.
        short_digest = xxhash64("digest").alias("member")
        group_lookup = Lookup(
            _find_candidate_groups(self._rows.select(short_digest, "keys")), ["member"]
        )
        texts_df = group_lookup.join(
            docs_df.select(short_digest, "digest", "text")
        ).dropDuplicates(["digest"])
        shingles_df = with_text_columns(
            texts_df,
            "text",
            "size long, shingles array<long>",
            partial(_compute_sizes_and_sets, settings),
        )
        members_df = stored(
            shingles_df.drop("text").withColumn("member", monotonically_increasing_id())
        )
        self._members = _split_large_groups(
            _assign_blocks(members_df, settings), settings
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

        ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
        Already connected texts are not compared, so the cost of a near-duplicate cluster is roughly linear in its size.
        """
        members_df = self._members
        settings = self._settings
        assignments_df = _assign_cells_by_block(members_df).unionByName(
            _assign_pivot_cells(members_df)
        )
        roots_df = connected_components(
            _links(assignments_df, settings, spanning=True).select("one", "other")
        )
        multi_block_df = _with_roots(members_df.filter("blocks > 1"), roots_df)
        if not multi_block_df.isEmpty():
            extra_links_df = _links(
                _assign_cells_by_block_pair(
                    _find_unresolved_members(multi_block_df), members_df, settings
                ),
                settings,
                spanning=True,
            )
            roots_df = connected_components(
                roots_df.union(extra_links_df.select("one", "other"))
            )

        member_roots_df = _with_roots(members_df.select("digest", "member"), roots_df)
        texts_df = self._texts().join(member_roots_df, "digest", "left")
        texts_df = texts_df.withColumn(
            "component", coalesce(col("root").cast("string").cast("binary"), "digest")
        )
        agg_exprs = F.min("head").alias("component_id"), F.sum("copies").alias(
            "component_size"
        )
        component_lookup = Lookup(
            texts_df.groupBy("component").agg(*agg_exprs).filter("component_size > 1"),
            ["component"],
        )
        digest_lookup = Lookup(
            component_lookup.join(texts_df).select(
                "digest", "component_id", "component_size"
            ),
            ["digest"],
        )
        return digest_lookup.join(self._rows.drop("keys"), "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts once: ``doc_id``, the larger ``other_id``, ``overlap``, ``union``.

        Each text is identified by the smallest id among its exact duplicates; see ``membership`` for the mapping.
        """
        members_df = self._members
        multi_block_df = members_df.filter("blocks > 1").withColumns(
            {"root": col("member"), "outsider": lit(True)}
        )
        assignments_df = _assign_cells_by_block(members_df.filter("blocks = 1"))
        links_df = _links(
            assignments_df.unionByName(
                _assign_cells_by_block_pair(multi_block_df, members_df, self._settings)
            ),
            self._settings,
        )
        canonical_ids_df = stored(
            self._texts().join(members_df, "digest").select("member", "head")
        )
        links_df = stored(links_df)
        for endpoint in ("one", "other"):
            links_df = salted_join(
                links_df,
                canonical_ids_df.toDF(endpoint, f"{endpoint}_head"),
                [endpoint],
            )
        id_cols = least("one_head", "other_head").alias("doc_id"), greatest(
            "one_head", "other_head"
        ).alias("other_id")
        return links_df.select(*id_cols, "overlap", "union")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, the canonical ``text_id`` used by ``pairs``, and its text's number of ``copies``.

        Exact duplicates match each other and share their text's matches, so together with ``pairs`` this describes every
        document match without enumerating duplicate pairs. A row with no words maps to itself.
        """
        duplicate_lookup = Lookup(self._texts().filter("copies > 1"), ["digest"])
        return duplicate_lookup.join(
            self._rows.select("doc_id", "digest"), "left"
        ).select(
            "doc_id",
            coalesce("head", "doc_id").alias("text_id"),
            coalesce("copies", lit(1)).alias("copies"),
        )

    def _texts(self) -> DataFrame:
        non_empty_df = self._rows.filter("n_shingles > 0")
        return non_empty_df.groupBy("digest").agg(
            F.min("doc_id").alias("head"), count("*").alias("copies")
        )


def _compute_sizes_and_keys(settings: JaccardSettings, texts: pa.Array) -> list:
    tokens, sizes = shingle_sets(texts, settings.shingle_words)
    return [sizes, group_keys(tokens, sizes, settings.threshold)]


def _compute_sizes_and_sets(settings: JaccardSettings, texts: pa.Array) -> list:
    tokens, sizes = shingle_sets(texts, settings.shingle_words)
    return [sizes, list_array(tokens.view(np.int64), sizes)]


def _find_candidate_groups(keyed_df: DataFrame) -> DataFrame:
    """Group members transitively connected by shared ``keys`` and return ``member, family``, omitting singletons."""
    member_keys_df = keyed_df.mapInArrow(
        _deduplicate_batch_keys, "key long, member long"
    )
    roots_df = connected_components(
        member_keys_df.select(
            "member", F.min("member").over(Window.partitionBy("key")).alias("to")
        )
    )
    return roots_df.union(roots_df.select("root", "root").distinct()).toDF(
        "member", "family"
    )


def _deduplicate_batch_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each key once per batch to limit skew, connecting its other members to the smallest by synthetic keys."""
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy()
        if not len(keys):
            continue
        order = np.argsort(keys)
        keys = keys[order]
        members = (
            batch["member"]
            .take(pc.list_parent_indices(batch["keys"]))
            .to_numpy()[order]
        )
        key_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        min_members = np.minimum.reduceat(members, key_starts)
        edges = np.stack(
            [members, np.repeat(min_members, np.diff(key_starts, append=len(keys)))]
        ).view(np.uint64)
        edges = edges[:, edges[0] != edges[1]]
        edge_keys, unique_indices = np.unique(
            mix_bits(mix_bits(edges[0]) + GOLDEN_GAMMA * edges[1]), return_index=True
        )
        yield pa.record_batch([keys[key_starts], min_members], ["key", "member"])
        edge_columns = np.tile(edge_keys, 2), edges[:, unique_indices].ravel()
        yield pa.record_batch(
            [values.view(np.int64) for values in edge_columns], ["key", "member"]
        )


def _member_cost() -> Column:
    return col("size") + _MEMBER_OVERHEAD


def _assign_blocks(members_df: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Add ``blocks``, the block count of each member's candidate group, and ``block``, its hash-assigned block."""
    block_counts_df = members_df.groupBy("family").agg(
        ceil(F.sum(_member_cost()) / settings.block_shingles).alias("blocks")
    )
    joined_df = (
        Lookup(block_counts_df.filter("blocks > 1"), ["family"])
        .join(members_df, "left")
        .fillna(1, ["blocks"])
    )
    return joined_df.withColumn("block", pmod(xxhash64("digest"), "blocks"))


def _split_large_groups(members_df: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Split multi-block groups by prefix filtering: matching sets must share a shingle in their rarest-first prefixes.

    Adds ``slack``, a member's remaining mismatch budget after accounting for shingles unique to it. Two members can
    match only if their slacks sum to at least 0. Shingles are pre-aggregated per block to avoid hot keys.
    """
    single_block_df = members_df.filter("blocks = 1").withColumn("slack", lit(0))
    multi_block_df = members_df.filter("blocks > 1")
    if multi_block_df.isEmpty():
        return single_block_df
    exploded_df = multi_block_df.repartition("family", "block").select(
        "family", "block", "member", explode("shingles")
    )
    postings_df = exploded_df.groupBy("family", "block", "col").agg(
        collect_list("member").alias("members")
    )
    postings_df = postings_df.select(xxhash64("family", "col").alias("key"), "members")
    frequencies_df = postings_df.withColumn(
        "holders", F.sum(F.size("members")).over(Window.partitionBy("key"))
    )
    shared_df = frequencies_df.filter("holders > 1").select(
        explode("members").alias("member"), "holders", "key"
    )
    keys_by_frequency = sort_array(collect_list(struct("holders", "key")))["key"].alias(
        "keys"
    )

    percent = settings.min_percent
    size = col("size")
    n_unshared = size - F.size("keys")
    mismatch_budget = expr(f"size * {100 - percent} div 100") - n_unshared
    ranked_df = (
        shared_df.groupBy("member")
        .agg(keys_by_frequency)
        .join(multi_block_df.select("member", "size"), "member")
    )
    slack = ((100 - percent) * size - (100 + percent) * n_unshared).alias("slack")
    prefix = F.slice("keys", 1, (mismatch_budget + 1).cast("int")).alias("keys")
    candidates_df = stored(
        ranked_df.filter(mismatch_budget >= 0).select("member", slack, prefix)
    )
    groups_df = _find_candidate_groups(candidates_df.select("member", "keys")).join(
        candidates_df.select("member", "slack"), "member"
    )
    regrouped_df = stored(
        multi_block_df.drop("family", "blocks", "block").join(groups_df, "member")
    )
    return single_block_df.unionByName(_assign_blocks(regrouped_df, settings))


def _with_roots(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = members_df.join(roots_df.toDF("member", "root"), "member", "left")
    return joined_df.withColumn("root", coalesce("root", "member"))


def _assign_cells_by_block(members_df: DataFrame) -> DataFrame:
    """Assign each member to ``side`` 0 of its block's ``cell``. A cell is the unit of work a task joins at once."""
    cell = array("family", "block").alias("cell")
    return members_df.select(
        cell, lit(0).alias("side"), col("member").alias("root"), "shingles"
    )


def _assign_pivot_cells(members_df: DataFrame) -> DataFrame:
    """Replicate each multi-block group's highest-slack member to all its blocks to connect its near duplicates."""
    pivot = max_by(struct("member", "shingles"), struct("slack", "digest")).alias(
        "pivot"
    )
    pivots_df = members_df.filter("blocks > 1").groupBy("family", "blocks").agg(pivot)
    block = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    return _assign_cells_by_block(pivots_df.select("family", "pivot.*", block))


def _find_unresolved_members(multi_block_df: DataFrame) -> DataFrame:
    """Return members of groups with multiple components, flagging those outside the largest as ``outsider``."""
    components_df = multi_block_df.groupBy("family", "root").agg(
        F.sum(_member_cost()).alias("load")
    )
    largest_root = F.max(struct("load", "root"))["root"].alias("largest")
    groups_df = (
        components_df.groupBy("family")
        .agg(largest_root, count("*").alias("components"))
        .filter("components > 1")
    )
    return (
        Lookup(groups_df, ["family"])
        .join(multi_block_df)
        .withColumn("outsider", col("root") != col("largest"))
    )


def _assign_cells_by_block_pair(
    multi_block_df: DataFrame, members_df: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Pair each ``outsider`` block with the blocks in its group, itself included, that pass the size and slack filters."""
    metadata_df = multi_block_df.select(
        "family",
        "outsider",
        "slack",
        "member",
        "root",
        "size",
        _member_cost().alias("load"),
    )
    ranked_df = with_rows_before(
        metadata_df, ["family", "outsider"], ["slack", "member"], "load"
    )
    block_index = expr(f"rows_before div {settings.block_shingles}")
    assigned_df = stored(
        ranked_df.withColumn(
            "block", when(col("outsider"), -1 - block_index).otherwise(block_index)
        )
    )
    bounds = (
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("slack").alias("slack"),
    )
    blocks_df = stored(
        assigned_df.groupBy("family", "block")
        .agg(*bounds)
        .select("family", struct("*").alias("other"))
    )

    left = col("one")
    right = col("other")
    percent = settings.min_percent
    pairs_df = salted_join(
        blocks_df,
        blocks_df.filter(right["block"] < 0).toDF("family", "one"),
        ["family"],
    ).filter(
        (left["block"] <= right["block"])
        & (left["slack"] + right["slack"] >= 0)
        & (100 * left["largest"] >= percent * right["smallest"])
        & (100 * right["largest"] >= percent * left["smallest"])
    )
    sides = posexplode(array_distinct(array(left["block"], right["block"]))).alias(
        "side", "block"
    )
    cells_df = stored(
        pairs_df.select(
            "family",
            array("family", left["block"], right["block"]).alias("cell"),
            sides,
        )
    )
    shingles_df = assigned_df.select("family", "block", "member", "root").join(
        members_df.select("member", "shingles"), "member"
    )
    return salted_join(cells_df, shingles_df.hint("merge"), ["family", "block"]).select(
        "cell", "side", "root", "shingles"
    )


def _links(
    seats: DataFrame, settings: JaccardSettings, spanning: bool = False
) -> DataFrame:
    """Return verified matches between the roots in each cell; if ``spanning``, only those that merge components."""

    def iter_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingle_arrays = (
                shingles.values.to_numpy().view(np.uint64)
                for shingles in batch["shingles"]
            )
            yield from zip(
                *(batch[name].to_pylist() for name in ("cell", "side", "root")),
                shingle_arrays,
            )

    def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = (
            list(zip(*cell))[1:]
            for _, cell in groupby(iter_assignments(batches), itemgetter(0))
        )
        links = (
            link
            for cell in cells
            for link in _join_cell(*cell, settings.threshold, spanning)
        )
        for link_batch in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(list(zip(*link_batch)), _LINK)

    schema = ", ".join(f"`{name}` long" for name in _LINK)
    return (
        seats.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(join_cells, schema)
    )


def _join_cell(
    sides: tuple[int, ...],
    roots: tuple[int, ...],
    shingles: tuple[np.ndarray, ...],
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, int, int, int]]:
    """Join the R-trees of a cell's two sides, or self-join its only side, and verify the candidate pairs."""
    vectors = count_vectors(shingles)
    components = np.array(roots)
    trees = [
        CountTree(vectors, np.flatnonzero(np.equal(sides, side))) for side in set(sides)
    ]

    def in_same_component(left_ids: np.ndarray, right_ids: np.ndarray) -> bool:
        return (components[left_ids] == components[right_ids[0]]).all() and (
            components[right_ids] == components[left_ids[0]]
        ).all()

    for left, right in trees[0].join(trees[-1], threshold, in_same_component):
        if components[left] == components[right]:
            continue
        overlap = len(
            np.intersect1d(shingles[left], shingles[right], assume_unique=True)
        )
        union = len(shingles[left]) + len(shingles[right]) - overlap
        if overlap * threshold.denominator >= union * threshold.numerator:
            yield roots[left], roots[right], overlap, union
            if spanning:
                components[components == components[left]] = components[right]
