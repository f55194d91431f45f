"""Mix data sources to target weights by sampling fixed-length blocks of words.

1. Concatenate each source's documents in fingerprint order and split them into blocks.
2. For each output shard, sample how many slots each source fills from a multinomial over the sources'
   remaining quotas. With more than ``MAX_STRATA`` sources, consecutive sources are sampled as one
   *stratum*, and a pseudorandom permutation distributes the stratum's draws among them.
3. Map a source's n-th draw to a block with a pseudorandom permutation that changes every epoch, so blocks
   are sampled without replacement within an epoch.
4. Join slots to blocks on block index. Text is shuffled only when requested, and only once.

The result is deterministic and independent of input partitioning, so reruns and task retries are consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    regexp_extract_all,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfcast.errors import SettingsError
from shelfcast.functions.logic import bind
from shelfcast.functions.numbers import is_finite_non_negative
from shelfcast.llm.arrays import GOLDEN_GAMMA, as_strings, mix_bits, ranges, split_words
from shelfcast.llm.frames import (
    column,
    row_fingerprint,
    unique_column_name,
    with_text_columns,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import with_rows_before
from shelfcast.sources.folders import stored, summary
from shelfcast.sources.tables import small_table

# Bounds memory use: each task that fills a shard holds one count per stratum.
MAX_STRATA = 65_536

_WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_FEISTEL_ROUNDS = 4
_DRAWS_PER_ROW = 65_536
_RUN = ("shard", "slot", "epoch")

Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixSettings:
    """``share`` is the mix size as a multiple of the corpus size; ``max_epochs`` caps the passes over each source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.share, self.seed) < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise SettingsError(
                "share and seed may not be negative, and the sizes must be positive"
            )


class Mix:
    """A weighted mix of ``documents``. Each source contributes its target, rounded to a whole number of words.

    ``weights`` is either a mapping from source to weight, or a function of two columns: the source name and its
    zero-based rank in code point order, nulls last. Sources missing from a mapping get weight 0. Any number of
    sources is supported, and other columns are passed through regardless of name.

    A null source is treated as a separate source. Null texts and texts with no words have size 0 and are never
    sampled. A long text spans multiple blocks, each sampled separately. Duplicate rows count as separate
    documents, ids may be null or non-unique, and empty input gives empty results.

    ``pieces`` has one row per contiguous span of a document's words in a slot: ``shard, slot, epoch``, the
    document's ``key`` and ``offset`` within its source, and ``first_word, n_words``.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        settings: MixSettings = MixSettings(),
        doc_id: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> None:
        self._documents, self._text = documents, text
        docs_df = documents.select(
            column(doc_id).alias("doc_id"),
            column(source).cast("string").alias("source"),
            row_fingerprint(documents, text).alias("key"),
            column(text).alias("text"),
        )
        doc_sizes_df = stored(
            with_text_columns(docs_df, "text", "size long", _count_words).drop("text")
        )
        source_lookup = Lookup(
            _with_quotas(
                with_targets(_with_weights(doc_sizes_df, weights), settings), settings
            ),
            ["name"],
        )
        joined_df = source_lookup.join(
            doc_sizes_df.withColumn("name", struct("source"))
        )
        joined_df = joined_df.select(
            *doc_sizes_df.columns, "source_no", "source_size", "target"
        )
        offsets_df = with_rows_before(joined_df, ["source_no"], ["key"], "size")
        self._ledger = stored(
            offsets_df.withColumnRenamed("rows_before", "offset").drop("group_rows")
        )
        self.pieces = _join_blocks(
            self._ledger,
            _build_slots(source_lookup.table, settings),
            settings.block_words,
        )

    def taken(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per document; ``taken`` counts words with repeats."""
        totals_df = self.pieces.groupBy("key", "offset").agg(
            F.sum("n_words").alias("taken")
        )
        return self._ledger.join(totals_df, ["key", "offset"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self, with_places: bool = False) -> DataFrame:
        """Return each input row once per contiguous span of words sampled in an epoch, with that span as its text.

        ``with_places`` adds the span's ``epoch`` and the ``shard`` and ``slot`` of its first word.
        """
        group_cols = ["key", "offset", "epoch"]
        window = Window.partitionBy(*group_cols).orderBy("first_word")
        first_word = F.min("first_word").alias("first_word")
        gaps_df = self.pieces.withColumn(
            "skipped", expr("first_word + n_words") - F.sum("n_words").over(window)
        )
        position_cols = (min_by(name, "first_word").alias(name) for name in _RUN)
        span = struct(
            first_word, F.sum("n_words").alias("n_words"), *position_cols
        ).alias("run")
        spans_df = gaps_df.groupBy(*group_cols, "size", "skipped").agg(span)
        docs_df, sample = self._with_documents(
            spans_df.groupBy(*group_cols, "size").agg(collect_list("run").alias("runs"))
        )

        text = column(self._text)
        part_col = unique_column_name(docs_df, "part")
        texts = when(
            sample["runs"][0]["n_words"] == sample["size"], array(text)
        ).otherwise(_cut(text, sample["runs"]))
        parts_df = docs_df.withColumn(
            part_col,
            explode(arrays_zip(sample["runs"].alias("run"), texts.alias("text"))),
        )
        output_cols = {self._text: col(part_col)["text"]} | {
            name: col(part_col)["run"][name] for name in _RUN if with_places
        }
        return (
            parts_df.select(*map(column, self._documents.columns), part_col)
            .withColumns(output_cols)
            .drop(part_col)
        )

    def blocks(self) -> DataFrame:
        """Return one row per sampled block: ``shard, slot, source, n_words``, and its document fragments in ``texts``.

        All blocks are full length, except a source's last block and the block truncated to meet its target.
        """
        spans = collect_list(struct("shard", "slot", "first_word", "n_words")).alias(
            "spans"
        )
        docs_df, sample = self._with_documents(
            self.pieces.groupBy("key", "offset", "source").agg(spans)
        )
        parts = arrays_zip(
            sample["spans"].alias("span"),
            _cut(column(self._text), sample["spans"]).alias("text"),
        )
        parts_df = docs_df.select(
            sample["source"].alias("source"),
            sample["offset"].alias("offset"),
            parts.alias("parts"),
        )
        return (
            parts_df.select("source", "offset", inline("parts"))
            .groupBy("span.shard", "span.slot", "source")
            .agg(
                F.sum("span.n_words").alias("n_words"),
                sort_array(collect_list(struct("offset", "text")))["text"].alias(
                    "texts"
                ),
            )
        )

    def _with_documents(self, samples_df: DataFrame) -> tuple[DataFrame, Column]:
        """Join each sample to its input row. Return the joined DataFrame and the struct column holding the sample."""
        key_col, sample_col = (
            unique_column_name(self._documents, name) for name in ("key", "use")
        )
        deduplicated_df = self._documents.withColumn(
            key_col, row_fingerprint(self._documents, self._text)
        ).dropDuplicates([key_col])
        return deduplicated_df.join(
            samples_df.select(col("key").alias(key_col), struct("*").alias(sample_col)),
            key_col,
        ), col(sample_col)


def with_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target``: its share of the mix by ``weight``, capped at ``max_epochs * source_size``.

    Any excess is redistributed by weight, with one aggregation per iteration, until no source exceeds its cap.
    """
    weight = col("weight")
    limit = settings.max_epochs * col("source_size")
    corpus_size, weights_valid = sources_df.agg(
        F.sum("source_size"), bool_and(is_finite_non_negative(weight))
    ).first()
    if weights_valid is False:
        raise SettingsError("every source needs a finite weight of 0 or more")
    target, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = target > limit
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources_df.agg(*agg_exprs).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn("target", least(target, limit))
        target = (
            (settings.share * corpus_size - capped_words) * weight / uncapped_weight
        )
        prev_n_capped = n_capped


def count_shard_draws(
    quotas: np.ndarray, shard: int, settings: MixSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source draw counts for all preceding shards combined and for this shard.

    The shard range is bisected repeatedly, sampling the first half's counts from a multinomial over the
    range's remaining quotas. Draws that exceed a source's quota are resampled, so totals are exact. A task
    can compute its shard's counts without computing those of any other shard.
    """
    prior_draws = np.zeros_like(quotas)
    start = 0
    stop = -(-int(quotas.sum()) // settings.shard_blocks)
    while stop - start > 1:
        middle = (start + stop) // 2
        rng = np.random.default_rng([settings.seed, start, stop])
        counts = np.zeros_like(quotas)
        while n_missing := (middle - start) * settings.shard_blocks - counts.sum():
            remaining = quotas - counts
            counts += np.minimum(
                rng.multinomial(n_missing, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            quotas, stop = counts, middle
        else:
            prior_draws = prior_draws + counts
            quotas = quotas - counts
            start = middle
    return prior_draws, quotas


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    permuted = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ (mix_bits(right ^ key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [np.bincount(split_words(as_strings(texts))[1], minlength=len(texts))]


def _with_weights(doc_sizes_df: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its weight. ``name`` is a struct so that it works as a null-safe join key."""
    totals_df = doc_sizes_df.groupBy("source", isnull("source").alias("unnamed")).agg(
        F.sum("size").alias("source_size")
    )
    ranked_df = with_rows_before(
        totals_df, [], ["unnamed", "source"]
    ).withColumnRenamed("rows_before", "source_no")
    if callable(weights):
        weighted_df = ranked_df.withColumn(
            "weight", weights(col("source"), col("source_no")).cast("double")
        )
    else:
        weight_rows = [
            {"listed": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        weights_df = small_table(
            doc_sizes_df.sparkSession, weight_rows, "listed string, weight double"
        )
        weighted_df = ranked_df.join(
            weights_df, expr("source <=> listed"), "left"
        ).withColumn("weight", zeroifnull("weight"))
    stratum = expr(f"source_no div ceil(group_rows / {MAX_STRATA})").alias("stratum")
    return summary(
        weighted_df.select(
            struct("source").alias("name"),
            "source_no",
            stratum,
            "source_size",
            "weight",
        )
    )


def _with_quotas(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add the rounded target ``words``, the ``quota`` of draws needed to reach it, and their offset in the stratum."""

    def count_blocks(words_expr: str) -> Column:
        return expr(
            f"({words_expr} + {settings.block_words - 1}) div {settings.block_words}"
        )

    size_expr = "greatest(source_size, 1)"
    quota = expr(f"words div {size_expr}") * count_blocks("source_size") + count_blocks(
        f"words % {size_expr}"
    )
    quotas_df = sources_df.withColumn("words", rint("target").cast("long")).withColumn(
        "quota", quota
    )
    stratum_window = Window.partitionBy("stratum")
    quota_sum = F.sum("quota")
    prior_draws = quota_sum.over(stratum_window.orderBy("source_no")) - col("quota")
    return quotas_df.withColumns(
        {"first_place": prior_draws, "stratum_quota": quota_sum.over(stratum_window)}
    )


def _build_slots(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a block to every slot by joining slots to draws on ``stratum`` and ``place``, the position within it."""
    spark = sources_df.sparkSession
    quotas = np.array(
        [
            quota
            for _, quota in sorted(sources_df.groupBy("stratum").sum("quota").collect())
        ],
        np.int64,
    )
    shards_df = spark.range(-(-int(quotas.sum()) // settings.shard_blocks))
    schema = "shard long, slot long, stratum long, place long"
    slots_df = shards_df.mapInArrow(partial(_fill_shards, quotas, settings), schema)

    chunks_df = sources_df.filter("quota > 0").selectExpr(
        "*", f"explode(sequence(0, quota - 1, {_DRAWS_PER_ROW})) AS start"
    )
    repartitioned_df = chunks_df.repartition(
        spark.sparkContext.defaultParallelism, "source_no", "start"
    )
    draw_index = expr(
        f"explode(sequence(start, least(start + {_DRAWS_PER_ROW}, quota) - 1))"
    )
    draws_df = repartitioned_df.select(
        "stratum",
        "source_no",
        "source_size",
        "words",
        "quota",
        "first_place",
        "stratum_quota",
        draw_index,
    )
    schema = (
        "stratum long, place long, source_no long, epoch long, block long, room long"
    )
    return slots_df.join(
        draws_df.mapInArrow(partial(_draw_blocks, settings), schema).hint("merge"),
        ["stratum", "place"],
    )


def _fill_shards(
    quotas: np.ndarray, settings: MixSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        prior_draws, counts = count_shard_draws(quotas, shard, settings)
        strata = np.repeat(np.arange(len(quotas)), counts)
        slots = np.random.default_rng([settings.seed, shard]).permutation(len(strata))
        columns = (
            np.full(len(strata), shard),
            slots,
            strata,
            ranges(prior_draws, counts),
        )
        yield pa.record_batch(list(columns), ["shard", "slot", "stratum", "place"])


def _draw_blocks(
    settings: MixSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map draws to blocks. A source's partial block comes last in each epoch, so word offsets need no running sum."""

    def derive_keys(values: np.ndarray) -> np.ndarray:
        return mix_bits(mix_bits(values.astype(np.uint64)) + np.uint64(settings.seed))

    block_words = settings.block_words
    for batch in batches:
        (
            strata,
            sources,
            source_size,
            target_words,
            quota,
            first_position,
            stratum_quota,
            draws,
        ) = map(np.asarray, batch.columns)
        epochs, blocks = np.divmod(draws, -(-source_size // block_words))
        word_limits = np.minimum(
            target_words - epochs * source_size - blocks * block_words, block_words
        )
        is_full = blocks < source_size // block_words
        positions = first_position + draws
        shares_stratum = quota < stratum_quota
        blocks[is_full] = permute(
            blocks[is_full],
            source_size[is_full] // block_words,
            derive_keys(sources << 32 | epochs)[is_full],
        )
        positions[shares_stratum] = permute(
            positions[shares_stratum],
            stratum_quota[shares_stratum],
            derive_keys(strata[shares_stratum]),
        )
        names = ["stratum", "place", "source_no", "epoch", "block", "room"]
        yield pa.record_batch(
            [strata, positions, sources, epochs, blocks, word_limits], names
        )


def _join_blocks(
    offsets_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    offset = col("offset")
    end = col("offset") + col("size")
    block_start = col("block") * block_words
    block_indices = sequence(
        *(
            call_function("div", word_index, lit(block_words))
            for word_index in (offset, end - 1)
        )
    )
    doc_blocks_df = offsets_df.filter("size > 0").withColumn(
        "block", explode(block_indices)
    )
    start = greatest(offset, block_start)
    stop = least(end, block_start + col("room"))
    pieces_df = doc_blocks_df.join(
        slots_df.hint("merge"), ["source_no", "block"]
    ).filter(start < stop)
    span_cols = (start - offset).alias("first_word"), (stop - start).alias("n_words")
    return pieces_df.select(
        "shard",
        "slot",
        "source",
        "epoch",
        "doc_id",
        "key",
        "offset",
        "size",
        *span_cols,
    )


def _cut(text: Column, spans: Column) -> Column:
    """Extract the text of each word span, preserving the whitespace after each word."""

    def extract_spans(words: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return array_join(
                F.slice(
                    words,
                    span["first_word"].cast("int") + 1,
                    span["n_words"].cast("int"),
                ),
                "",
            )

        return transform(spans, extract_span)

    return bind(regexp_extract_all(text, lit(_WORD_AND_SPACE), 0), extract_spans)
