"""Text quality filters based on word counts, repetition counts and compression ratio bands.

The compression ratio of prose falls in a narrow band that depends on its length and language. Templates, lists
and repeated text fall below the band; encoded blobs and noise fall above it. The bands use typical
prose as a prior and converge to the corpus distribution as the sample size grows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    get,
    greatest,
    hypot,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    percentile,
    posexplode,
    rint,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.errors import SettingsError
from shelfcast.functions.logic import first_match, with_computed_columns
from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    as_strings,
    dense_codes,
    list_array,
    split_words,
)
from shelfcast.llm.frames import column, text_bytes, with_text_columns
from shelfcast.llm.probminhash import fold_hashes
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.folders import stored

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

# Fixed overhead of a zstandard frame: the frame header and one block header.
_FRAME_BYTES = 9
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# ``low`` is log(compression ratio / hard floor) and ``high`` is log(compression ratio / hard ceiling).
_SIDES = ("low", "high")
_MEASURES = (
    "".join(f"{name} long, " for name in _COUNTS)
    + "n_bytes long, compression_ratio double, low double, high double, "
    + "chunk_lows array<double>, chunk_highs array<double>, marks array<long>"
)
_CLASSES_PER_DOUBLING = 2
_LONGEST_CLASS = 31 * _CLASSES_PER_DOUBLING
# Number of values in a text's MinHash signature (``marks``). Near-duplicates almost certainly share at least one.
_MARKS = 4
# Up to about this length, zstandard compresses some texts and stores others raw, so the ratios are not unimodal.
_RAW_BYTES = 128
# Scale factor that makes the median absolute deviation comparable to a standard deviation.
_SPREAD_PER_DEVIATION = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``assess_quality``.

    Each entry of ``bands`` is (length in bytes, hard floor, typical prose ratio, hard ceiling). Values between
    entries are interpolated on log length. The hard limits apply to every corpus. The floor is in
    compressed bytes per character and the ceiling in compressed bytes per byte, so that scripts with long UTF-8
    sequences are not flagged as repetitive or incompressible.

    Within the hard limits, a band extends ``floor_spreads`` below the median log ratio and ``ceiling_spreads`` above
    it, where names, numbers and quotations give valid prose a long tail. A spread is a robust standard deviation
    of at least ``min_spread``. An unseen language may deviate from typical prose by ``language_spread``. The
    language-level prior for a length class has the weight of ``prior_texts`` texts of that class. A source
    can widen a band by less than ``max_widening`` on each side; a source with a single text cannot widen it.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    level: int = 3
    chunk_bytes: int = 4096
    max_odd_chunk_share: float = 0.34
    bands: tuple[tuple[int, float, float, float], ...] = (
        (64, 0.50, 0.80, 1.00),
        (256, 0.46, 0.63, 1.00),
        (512, 0.43, 0.58, 0.86),
        (1024, 0.39, 0.52, 0.79),
        (4096, 0.32, 0.46, 0.72),
        (16_384, 0.26, 0.42, 0.70),
        (65_536, 0.22, 0.39, 0.68),
        (1_048_576, 0.18, 0.36, 0.66),
    )
    floor_spreads: float = 3.5
    ceiling_spreads: float = 8.0
    min_spread: float = 0.02
    language_spread: float = 0.1
    prior_texts: float = 10.0
    max_widening: float = 0.2

    def __post_init__(self) -> None:
        lengths = [length for length, *_ in self.bands]
        if (
            not lengths
            or lengths[0] < 1
            or lengths != sorted(set(lengths))
            or self.chunk_bytes < 1
        ):
            raise SettingsError(
                "bands need positive, rising lengths, and chunks a positive size"
            )
        if (
            min(
                self.floor_spreads,
                self.ceiling_spreads,
                self.min_spread,
                self.prior_texts,
            )
            <= 0
        ):
            raise SettingsError("spreads and prior_texts must be positive")


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics and filter results for each untruncated text, replacing columns with the same names.

    Metrics are computed once per text and persisted with the rows. The text is dropped unless ``keep_text`` is set.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    five-word windows that occur more than once. ``base_failed`` flags too few words or too many repeated words.

    ``band`` is -1, 0 or 1 for a compression ratio below, within or above the band. Texts longer than one
    chunk are also checked per chunk, since an encoded blob and repeated text can average out. ``reason`` is the
    first rule that rejects the text; ``kept`` is true if all rules pass.

    Bands are fitted per language and length class, using the same method for any table size. They are widened for
    sources whose texts mostly compress differently, such as manuals. A null language or source forms its own
    group. If either column is missing, all rows are treated as having the same value for it.

    Null and empty texts have counts of 0 and fail the minimum word count. Exact and near-duplicates count once in
    the fit, so they cannot skew a band; duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    passthrough_cols = [name for name in documents.columns if keep_text or name != text]
    assessed_df = _apply_quality_rules(
        documents, passthrough_cols, rules, text, lang, source
    )
    added_cols = assessed_df.drop("row").columns
    return assessed_df.select(
        *(
            col("row")[name].alias(name)
            for name in passthrough_cols
            if name.lower() not in added_cols
        ),
        *added_cols,
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns."""
    return (
        _apply_quality_rules(documents, documents.columns, rules, text, lang, source)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_cols: list[str],
    rules: QualityRules,
    text: str,
    lang: str,
    source: str,
) -> DataFrame:
    """Return each document's metrics and filter result, with ``passthrough_cols`` packed into a ``row`` struct."""

    def group_key(name: str) -> Column:
        return (
            xxhash64(column(name))
            if name.lower() in map(str.lower, documents.columns)
            else lit(0)
        )

    group_cols = group_key(lang).alias("lang"), group_key(source).alias("source")
    row = struct(*map(column, passthrough_cols)) if passthrough_cols else lit(0)
    packed_df = documents.select(
        row.alias("row"), column(text).alias("text"), *group_cols
    )
    metrics_df = with_text_columns(
        packed_df, "text", _MEASURES, partial(_measure, rules)
    )
    derived_cols = {
        "length_class": _length_class(col("n_bytes")),
        "digest": xxhash64(text_bytes("text")),
    }
    metrics_df = stored(metrics_df.withColumns(derived_cols).drop("text"))
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    limits_df = _with_bands(
        metrics_df, metrics_df.filter(~too_short & ~too_repetitive), rules
    )
    banded_df = limits_df.withColumns(
        {
            "band": expr(
                "CASE WHEN low < whole.low THEN -1L WHEN high > whole.high THEN 1L ELSE 0L END"
            ),
            "n_chunks": size("chunk_lows").cast("long"),
            "n_low_chunks": size(
                F.filter("chunk_lows", lambda low: low < col("chunk.low"))
            ).cast("long"),
            "n_high_chunks": size(
                F.filter("chunk_highs", lambda high: high > col("chunk.high"))
            ).cast("long"),
        }
    )
    reason = first_match(
        {
            "too_few_words": too_short,
            "repeated_words": too_repetitive,
            "repetitive": col("band") < 0,
            "incompressible": col("band") > 0,
            "odd_chunks": expr("n_low_chunks + n_high_chunks")
            > rules.max_odd_chunk_share * col("n_chunks"),
        }
    )
    output_df = banded_df.select(
        "row",
        *_COUNTS,
        "compression_ratio",
        "band",
        "n_chunks",
        "n_low_chunks",
        "n_high_chunks",
    )
    return output_df.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _length_class(n_bytes: Column) -> Column:
    return F.round(_CLASSES_PER_DOUBLING * log2(n_bytes)).cast("int")


def _with_bands(
    metrics_df: DataFrame, sound: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add ``whole`` and ``chunk`` structs with the minimum ``low`` and maximum ``high`` allowed, fitted on ``sound``."""
    eligible_df = sound.filter("low >= 0 and high <= 0").filter(
        col("length_class") > _length_class(lit(_RAW_BYTES))
    )
    deduped_df = stored(_select_representatives(eligible_df))
    residuals_df = deduped_df.withColumns(
        {
            side: col(side) - _typical_bound(side, col("length_class"), rules)
            for side in _SIDES
        }
    )
    class_stats_df = _norms(
        deduped_df.drop("source").distinct(), ["lang", "length_class"], rules.min_spread
    )
    stats_by_class = map_from_entries(
        collect_list(struct("length_class", "norm"))
    ).alias("classes")
    lang_stats_df = _norms(
        residuals_df.drop("source").distinct(), ["lang"], rules.min_spread
    ).toDF("lang", "language")
    lang_lookup = Lookup(
        class_stats_df.groupBy("lang").agg(stats_by_class).join(lang_stats_df, "lang"),
        ["lang"],
    )

    # Convert to robust z-scores within each class so that all texts of a source can be pooled.
    with_stats_df = with_computed_columns(
        lang_lookup.join(deduped_df), norm=_blended_norm(col("length_class"), rules)
    )
    z_scores_df = with_stats_df.withColumns(
        {s: expr(f"({s} - norm.{s}.median) / norm.{s}.spread") for s in _SIDES}
    )
    source_lookup = Lookup(
        _norms(z_scores_df, ["source"], 1.0).toDF("source", "shift"), ["source"]
    )
    banded_df = source_lookup.join(lang_lookup.join(metrics_df, "left"), "left")

    def compute_limit(side: str, direction: int, n_spreads: float) -> Column:
        stats = col("norm")[side]
        shift = col("shift")[side]
        n_others = coalesce("shift.n_texts", lit(1)) - 1
        # Subtract about two standard errors from the source's spread so that sampling noise does not widen the band.
        spread_lower_bound = shift["spread"] * (1 - 2 / sqrt(n_others + 1))
        raw_widening = (
            direction * shift["median"] + n_spreads * (spread_lower_bound - 1)
        ) * stats["spread"]
        widening = least(
            greatest(raw_widening, lit(0.0)),
            rules.max_widening * n_others / (n_others + rules.prior_texts),
        )
        return stats["median"] + direction * (n_spreads * stats["spread"] + widening)

    for name, length_class in (
        ("whole", col("length_class")),
        ("chunk", _length_class(lit(rules.chunk_bytes))),
    ):
        ceiling = when(
            length_class > _length_class(lit(_RAW_BYTES)),
            compute_limit("high", 1, rules.ceiling_spreads),
        )
        floor = compute_limit("low", -1, rules.floor_spreads)
        band = struct(
            greatest(floor, lit(0.0)).alias("low"),
            least(ceiling, lit(0.0)).alias("high"),
        )
        banded_df = with_computed_columns(
            banded_df, norm=_blended_norm(length_class, rules)
        ).withColumn(name, band)
    return banded_df


def _select_representatives(texts: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping the texts that have the smallest digest in all of their MinHash buckets."""
    min_digests_df = (
        texts.select("digest", posexplode("marks"))
        .groupBy("pos", "col")
        .agg(F.min("digest").alias("digest"))
    )
    selected_df = (
        min_digests_df.groupBy("digest").count().filter(col("count") == _MARKS)
    )
    return (
        texts.select("digest", "lang", "source", "length_class", *_SIDES)
        .distinct()
        .join(selected_df, "digest", "semi")
    )


def _norms(texts: DataFrame, keys: list[str], min_spread: float) -> DataFrame:
    """Aggregate each group into a ``norm`` struct with ``n_texts`` and the ``median`` and ``spread`` of each side.

    Values are quantized to steps of ``min_spread / 20``, so the aggregation state does not grow with group size.
    """
    step = min_spread / 20
    levels = [level / 100 for level in range(101)]

    def compute_robust_stats(percentiles: Column) -> Column:
        median = percentiles[50]
        median_abs_deviation = array_sort(
            transform(percentiles, lambda value: F.abs(value - median))
        )[50]
        spread = greatest(_SPREAD_PER_DEVIATION * median_abs_deviation, lit(min_spread))
        return struct(median.alias("median"), spread.alias("spread"))

    percentiles = (
        percentile(rint(col(side) / step) * step, levels).alias(side) for side in _SIDES
    )
    grouped_df = texts.groupBy(*keys).agg(count("*").alias("n_texts"), *percentiles)
    return grouped_df.select(
        *keys,
        struct(
            "n_texts", *(compute_robust_stats(col(side)).alias(side) for side in _SIDES)
        ).alias("norm"),
    )


def _typical_bound(side: str, length_class: Column, rules: QualityRules) -> Column:
    """Return the ``low`` or ``high`` value of typical prose for a length class."""
    floor, typical, ceiling = _interpolate_limits(
        2 ** (np.arange(_LONGEST_CLASS + 1) / _CLASSES_PER_DOUBLING), rules
    )
    return get(
        lit(np.log(typical / (floor if side == "low" else ceiling))), length_class
    )


def _blended_norm(length_class: Column, rules: QualityRules) -> Column:
    """Shrink the statistics of a length class towards its language-level prior, weighted by sample size."""
    class_stats = col("classes")[length_class]
    lang_stats = col("language")
    n_class_texts, n_lang_texts = (
        coalesce(stats["n_texts"], lit(0)) for stats in (class_stats, lang_stats)
    )
    class_weight = n_class_texts / (n_class_texts + rules.prior_texts)
    # For short texts, the ratio varies like a sample mean over the characters, so scale the spread by 1/sqrt(length).
    spread_scale = greatest(
        F.pow(2.0, (_length_class(lit(512)) - length_class) / 4), lit(1.0)
    )

    def blend(side: str) -> Column:
        offset = (
            coalesce(lang_stats[side]["median"], lit(0.0))
            * n_lang_texts
            / (n_lang_texts + 1)
        )
        pooled_spread = (
            coalesce(lang_stats[side]["spread"], lit(rules.min_spread)) * spread_scale
        )
        prior_median = _typical_bound(side, length_class, rules) + offset
        prior_spread = hypot(pooled_spread, rules.language_spread / (n_lang_texts + 1))
        return struct(
            (
                prior_median
                + class_weight * zeroifnull(class_stats[side]["median"] - prior_median)
            ).alias("median"),
            (
                prior_spread
                * exp(
                    class_weight
                    * zeroifnull(log(class_stats[side]["spread"] / prior_spread))
                )
            ).alias("spread"),
        )

    return struct(*(blend(side).alias(side) for side in _SIDES))


def _measure(rules: QualityRules, texts: pa.Array) -> list[np.ndarray | pa.Array]:
    strings = as_strings(texts)
    contents = texts.to_pylist()
    words, rows = split_words(strings)
    encoded_words = words.view(pa.binary()).dictionary_encode()

    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    chunk_size = rules.chunk_bytes
    # Align the last chunk with the end of the text so that the chunks have equal length and cover the whole text.
    chunk_starts = [
        (row, min(start, len(content) - chunk_size))
        for row, content in enumerate(contents)
        if len(content) > chunk_size
        for start in range(0, len(content), chunk_size)
    ]
    chunk_rows = np.array([row for row, _ in chunk_starts], np.int64)
    chunk_offsets = np.searchsorted(chunk_rows, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    _, _, *chunk_log_ratios = _compress(
        [contents[row][start : start + chunk_size] for row, start in chunk_starts],
        rules,
    )
    return [
        count_per_text(rows),
        count_per_text(rows, pc.utf8_length(words).to_numpy()),
        np.array(
            [
                len(content) - len(content.translate(None, SYMBOLS))
                for content in contents
            ]
        ),
        count_per_text(_find_duplicate_line_rows(strings)),
        count_per_text(rows[_in_repeated_window(encoded_words, rows)]),
        *_compress(contents, rules),
        *(
            pa.ListArray.from_arrays(chunk_offsets, log_ratios)
            for log_ratios in chunk_log_ratios
        ),
        list_array(
            _compute_signatures(encoded_words, rows, len(texts)).view(np.int64).ravel(),
            [_MARKS] * len(texts),
        ),
    ]


def _find_duplicate_line_rows(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    rows = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_keys = np.sort(rows << 32 | dense_codes(lines.flatten())[has_word])
    return line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32


def _in_repeated_window(words: pa.DictionaryArray, rows: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows. Each window id is built from two shorter windows' ids, avoiding hash collisions."""
    is_repeated = np.zeros(len(rows), bool)
    if len(rows) <= WINDOW_WORDS:
        return is_repeated
    window_ids = dense_codes(rows << 32 | words.indices.to_numpy())
    width = 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        window_ids = dense_codes(window_ids[:-step] << 32 | window_ids[step:])
        width = width + step
    # Word ids are scoped to their text, so a window that spans two texts never repeats.
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    for offset in range(WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return is_repeated


def _compute_signatures(
    words: pa.DictionaryArray, rows: np.ndarray, n_texts: int
) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    padded = np.pad(word_hashes[words.indices.to_numpy()], (0, WINDOW_WORDS))
    starts = np.flatnonzero(rows[: 1 - WINDOW_WORDS] == rows[WINDOW_WORDS - 1 :])
    window_hashes = fold_hashes(
        np.lib.stride_tricks.sliding_window_view(padded, WINDOW_WORDS)
    )[starts]
    text_offsets = np.flatnonzero(np.diff(rows[starts], prepend=-1))
    signatures = np.zeros((n_texts, _MARKS), np.uint64)
    for hash_index in range(_MARKS):
        window_hashes *= GOLDEN_GAMMA
        signatures[rows[starts[text_offsets]], hash_index] = np.minimum.reduceat(
            window_hashes, text_offsets
        )
    return signatures


def _interpolate_limits(n_bytes: np.ndarray, rules: QualityRules) -> list[np.ndarray]:
    """Interpolate the hard floor, typical ratio and hard ceiling for each length."""
    lengths, *limits = np.array(rules.bands).T
    return [np.interp(np.log(n_bytes), np.log(lengths), values) for values in limits]


def _compress(contents: list[bytes], rules: QualityRules) -> tuple[np.ndarray, ...]:
    """Return the byte length, compression ratio, and ``low`` and ``high`` log ratios of each input."""
    compressor = zstandard.ZstdCompressor(rules.level, write_content_size=False)
    compressed_sizes = np.array(
        [len(compressor.compress(content)) - _FRAME_BYTES for content in contents]
    )
    n_chars = np.array(
        [len(content.translate(None, _CONTINUATION_BYTES)) for content in contents]
    )
    n_bytes = np.maximum([len(content) for content in contents], 1)
    floor, _, ceiling = _interpolate_limits(n_bytes, rules)
    clamped_sizes = np.maximum(compressed_sizes, 1)
    low = np.log(clamped_sizes / (floor * np.maximum(n_chars, 1)))
    high = np.log(clamped_sizes / (ceiling * n_bytes))
    return n_bytes, compressed_sizes / n_bytes, low, high
