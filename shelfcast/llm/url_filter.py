"""Classify URLs with allow/block rules, falling back to host scores from the link graph when no rule matches.

Trust propagates from trusted hosts along outgoing links, as in TrustRank (Gyöngyi et al., 2004). Distrust
propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006), so a
blocked host cannot penalize another host by linking to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.frames import column
from shelfcast.operators.lookup import Lookup, salted_join
from shelfcast.sources.folders import stored

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_CHECK = 4
_NODE = ["host", "trusted"]


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for propagating trust and distrust through the link graph.

    A seed starts with its weight, retains ``1 - damping`` of the score it receives, and propagates the rest.
    A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust. Scores have converged
    once none can still increase by ``tolerance * min_distrust``. To limit skew, each host's edges are salted
    into buckets (the ``lane`` column) of about ``lane_edges`` edges.

    A host's trust and distrust seed weights are the fractions of its pages that rules allow and block. The
    retained seed weight counts towards its own scores only if that fraction exceeds ``seed_share``, so a rule
    for one section does not by itself classify the rest of the site.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01
    seed_share: float = 0.5
    lane_edges: int = 100_000

    def __post_init__(self) -> None:
        all_positive = min(self.tolerance, self.min_distrust, self.lane_edges) > 0
        if not (0 <= self.damping < 1 and 0 <= self.seed_share < 1 and all_positive):
            raise SettingsError(
                "damping and seed_share must be in [0, 1), and the rest positive"
            )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each page, plus its host's ``trust`` and ``distrust``.

    ``rules`` has columns ``host, path, verdict`` and may be large. A rule matches URLs on its host and all
    subdomains by path prefix. The longest matching rule takes precedence; ties go to the longer host, and
    then to ``block``. Pages with no matching rule get their host's verdict.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no links.
    Every row is returned, including duplicates; links are deduplicated. Other columns are ignored, pages
    are scanned in full regardless of length, and empty input produces empty output.
    """
    host, path = split_url(column(url_col))
    parsed_urls = pages.select(
        column(page_id_col).alias("page_id"), host.alias("host"), path.alias("path")
    )
    rule_verdicts = stored(_apply_rules(parsed_urls, rules))
    weights = {
        label: count_if(col("verdict") == label) / count("*")
        for label in (ALLOW, BLOCK)
    }
    verdict_shares = stored(
        rule_verdicts.groupBy("host").agg(
            *(weight.alias(label) for label, weight in weights.items())
        )
    )
    seed_structs = (
        struct(lit(label == ALLOW).alias("trusted"), col(label).alias("weight"))
        for label in weights
    )
    seeds = verdict_shares.select("host", inline(array(*seed_structs))).filter(
        "weight > 0"
    )
    raw_scores = compute_host_scores(
        extract_host_links(pages, url_col, html_col), seeds, settings
    ).join(verdict_shares, "host", "left")

    def subtract_weak_seed_score(score_col: str, label: str) -> Column:
        seed_score = when(
            col(label) <= settings.seed_share, (1 - settings.damping) * col(label)
        ).otherwise(0.0)
        return (col(score_col) - seed_score).alias(score_col)

    scores = raw_scores.select(
        "host",
        subtract_weak_seed_score("trust", ALLOW),
        subtract_weak_seed_score("distrust", BLOCK),
    )
    scored_pages = (
        Lookup(scores, ["host"])
        .join(rule_verdicts, "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    is_distrusted = (col("distrust") >= settings.min_distrust) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_pages.select(
        col("page_id").alias(page_id_col),
        "host",
        "path",
        "rule",
        verdict,
        "trust",
        "distrust",
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host and path. The host, ASCII-lowercased, runs from the first ``://`` to ``/``, ``?`` or ``#``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return _lowercase_ascii(host), path


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract distinct host-level ``source, target`` links from anchor tags, excluding self-links."""
    targets = explode_outer(
        array_distinct(regexp_extract_all(column(html_col), lit(_LINKED_HOST), 1))
    )
    links = pages.select(
        split_url(column(url_col))[0].alias("source"), targets.alias("target")
    )
    return (
        links.withColumn("target", _lowercase_ascii(col("target")))
        .filter("source != '' and source != target")
        .distinct()
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host, trust, distrust`` for every host reachable from a seed.

    The scores are two personalized PageRanks computed in the same joins. ``links`` has distinct ``source, target``
    rows, and ``seeds`` has ``host, trusted`` and an optional ``weight`` (default 1). Score that reaches a dangling
    node is not redistributed, so scores are comparable across graph sizes. Edges are weighted and partitioned
    once, and each iteration propagates only the latest score increments.
    """
    weight = col("weight") if "weight" in seeds.columns else lit(1.0)
    restart_scores = stored(
        seeds.groupBy(*_NODE).agg(
            ((1 - settings.damping) * F.max(weight)).alias("score")
        )
    )
    edges, hubs = _build_weighted_edges(links, settings)

    def propagate(gains: DataFrame) -> DataFrame:
        if hubs.is_empty:
            salted_gains = gains.withColumn("lane", _lane(lit(0)))
        else:
            salts = explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
            salted_gains = (
                hubs.join(gains, "left")
                .withColumn("lane", salts)
                .withColumn("lane", _lane(col("lane")))
            )
        messages = edges.join(
            salted_gains.select("lane", "score").hint("merge"), "lane"
        )
        by_destination = messages.groupBy(
            col("next").alias("host"), col("lane.trusted").alias("trusted")
        )
        return by_destination.agg(F.sum(col("score") * col("share")).alias("score"))

    edges.persist()
    try:
        contributions = _compute_score_contributions(
            restart_scores, propagate, settings
        )
    finally:
        edges.unpersist()
    score, trusted = col("score"), col("trusted")
    return contributions.groupBy("host").agg(
        F.sum(when(trusted, score).otherwise(0.0)).alias("trust"),
        F.sum(when(~trusted, score).otherwise(0.0)).alias("distrust"),
    )


def _lane(salt: Column) -> Column:
    return struct(*_NODE, salt.cast("long").alias("number"))


def _build_weighted_edges(
    links: DataFrame, settings: PropagationSettings
) -> tuple[DataFrame, Lookup]:
    """Return the weighted edges in both directions and a lookup of hosts with multiple salt buckets (``lanes``).

    The edges have columns ``lane, next, share`` and are partitioned and sorted by the salted join key ``lane``.
    """
    both_directions = array(
        struct(
            col("source").alias("host"),
            lit(True).alias("trusted"),
            col("target").alias("next"),
        ),
        struct(
            col("target").alias("host"),
            lit(False).alias("trusted"),
            col("source").alias("next"),
        ),
    )
    directed_edges = stored(links).select(inline(both_directions))
    num_buckets = ceil(col("count") / settings.lane_edges)
    edge_weight = settings.damping / col("count")
    degrees = Lookup(directed_edges.groupBy(*_NODE).count(), _NODE)
    salted_key = _lane(pmod(xxhash64("next"), num_buckets))
    edges = stored(
        degrees.join(directed_edges).select(
            salted_key.alias("lane"), "next", edge_weight.alias("share")
        )
    )
    hubs = Lookup(
        degrees.table.select(*_NODE, num_buckets.alias("lanes")).filter("lanes > 1"),
        _NODE,
    )
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(num_partitions, "lane").sortWithinPartitions("lane"), hubs


def _compute_score_contributions(
    restart_scores: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    settings: PropagationSettings,
) -> DataFrame:
    """Iterate until convergence and return rows that sum to the final scores.

    The rows are the restart scores, the gains from each round of iterations, and a lower bound on the remaining gains.
    """
    gains = propagate(restart_scores)
    for _ in range(_STEPS_PER_CHECK - 1):
        gains = propagate(restart_scores.union(gains))
    round_gains = [stored(gains)]
    previous_gains = restart_scores.limit(0)
    decay = settings.damping**_STEPS_PER_CHECK
    while True:
        tail_factor, error_bound = _outlook(round_gains[-1], previous_gains, decay)
        if error_bound < settings.tolerance * settings.min_distrust:
            return reduce(
                DataFrame.union,
                [
                    restart_scores,
                    *round_gains,
                    round_gains[-1].withColumn("score", col("score") * tail_factor),
                ],
            )
        gains = previous_gains = round_gains[-1]
        for _ in range(_STEPS_PER_CHECK):
            gains = propagate(gains)
        round_gains.append(stored(gains))


def _outlook(
    gains: DataFrame, before: DataFrame, fading: float
) -> tuple[Column, float]:
    """Return a lower bound on each host's remaining gain, as a multiple of its latest gain, and the maximum error.

    Edge weights are non-negative, so bounds on the ratio of ``gains`` to the previous round's (``before``) also
    hold for all later rounds. This gives a per-host bound independent of the number of seeds. While new hosts
    are still being reached the ratio has no upper bound, but each round's total gain is at most ``fading``
    times the previous one.
    """

    def sum_geometric_tail(ratio: float) -> float:
        return ratio / (1 - ratio)

    paired_gains = gains.join(
        before.withColumnRenamed("score", "before"), _NODE, "full"
    ).fillna(0.0)
    ratio = try_divide("score", "before")
    ratio_bounds = coalesce(F.min(ratio), lit(0.0)), F.max(coalesce(ratio, lit(1.0)))
    gain_stats = paired_gains.groupBy("trusted").agg(
        *ratio_bounds, F.max("score"), F.sum("score")
    )
    tail_factors = {True: 0.0, False: 0.0}
    error_bound = 0.0
    for trusted, min_ratio, max_ratio, max_gain, total_gain in gain_stats.collect():
        tail_factors[trusted] = sum_geometric_tail(min(min_ratio, fading))
        global_bound = total_gain * (sum_geometric_tail(fading) - tail_factors[trusted])
        error_bound = max(
            error_bound,
            (
                min(
                    global_bound,
                    max_gain * (sum_geometric_tail(max_ratio) - tail_factors[trusted]),
                )
                if max_ratio < 1
                else global_bound
            ),
        )
    return (
        when(col("trusted"), tail_factors[True]).otherwise(tail_factors[False]),
        error_bound,
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _apply_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule and its verdict to each URL.

    Each path is looked up once per distinct prefix length in its host's rules, regardless of the number of rules.
    """
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "") & isnotnull("path")
    )
    max_labels, invalid_count = rules.agg(
        F.max(size(split("host", r"\."))), count_if(~is_valid.eqNullSafe(True))
    ).first()
    if invalid_count:
        raise SettingsError(
            f"{invalid_count} rules lack a host, a path or a verdict of {ALLOW} or {BLOCK}"
        )
    rule_name = concat(_lowercase_ascii(col("host")), "path")
    top_rule = F.max(
        struct(length(rule_name), length("host"), "verdict", rule_name.alias("name"))
    ).alias("rule")
    grouped_rules = rules.groupBy(
        _lowercase_ascii(col("host")).alias("suffix"), col("path").alias("beginning")
    )
    rule_lookup = Lookup(grouped_rules.agg(top_rule), ["suffix", "beginning"])
    prefix_length_lookup = Lookup(
        rule_lookup.table.select(
            "suffix", length("beginning").alias("chars")
        ).distinct(),
        ["suffix"],
    )

    suffixes = array(
        *(
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, (max_labels or 1) + 1)
        )
    )
    urls = parsed_urls.select("host", "path").withColumn(
        "suffix", explode(array_distinct(suffixes))
    )
    candidates = prefix_length_lookup.join(urls).filter(col("chars") <= length("path"))
    matches = rule_lookup.join(
        candidates.withColumn("beginning", left("path", col("chars")))
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("rule").alias("best"))
    urls_with_rules = salted_join(
        parsed_urls, best_matches.hint("merge"), ["host", "path"], "left"
    )
    return urls_with_rules.select(
        *parsed_urls.columns, col("best.name").alias("rule"), "best.verdict"
    )
