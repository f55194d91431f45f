"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.errors import SettingsError
from shelfcast.llm import url_filter
from shelfcast.llm.queries import URL_RULES, page_url_verdicts
from shelfcast.llm.queries_sql import PAGE_URL_RULES
from shelfcast.llm.url_filter import (
    PropagationSettings,
    extract_host_links,
    compute_host_scores,
    classify_urls,
)
from tests.support import assert_same_rows, collect_by_key, frame

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://a.net/fr/x://b.com/": ("a.net", "/fr/x://b.com/", "net/fr/", "block"),
        "http://b.net/FR/": ("b.net", "/FR/", None, "allow"),
        "http://É.com?q=/": ("É.com", "", None, "allow"),
        "//" + "x." * 50_000: ("", "", None, "allow"),
        "h://"
        + "x." * 50_000
        + "net/es/\n": ("x." * 50_000 + "net", "/es/\n", "net/es/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (None, url, html) for url in cases for html in (None, None, "<a " * 100_000)
    ]
    df = frame(spark, f"{PAGES_SCHEMA}, host string, rule string, verdict string", rows)
    result_df = classify_urls(df, frame(spark, RULES_SCHEMA, URL_RULES * 2)).select(
        "host", "path", "rule", "verdict"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(list(cases.values()) * 3)


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF='//B.org'><a href=http://c.org?q><a href="/local"><a href="https://a.org/self">
              <img src="http://d.org/"><a data-href="http://e.org/"><a href="http://b.org/again">"""
    links_df = extract_host_links(
        frame(spark, PAGES_SCHEMA, [(1, "http://a.org/", html), (2, None, html)])
    )
    assert sorted(map(tuple, links_df.collect())) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_scores_match_personalised_pagerank_on_graph_with_hub(spark):
    rng = random.Random(0)
    edges = {tuple(rng.sample(range(40), 2)) for _ in range(70)} | {
        (0, host) for host in range(1, 30)
    }
    seeds = {True: [0, 35], False: [7, 8]}
    links_df = frame(
        spark, "source string, target string", [tuple(map(str, edge)) for edge in edges]
    )
    seeds_df = frame(
        spark,
        "host string, trusted boolean",
        [(str(host), trusted) for trusted in seeds for host in seeds[trusted]],
    )
    actual = collect_by_key(
        compute_host_scores(
            links_df, seeds_df, PropagationSettings(0.4, 1e-3, lane_edges=4)
        ),
        "host",
        "trust",
        "distrust",
    )

    adjacency = np.zeros((40, 40))
    adjacency[tuple(zip(*edges))] = 1
    for index, (trusted, matrix) in enumerate(
        ((True, adjacency), (False, adjacency.T))
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(40) - 0.4 * transition.T, 0.6 * np.isin(range(40), seeds[trusted])
        )
        assert [
            actual.get(str(host), (0, 0))[index] for host in range(40)
        ] == pytest.approx(expected, abs=1e-4)


def test_verdicts_match_brute_force_rule_matching_and_exact_pagerank(
    spark, monkeypatch
):
    rng, n_hosts = random.Random(1), 200
    hosts = [
        f"h{number}.{('org', 'net')[number % 20 == 0]}" for number in range(n_hosts)
    ]
    rules = [
        (("allow", "block")[n % 3 > 0], hosts[n], rng.choice(["/", "/a/", "/b"]))
        for n in range(1, 19)
    ]
    rules += [
        ("block", "net", "/a/"),
        *(("block", hosts[30], f"/a/{number}") for number in range(3000)),
    ]
    pages = []
    adjacency = np.zeros((n_hosts, n_hosts))
    rule_verdicts = []
    for host, path in (
        (host, path) for host in range(n_hosts) for path in ("/a/1", "/a/20", "/b/")
    ):
        targets = rng.sample([other for other in range(n_hosts) if other != host], 2)
        adjacency[host, targets] = 1
        pages.append(
            (
                len(pages),
                f"http://{hosts[host]}{path}",
                make_html_links(*(hosts[target] for target in targets)),
            )
        )
        matches = [
            rule
            for rule in rules
            if f".{hosts[host]}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        rule_verdicts.append(
            max(matches, key=lambda rule: len(rule[1] + rule[2]), default=[None])[0]
        )

    def solve_pagerank(matrix, verdict):
        share = np.mean(
            np.reshape(
                [rule_verdict == verdict for rule_verdict in rule_verdicts],
                (n_hosts, 3),
            ),
            axis=1,
        )
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        scores = np.linalg.solve(
            np.eye(n_hosts) - 0.85 * transition.T, 0.15 * share
        ) - 0.15 * share * (share <= 0.5)
        return scores.repeat(3)

    trust = solve_pagerank(adjacency, "allow")
    distrust = solve_pagerank(adjacency.T, "block")
    graph_verdicts = np.where((distrust >= 0.01) & (distrust > trust), "block", "allow")
    assert {
        verdict for verdict, rule in zip(graph_verdicts, rule_verdicts) if not rule
    } == {"allow", "block"}
    original_outlook, calls = url_filter._outlook, []
    monkeypatch.setattr(
        url_filter, "_outlook", lambda *args: calls.append(1) or original_outlook(*args)
    )
    actual = (
        classify_urls(
            frame(spark, PAGES_SCHEMA, pages), frame(spark, RULES_SCHEMA, rules)
        )
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in actual] == [
        rule or verdict for rule, verdict in zip(rule_verdicts, graph_verdicts)
    ]
    assert [row.trust for row in actual] == pytest.approx(trust, abs=1e-5)
    assert [row.distrust for row in actual] == pytest.approx(distrust, abs=1e-5)
    assert len(calls) <= 6


def test_isolated_seeds_do_not_stop_propagation_early(spark):
    links_df = frame(
        spark,
        "source string, target string",
        [(str(hop + 1), str(hop)) for hop in range(18)],
    )
    seeds_df = frame(
        spark,
        "host string, trusted boolean",
        [("0", False), *((f"lone{n}", False) for n in range(500))],
    )
    actual = collect_by_key(compute_host_scores(links_df, seeds_df), "host", "distrust")
    assert [actual.get(str(hop), 0) for hop in range(19)] == pytest.approx(
        [0.15 * 0.85**hop for hop in range(19)]
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    pages = [
        (0, "http://spam.org/", make_html_links("victim.org")),
        (1, "http://feeder.org/", make_html_links("spam.org")),
        (2, "http://farm.org/", make_html_links("feeder.org")),
        (3, "http://victim.org/", ""),
        (4, "http://good.org/", make_html_links("reporter.org")),
        (5, "http://reporter.org/", make_html_links("spam.org")),
    ]
    rules_df = frame(
        spark, RULES_SCHEMA, [("block", "spam.org", "/"), ("allow", "good.org", "/")]
    )
    verdicts = collect_by_key(
        classify_urls(frame(spark, PAGES_SCHEMA, pages), rules_df), "page_id", "verdict"
    )
    assert [verdicts[page] for page in range(6)] == ["block"] * 3 + ["allow"] * 3


def test_blocked_path_propagates_distrust_weighted_by_share_of_host_pages(spark):
    pages = [
        (n, f"http://mixed.org/{section}/", "")
        for n, section in enumerate(("bad", "a", "b", "c"))
    ]
    pages.append((4, "http://feeder.org/", make_html_links("mixed.org")))
    result_df = classify_urls(
        frame(spark, PAGES_SCHEMA, pages),
        frame(spark, RULES_SCHEMA, [("block", "mixed.org", "/bad/")]),
    )
    actual = collect_by_key(result_df, "page_id", "verdict", "distrust")
    assert [actual[page][0] for page in range(5)] == [
        "block",
        "allow",
        "allow",
        "allow",
        "block",
    ]
    assert actual[4][1] == pytest.approx(0.25 * 0.15 * 0.85)


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert (
        classify_urls(
            frame(spark, PAGES_SCHEMA, []), frame(spark, RULES_SCHEMA, [])
        ).collect()
        == []
    )
    with pytest.raises(SettingsError):
        classify_urls(
            frame(spark, PAGES_SCHEMA, []),
            frame(spark, RULES_SCHEMA, [("maybe", "com", "/")]),
        )


def test_query_rule_matches_agree_with_reference_sql(spark, small, sql):
    assert_same_rows(
        page_url_verdicts(spark, small).select("page_id", "host", "path", "rule"),
        sql(PAGE_URL_RULES),
    )
