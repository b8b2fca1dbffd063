"""Tests for URL filtering. All hosts and pages are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries
from tonebridge.llm.url_filters import (
    PropagationSettings,
    UrlRule,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from tonebridge.plans.literals import dataframe_from_rows

RULE_CASES = [
    (
        "http://example.org/en/12?x=/es/",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    (
        "HTTPS://A.Example.ORG/es/#top",
        "a.example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("x://org/", "org", "/", "org/", "allow"),
    ("http://Éa.com/de/\nb://c", "Éa.com", "/de/\nb://c", "com/de/", "block"),
    ("http://borg/", "borg", "/", None, "allow"),
    ("http://b.org?q=/", "b.org", "", None, "allow"),
    ("http://b.com:80/de/", "b.com:80", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows):
    return dataframe_from_rows(spark, rows, "page_id long, url string, html string")


def reference_verdicts(rule_verdicts, links):
    """Return each host's verdict by solving the trust propagation system directly from (host, rule verdict) pairs."""
    hosts = sorted(
        {host for host, _ in rule_verdicts} | {host for link in links for host in link}
    )
    adjacency = np.array(
        [[a != b and (a, b) in links for b in hosts] for a in hosts], float
    )
    scores = []
    for verdict, matrix in (("allow", adjacency), ("block", adjacency.T)):
        seeds = [
            np.mean(
                [
                    rule_verdict == verdict
                    for page_host, rule_verdict in rule_verdicts
                    if page_host == host
                ]
                or [0]
            )
            for host in hosts
        ]
        transition = matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        scores.append(
            np.linalg.solve(
                np.eye(len(hosts)) - 0.85 * transition.T, 0.15 * np.array(seeds)
            )
        )
    return {
        host: "block" if distrust >= 0.01 and distrust > 2 * trust else "allow"
        for host, trust, distrust in zip(hosts, *scores)
    }


def test_parses_urls_and_matches_rules_with_duplicate_rows_and_conflicting_columns(
    spark,
):
    pages_df = pages(
        spark, [(None, row[0], None) for row in RULE_CASES * 2]
    ).withColumns({"host": F.lit(1), "trust": F.lit(2)})
    assert_same_rows(
        [row[1:5] for row in collect_rows(classify_urls(pages_df, queries.URL_RULES))],
        [row[1:] for row in RULE_CASES * 2],
    )
    assert classify_urls(pages_df.limit(0), queries.URL_RULES).count() == 0
    assert {row[4] for row in collect_rows(classify_urls(pages_df, []))} == {"allow"}


def test_url_verdicts_query_matches_reference(spark, corpus_dir, sql):
    verdicts = {
        row[0]: row[1:5]
        for row in collect_rows(queries.url_verdicts(spark, corpus_dir))
    }
    classified_pages, links = [], set()
    for page_id, url, html in sql("SELECT page_id, url, html FROM pages"):
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.lower(), slash + rest
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        actual = verdicts.pop(page_id)
        assert actual[:3] == (host, path, rule and rule.host + rule.path)
        classified_pages.append((host, rule and rule.verdict, actual[3]))
        links |= {
            (host, target.lower())
            for target in re.findall(r'<a [^>]*href="https?://([^/"]+)', html or "")
        }
    propagated_verdicts = reference_verdicts(
        [row[:2] for row in classified_pages], links
    )
    assert not verdicts and all(
        actual == (rule_verdict or propagated_verdicts[host])
        for host, rule_verdict, actual in classified_pages
    )


def test_verdicts_on_cyclic_graph_match_exact_solution(spark):
    links = {
        (f"h{a}.test", f"h{b}.test")
        for a, b in np.random.default_rng(1).integers(0, 200, (330, 2)).tolist()
    }
    rules = [UrlRule("allow" if n % 3 else "block", f"h{n}.test") for n in range(30)]
    actual = collect_rows(
        classify_urls(
            pages(spark, [(0, f"http://{a}/", f'<a href="//{b}">') for a, b in links]),
            rules,
        )
    )
    expected = reference_verdicts(
        [(row[1], row[3] and row[4]) for row in actual], links
    )
    propagated_verdicts = {row[1]: row[4] for row in actual if row[3] is None}
    assert (
        propagated_verdicts.items() <= expected.items()
        and 10 < list(propagated_verdicts.values()).count("block") < 100
    )


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_hub_is_blocked_regardless_of_link_farm_size(spark, size):
    farm = [(n, f"http://f{n}.test/", '<a href="//spam.test">') for n in range(size)]
    hub = (
        -1,
        "http://hub.test/",
        "".join(f'<a href="//f{n}.test">' for n in range(size)),
    )
    classified_df = classify_urls(
        pages(spark, [hub, (-2, "http://spam.test/", ""), *farm]),
        [UrlRule("block", "spam.test")],
    )
    assert_same_rows(
        classified_df.filter("page_id = -1").select("verdict", "distrust"),
        [("block", 0.15 * 0.85**2)],
    )


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [
        UrlRule("allow", "a.test", "/"),
        UrlRule("block", "test", "/ab"),
        UrlRule("allow", "test", "/ab"),
    ]
    assert collect_rows(
        classify_urls(pages(spark, [(1, "http://a.test/abc", None)]), rules)
    )[0][3:5] == ("test/ab", "block")


def test_extracts_links_only_from_anchors_with_a_host(spark):
    html = (
        """<A class=x HREF = 'HTTP://One.test/a'><a href=//two.test><a href="/local"><img src="http://no.test">
        <a data-href="http://no.test" href="https://three.test?q">http://no.test"""
        + "<a " * 50_000
    )
    actual = collect_rows(
        extract_host_links(
            pages(spark, [(1, "http://me.test", html), (2, "http://me.test", None)])
        )
    )
    assert sorted(actual) == [
        ("me.test", "one.test"),
        ("me.test", "three.test"),
        ("me.test", "two.test"),
    ]


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good": "news",
        "news": "spam",
        "farm": "spam",
        "feeder": "farm",
        "spam": "victim",
    }
    links |= {"victim": "victim", "lone": "lone"}
    rows = [
        (0, f"http://{host}.test/", f'<a href="http://{target}.test">')
        for host, target in links.items()
    ]
    classified_df = classify_urls(
        pages(spark, rows),
        [UrlRule("allow", "good.test"), UrlRule("block", "spam.test")],
    )
    assert {row[1] for row in collect_rows(classified_df) if row[4] == "block"} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }


def test_scores_solve_the_pagerank_equations(spark, either_lookup):
    edges = (
        np.random.default_rng(0).integers(0, 30, (90, 2)).tolist()
        + [[n, 0] for n in range(30)] * 2
    )
    link_rows = [(str(a), str(b)) for a, b in edges] + [(None, "1"), ("1", "")]
    links_df = dataframe_from_rows(spark, link_rows, "source string, target string")
    weights = np.zeros((30, 2))
    weights[[1, 2, 2, 0], [0, 0, 1, 1]] = 1, 0.5, 0.25, 1
    seeds = [
        (str(n), trust or None, distrust)
        for n, (trust, distrust) in enumerate(weights.tolist())
    ]
    settings = PropagationSettings(damping=0.4, tolerance=1e-4)
    scores_df = propagate_trust(
        links_df,
        dataframe_from_rows(spark, seeds, "host string, trust double, distrust double"),
        settings,
    )

    adjacency = np.zeros((30, 30))
    adjacency[tuple(np.transpose(edges))] = 1
    np.fill_diagonal(adjacency, 0)
    scores = {int(row[0]): row[1:] for row in collect_rows(scores_df)}
    for score_index, matrix in enumerate([adjacency, adjacency.T]):
        transition = matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition.T, 0.6 * weights[:, score_index]
        )
        assert [scores.get(n, (0, 0))[score_index] for n in range(30)] == pytest.approx(
            expected, abs=2e-4
        )
