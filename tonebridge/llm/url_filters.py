"""URL classification by explicit rules, falling back to the host's link graph scores when no rule matches.

Trust propagates along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, "Combating Web Spam with
TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj,
"Web Spam Detection with Anti-Trust Rank", 2006). Both are personalised PageRank, computed together with joins and
aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.plans.sizing import (
    broadcast_if_small,
    fits_broadcast,
    disable_broadcast,
    total_bytes,
)
from tonebridge.plans.workspace import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Each host propagates the fraction ``damping`` of its incoming score. ``tolerance`` bounds the total error.

    A host is blocked if its distrust is at least ``min_distrust`` and more than ``margin`` times its trust. A seed of
    weight 1 starts at ``1 - damping`` regardless of the number of seeds, so these thresholds suit any graph size.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.01
    margin: float = 2.0

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "propagation only ends if damping is below 1 and the tolerance above 0"
            )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``; empty if null or missing ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each page, using the longest matching rule.

    Block rules win ties. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    best_match = F.coalesce(
        *map(match_rule, ranked_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    return parsed_urls.withColumn("chosen", best_match).select(
        *parsed_urls.columns, "chosen.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return ``source, target`` hosts from each page's anchor tags. Relative links are same-host, so are skipped."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))
    links = pages.select(
        url_host("url").alias("source"), F.explode(targets).alias("target")
    )
    return links.withColumn("target", _lower_ascii(F.col("target")))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host, trust, distrust`` for every host reachable from a seed.

    ``seeds`` has the same columns, holding weights; null counts as 0. A host splits its trust evenly across its
    outgoing links and its distrust across its incoming links. Links are deduplicated, and self-loops and links with
    a null or empty endpoint are dropped. Each iteration propagates only the previous iteration's deltas, with
    partial aggregation before the shuffle, so even a host that every other host links to costs one row per task.
    """
    source, target = F.col("source"), F.col("target")
    edges = (
        links.filter((source != target) & (source != "") & (target != ""))
        .select(source, target)
        .distinct()
    )
    both_directions = F.array(
        F.struct(
            F.lit("trust").alias("kind"), source.alias("host"), target.alias("next")
        ),
        F.struct(
            F.lit("distrust").alias("kind"), target.alias("host"), source.alias("next")
        ),
    )
    arcs = materialize(edges).select(F.inline(both_directions))
    degrees = materialize(
        arcs.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    )
    arcs = materialize(arcs.join(broadcast_if_small(degrees), ["kind", "host"]))

    weights = seeds.filter(F.col("host") != "").unpivot(
        "host", ["trust", "distrust"], "kind", "gain"
    )
    initial_scores = weights.groupBy("kind", "host").agg(
        ((1 - settings.damping) * F.sum("gain")).alias("gain")
    )
    deltas = [materialize(initial_scores.filter(F.col("gain") > 0))]
    # Many small deltas can accumulate on one host, so use their sum to bound any host's remaining error.
    residual_bound = (
        F.coalesce(F.sum("gain"), F.lit(0.0))
        * settings.damping
        / (1 - settings.damping)
    )
    while (stats := deltas[-1].agg(residual_bound, total_bytes(deltas[-1])).first())[
        0
    ] >= settings.tolerance:
        last_delta = (
            F.broadcast(deltas[-1])
            if fits_broadcast(deltas[-1], stats[1])
            else disable_broadcast(deltas[-1])
        )
        contributions = arcs.join(last_delta, ["kind", "host"]).groupBy(
            "kind", F.col("next").alias("host")
        )
        gain = settings.damping * F.sum(F.col("gain") / F.col("degree"))
        deltas.append(
            materialize(contributions.agg(gain.alias("gain")), free_shuffles=True)
        )

    totals = (
        F.sum((F.col("kind") == kind).cast("int") * F.col("gain")).alias(kind)
        for kind in ("trust", "distrust")
    )
    return reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*totals)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` per row of ``pages`` (``page_id, url, html``).

    A matching rule takes precedence. The rules also provide the seeds: a host's trust weight is the fraction of its
    pages that they allow, and its distrust weight is the fraction that they block. Unmatched pages inherit their
    host's verdict, and are allowed if distrust does not reach the host or the URL has no host. Null html has no links.

    Block rules win ties between rules of equal length. Duplicate rows are kept, and each counts towards its host's
    seed weights. Empty input gives an empty result, and other columns are ignored.
    """
    rule_results = apply_rules(pages, rules)

    def verdict_fraction(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / F.count("*")

    seeds = rule_results.groupBy("host").agg(
        verdict_fraction(ALLOW).alias("trust"),
        verdict_fraction(BLOCK).alias("distrust"),
    )
    scores = materialize(propagate_trust(extract_host_links(pages), seeds, settings))
    trust = F.col("trust")
    distrust = F.col("distrust")
    is_distrusted = (distrust >= settings.min_distrust) & (
        distrust > settings.margin * trust
    )
    host_verdict = F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    return (
        rule_results.join(broadcast_if_small(scores), "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", host_verdict).alias("verdict"),
            trust,
            distrust,
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
