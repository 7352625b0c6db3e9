"""Classify URLs by rule, falling back to host reputation in the link graph if no rule matches.

Trust propagates forward along links from trusted hosts (Gyöngyi et al., 2004), and distrust
propagates backward from blocked hosts (Krishnan and Raj, 2006): good hosts link to good hosts, and
a host that links to bad ones is suspect. Both scores are personalised PageRank and are computed in
a single loop over the host edges.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    stack,
    struct,
    translate,
    when,
)

from waybill.session import materialize, release

ALLOW, BLOCK = "allow", "block"

# Hostname terms that indicate gambling, adult, pharmacy or advertising spam.
BLOCKED_TERMS = tuple("ads adult bets casino pills poker porn spam viagra xxx".split())

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """A `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings. Seed scores start at 1 and decay by `damping` per hop.

    Iteration stops when the maximum remaining gain, summed over all hosts, is below `tolerance`.
    A host is blocked if its distrust exceeds its trust by more than `margin`.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    margin: float = 0.1

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError("damping must be below 1 and tolerance above 0")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_terms: Sequence[str] = BLOCKED_TERMS,
    propagation: PropagationConfig = PropagationConfig(),
    known_links: DataFrame | None = None,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page.

    `pages` must have `page_id`, `url` and `html`. The longest matching rule sets the verdict, with
    ties broken by list order. If no rule matches, the host's `trust` and `distrust` are used. A
    host is a blocked seed if its name contains one of `blocked_terms` or rules block most of its
    pages. Otherwise it is a trusted seed if rules allow more of its pages than they block. A host
    that appears only in links is treated as having the single page `/`.

    The graph combines the links in `html` with `known_links`, a table of `source` and `target`
    hosts, e.g. from an earlier crawl. Links are deduplicated and dropped if an endpoint is missing.

    A URL that is null or lacks `://` has an empty host and path. That host, like any host
    unreachable from the seeds, scores 0 and is allowed. Null HTML has no links. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "html"
    )
    edges = materialize(extract_host_edges(parsed_pages, known_links))
    rule_match = inline(array(_match_longest_rule(rules)))
    page_verdicts = parsed_pages.select("page_id", "host", "path", rule_match)
    host_paths = parsed_pages.select("host", "path").union(
        _get_uncrawled_homepages(edges, parsed_pages)
    )
    seeds = _seeds(host_paths.select("host", rule_match), blocked_terms)
    scores = compute_host_reputation(edges, seeds, propagation)
    release(edges)
    is_distrusted = col("distrust") - col("trust") > propagation.margin
    return (
        page_verdicts.join(scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict", coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def extract_host_edges(
    pages: DataFrame, known_links: DataFrame | None = None
) -> DataFrame:
    """Return the distinct cross-host (`source`, `target`) edges in `html` and `known_links`."""
    targets = explode(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(col("host").alias("source"), targets.alias("target"))
    if known_links is not None:
        links = links.union(known_links.select("source", "target"))
    source, target = col("source"), col("target")
    return (
        links.select(
            _ascii_lower(source).alias("source"), _ascii_lower(target).alias("target")
        )
        .filter((source != "") & (target != "") & (source != target))
        .distinct()
    )


def compute_host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (`host`, `trusted`).

    Each score is the damped sum over walks from all seeds. This is personalised PageRank, scaled
    so that the same margin works for any number of seeds.
    """
    both_directions = stack(
        lit(2), lit(True), "source", "target", lit(False), "target", "source"
    )
    links = materialize(edges.select(both_directions.alias("trusted", "host", "next")))
    node_keys = ["trusted", "host"]
    edge_weights = links.groupBy(node_keys).agg(
        (propagation.damping / count("*")).alias("share")
    )
    # Materialize both sides of each join so AQE can split partitions skewed by hub hosts.
    edge_weights = materialize(edge_weights)
    state = materialize(
        seeds.select(*node_keys, lit(1.0).alias("total"), lit(1.0).alias("gained"))
    )
    while _remaining_score_bound(state, propagation.damping) >= propagation.tolerance:
        contribution = (col("gained") * col("share")).alias("passed")
        active_nodes = state.filter(col("gained") > 0).join(edge_weights, node_keys)
        outgoing = materialize(active_nodes.select(*node_keys, contribution))
        incoming = links.join(outgoing, node_keys).select(
            "trusted", "next", "passed", "passed"
        )
        combined = state.withColumn("gained", lit(0.0)).union(incoming)
        sums = [F.sum(name).alias(name) for name in ("total", "gained")]
        previous_state = state
        state = materialize(combined.groupBy(node_keys).agg(*sums))
        release(previous_state, outgoing)

    def sum_scores(trusted: bool) -> Column:
        return F.round(
            F.sum(when(col("trusted") == trusted, col("total")).otherwise(0)), 9
        )

    totals = [sum_scores(True).alias("trust"), sum_scores(False).alias("distrust")]
    scores = materialize(state.groupBy("host").agg(*totals))
    release(links, edge_weights, state)
    return scores


def _remaining_score_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the total remaining gain, which decays by `damping` per step."""
    last_gain = state.agg(F.sum("gained")).first()[0] or 0.0
    return last_gain * damping / (1 - damping)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    case_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda r: -len(str(r))):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(
            host_matches & col("path").startswith(rule.path), result
        )
    return case_expr


def _get_uncrawled_homepages(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the homepage `host` and `path` for each host in `edges` but not in `pages`."""
    linked_hosts = edges.select(
        explode(array("source", "target")).alias("host")
    ).distinct()
    uncrawled_hosts = linked_hosts.join(
        pages.select("host").distinct(), "host", "left_anti"
    )
    return uncrawled_hosts.withColumn("path", lit("/"))


def _seeds(page_verdicts: DataFrame, blocked_terms: Sequence[str]) -> DataFrame:
    terms_pattern = "|".join(map(re.escape, blocked_terms)) or "(?!)"
    n_allowed, n_blocked = (
        count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    has_blocked_term = col("host").rlike(f"(^|[^a-z])({terms_pattern})($|[^a-z])")
    is_distrusted = has_blocked_term | (2 * n_blocked > count("*"))
    return (
        page_verdicts.filter(col("host") != "")
        .groupBy("host")
        .agg(
            when(is_distrusted, False)
            .when(n_allowed > n_blocked, True)
            .alias("trusted")
        )
        .filter(isnotnull("trusted"))
    )
