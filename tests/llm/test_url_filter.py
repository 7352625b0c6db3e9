from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import sort_rows
from waybill.llm.queries import URL_RULES
from waybill.llm.url_filter import (
    PropagationConfig,
    compute_host_reputation,
    classify_urls,
)


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns({"host": lit(1), "verdict": lit(2)})


def test_longest_matching_rule_takes_precedence(spark):
    # All URLs in this file are synthetic.
    cases = [
        ("http://a.example.net/fr/1", "a.example.net", "/fr/1", "net/", "block"),
        (
            "HTTPS://Example.NET/en/?x=/de/",
            "example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (
            "x://m.example.com/de/a://b#c",
            "m.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        (
            "http://É.org/fr/" + "p" * 99_999,
            "É.org",
            "/fr/" + "p" * 99_999,
            "org/fr/",
            "allow",
        ),
        ("http://big-casino.org/fr/", "big-casino.org", "/fr/", "org/fr/", "allow"),
        ("http://big-casino.org/", "big-casino.org", "/", None, "block"),
        ("http://roads.org/", "roads.org", "/", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/en/")],
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_urls(
        pages(spark, [(n, case[0], None) for n, case in indexed_cases]), URL_RULES
    )
    expected = [(n, *case[1:]) for n, case in indexed_cases]
    assert sort_rows(classified_df.drop("trust", "distrust").collect()) == sort_rows(
        expected
    )


def test_distrust_propagates_backwards_and_blocks_unless_trust_is_higher(spark):
    rows = [
        (1, "http://bad.net/", '<a href="http://victim.test/">'),
        (2, "http://shill.test/", "<A class=x HREF='//BAD.net/a'>" * 20_000),
        (3, "http://friend.test/", "<a href=https://shill.test>x</a> <a href='/own'>"),
        (4, "http://victim.test/", '<a data-href="http://bad.net/">'),
        (5, "http://good.org/fr/", '<a href="http://press.test/">'),
        (6, "http://press.test/", '<a href="http://shill.test/">'),
    ]
    classified_df = classify_urls(
        pages(spark, rows), URL_RULES, propagation=PropagationConfig(damping=0.5)
    )
    assert sort_rows(
        classified_df.select("page_id", "verdict", "trust", "distrust").collect()
    ) == [
        (1, "block", 0.125, 1.0),
        (2, "block", 0.25, 0.5),
        (3, "block", 0.0, 0.125),
        (4, "allow", 0.0625, 0.0),
        (5, "allow", 1.0, 0.0625),
        (6, "allow", 0.5, 0.125),
    ]


def test_graph_includes_uncrawled_seed_hosts_and_known_links(spark):
    rows = [
        (1, "http://shill.test/", '<a href="http://big-casino.test/win">'),
        (2, "http://friend.test/", None),
        (3, "http://relay.test/", None),
        (4, "http://plain.test/", '<a href="http://unknown.test/">'),
    ]
    links = [
        ("Friend.test", "SHILL.test"),
        ("friend.test", "shill.test"),
        ("relay.test", "a.net"),
    ]
    links += [
        (None, "shill.test"),
        ("", "shill.test"),
        ("plain.test", None),
        ("a.net", "a.net"),
    ]
    links_df = spark.createDataFrame(pa.table(list(zip(*links)), ["source", "target"]))
    config = PropagationConfig(damping=0.5)
    classified_df = classify_urls(
        pages(spark, rows), URL_RULES, propagation=config, known_links=links_df
    )
    assert sort_rows(
        classified_df.select("page_id", "verdict", "distrust").collect()
    ) == [
        (1, "block", 0.5),
        (2, "block", 0.25),
        (3, "block", 0.5),
        (4, "allow", 0.0),
    ]


def test_scores_match_exact_pagerank_on_graph_with_hub(spark):
    rng = random.Random(0)
    edges = {(n, 0) for n in range(1, 30)} | {
        tuple(rng.sample(range(30), 2)) for _ in range(60)
    }
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["source", "target"]))
    seeds_df = spark.createDataFrame(
        pa.table({"host": [1, 0], "trusted": [True, False]})
    )
    actual = np.zeros((30, 2))
    for host, *scores in compute_host_reputation(
        edges_df, seeds_df, PropagationConfig(0.3, 1e-3)
    ).collect():
        actual[host] = scores
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    for scores, matrix, seed in zip(actual.T, (adjacency, adjacency.T), (1, 0)):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.3 * transition_matrix.T, np.eye(30)[seed]
        )
        assert scores == pytest.approx(expected, abs=1e-3)


def test_distrust_propagates_through_wide_fan_out_and_fan_in(spark):
    doorway_urls = [f"http://door{n}.test/" for n in range(1000)]
    rows = [
        (n, url, '<a href="http://bad.net/">') for n, url in enumerate(doorway_urls)
    ]
    rows.append(
        (1000, "http://hub.test/", "".join(f'<a href="{url}">' for url in doorway_urls))
    )
    hub = classify_urls(pages(spark, rows), URL_RULES).filter("page_id = 1000").first()
    assert (hub.verdict, hub.distrust) == ("block", pytest.approx(0.85**2))


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), rules=[], blocked_terms=[]).collect() == []
