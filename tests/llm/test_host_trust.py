"""URL verdicts by rules and by the link graph, on made-up pages."""

from __future__ import annotations

import random

import numpy as np

from pipecast.llm.host_trust import DAMPING, filter_pages, fitted_threshold, spread_trust

SCHEMA = "page_id long, url string, html string, rule string, trust int"


def verdicts(spark, urls, rules=None, html=None):
    rows = [(k, u, (html or {}).get(k), "r", 0) for k, u in enumerate(urls)]
    table = spark.createDataFrame(rows, SCHEMA)
    return [tuple(r)[1:] for r in sorted((filter_pages(table, rules) if rules is not None else filter_pages(table)).collect())]


def test_rules(spark):
    got = verdicts(spark, [
        "https://WWW.Example.com/en/1?x=/a", "http://m.example.com/en/2#t", "http://example.com/EN/2", "x://a.net/es/", "http://notcom/",
        "http://com", None, "no url", "http://a://b/c", "http://a.net?q=/es/", "http://É.com/\nx",
    ])
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("m.example.com", "/en/2", "example.com/en/", "block"),
        ("example.com", "/EN/2", "com/", "allow"), ("a.net", "/es/", "net/es/", "block"), ("notcom", "/", None, "allow"),
        ("com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a:", "//b/c", None, "allow"),
        ("a.net", "", None, "allow"), ("É.com", "/\nx", "com/", "allow"),
    ]


def test_trust_follows_links(spark):
    link = '<p><a class="x" href="http://{}/p">there</a> <a href="/own">here</a></p>'
    urls = ["http://good.one/", "http://bad.two/", "http://liked.org/", "http://farm.org/", "http://alone.org/", "http://sub.farm.org/"]
    html = {0: link.format("LIKED.org"), 3: link.format("bad.two")}
    got = verdicts(spark, urls, {"good.one/": "allow", "bad.two/": "block"}, html)
    assert [v[3] for v in got] == ["allow", "block", "allow", "block", "allow", "block"]


def test_one_blocked_host_leaves_its_domain(spark):
    urls = ["http://bad.big.org/", *(f"http://h{k}.big.org/" for k in range(20))]
    assert [v[3] for v in verdicts(spark, urls, {"bad.big.org/": "block"})] == ["block"] + ["allow"] * 20


def test_partly_blocked_hosts_spread_distrust(spark):
    urls = ["http://part.two/x/", "http://part.two/y/", "http://farm.org/"]
    got = verdicts(spark, urls, {"part.two/x/": "block"}, {2: '<a href="http://part.two/">there</a>'})
    assert got[2][3] == "block"


def test_ranks_equal_those_of_a_dense_matrix(spark):
    rng = random.Random(2)
    names = [f"h{k}" for k in range(9)]
    links = {(a, b): rng.randrange(1, 4) for a in range(8) for b in range(9) if a != b and rng.random() < 0.35}
    seeds = np.array([[rng.random(), rng.random()] for _ in names])
    weights = np.zeros((9, 9))
    for (a, b), w in links.items():
        weights[a, b] = w
    forward = np.divide(weights, weights.sum(axis=1, keepdims=True), where=weights.sum(axis=1, keepdims=True) > 0, out=np.zeros((9, 9)))
    back = np.divide(weights.T, weights.sum(axis=0)[:, None], where=weights.sum(axis=0)[:, None] > 0, out=np.zeros((9, 9)))
    rank = lambda steps, start: start @ np.linalg.inv(np.eye(9) - DAMPING * steps) * (1 - DAMPING)
    expected = [rank(forward, seeds[:, 0]) / rank(forward, np.ones(9)), rank(back, seeds[:, 1]) / rank(back, np.ones(9))]
    table = spark.createDataFrame([(names[a], names[b], w) for (a, b), w in links.items()], "source string, target string, weight long")
    start = spark.createDataFrame([(n, *map(float, s)) for n, s in zip(names, seeds)], "host string, trusted double, blocked double")
    got = {r.host: (r.trust, r.distrust) for r in spread_trust(table, start, rounds=40).collect()}
    assert np.allclose([got[n] for n in names], np.transpose(expected), atol=1e-2)


def test_threshold_is_set_by_hidden_pages(spark):
    """A hundred hosts of one page that each link to a blocked host. If they are fine, it takes more distrust to block."""
    links = spark.createDataFrame([(f"h{k}", f"bad{k}", 1) for k in range(100)], "source string, target string, weight long")
    fitted = {}
    for verdict in ("block", "allow"):
        pages = [(k, f"h{k}", verdict) for k in range(100)] + [(100 + k, f"bad{k % 100}", "block") for k in range(300)]
        fitted[verdict] = fitted_threshold(spark.createDataFrame(pages, "page_id long, host string, known string"), links)
    assert abs(fitted["block"] - 0.1) < 1e-9 and fitted["allow"] > 0.4


def test_empty(spark):
    assert verdicts(spark, []) == []
