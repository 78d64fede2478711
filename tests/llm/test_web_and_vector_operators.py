"""URL filter, archive revisits and embeddings on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from icehouse.llm import embedding_dedup, url_filter, warc


def test_longest_rule_wins_and_listed_hosts_are_blocked(spark):
    wanted = {
        "http://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://www.free-pills.org/a": ("www.free-pills.org", "/a", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "x") for u in [*wanted, "no scheme"]], "url string, verdict string")
    judged = url_filter.judge_urls(rows).collect()
    assert len(judged) == len(wanted) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged} == wanted


def test_cascade_is_exact_in_one_group_and_in_many(spark, monkeypatch):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), "id")
    listed = F.substring("key", 2, 9).cast("bigint") % 7 == 0
    for limit in (64 << 20, 1000):
        monkeypatch.setattr(url_filter, "MAX_FILTER_BYTES", limit)
        found = url_filter.with_membership(keys, "key", listed)
        assert found.count() == 20_000 and found.where(F.col("listed") != (F.col("id") % 7 == 0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2024, 1, day, hour)

    url = "http://www.a.org/x/"
    rows = [
        ("r1", "response", url, at(1), {"ETag": "1", "Content-Length": "9"}, "old"),
        ("r2", "response", "https://a.org/x?utm_source=f", at(2), {"ETag": "2", "Content-Length": "9", "Age": "1"}, "new"),
        ("v0", "revisit", url, at(1), {"ETag": "1"}, None),
        ("v1", "revisit", url, at(1, 5), {"etag": 'W/1'}, None),
        ("v2", "revisit", url, at(9), {"ETAG": "2", "Content-Length": "0", "age": "5"}, None),
        ("v3", "revisit", url, at(9), {"ETag": "1"}, None),
        ("v4", "revisit", url, at(9), {}, None),
        ("v5", "revisit", None, None, None, None),
        ("w", "warcinfo", None, None, None, "info"),
    ]
    schema = "record_id string, record_type string, url string, date timestamp, headers map<string,string>, body string"
    found = {r["record_id"]: r for r in warc.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r["status"], r["refers_to"], r["body"]) for k, r in found.items()} == {
        "r1": ("full", None, "old"),
        "r2": ("full", None, "new"),
        "v0": ("missing", None, None),
        "v1": ("resolved", "r1", "old"),
        "v2": ("resolved", "r2", "new"),
        "v3": ("mismatch", "r2", None),
        "v4": ("unvalidated", "r2", None),
        "v5": ("missing", None, None),
        "w": ("full", None, "info"),
    }
    assert found["v2"]["headers"] == {"etag": "2", "content-length": "9", "age": "5"}


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, 24))
    near = base[:300] + 0.08 * rng.standard_normal((300, 24))
    crowd = base[0] + 0.05 * rng.standard_normal((1500, 24))
    vectors = [*base, *near, *crowd, *[base[5]] * 40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows += [(len(vectors) + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9).sum(axis=1) - 1
    told = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (told <= linked).all() and told.sum() >= 0.999 * linked.sum()
    for i in range(len(vectors), len(rows)):
        assert found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"]
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_blocklist_table_equals_a_join(spark):
    """Made-up hosts, a seventh of them on the list, which also names hosts that no page has."""
    pages = spark.range(6000).select(F.format_string("https://h%d.org/a", F.col("id") % 2000).alias("url"))
    hosts = spark.range(0, 4000, 7).select(F.format_string("h%d.org", F.col("id")).alias("blocked"))
    hosts = hosts.unionByName(hosts).unionByName(spark.createDataFrame([(None,)], "blocked string"))
    judged = url_filter.judge_urls(pages, listed_hosts=hosts)
    found = {r["host"] for r in judged.where("verdict = 'block'").collect()}
    assert found == {f"h{i}.org" for i in range(0, 2000, 7)} and judged.count() == 6000
