"""Shards, url rules and vector search against brute force."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from civicflow.llm import url_filter, vector_search
from civicflow.llm.sharding import assign_shards, write_shards
from civicflow.llm.url_filter import DigestArray, Rule, judge_urls
from civicflow.llm.vector_search import top_k_vectors


def test_shards_fit_and_form_a_directory(spark):
    # A third of the rows share a key, one row is larger than a shard, some have no size.
    rows = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) AS k", "CASE WHEN id = 11 THEN 5000 WHEN id % 50 = 1 THEN NULL ELSE 10 END AS b", "id AS shard", "id AS _size"
    )
    out = assign_shards(rows, "k", "b", 1000).toPandas()
    assert sorted(out._size) == list(range(3000))
    shards = out.groupby("shard").agg(total=("b", "sum"), n=("b", "size"), said=("shard_bytes", "first"))
    assert len(out) == 3000 and (shards.total == shards.said).all()
    assert ((shards.total <= 1000) | (shards.n == 1)).all()
    names = sorted(shards.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    one_key = out[out.k != 7].groupby("k").shard.nunique()
    assert (one_key == 1).all()
    assert assign_shards(rows.limit(0), "k", "b", 1000).count() == 0


@pytest.mark.parametrize("limit", [60, 10**6])
def test_written_shards_hold_the_rows(spark, scratch_dir, limit):
    """Every shard is one folder with one file; one shard for all has no name."""
    docs = spark.range(40).selectExpr("nullif(id, 9) AS k", "if(id % 7 = 0, NULL, repeat('é', 3)) AS text")
    docs = docs.withColumn("b", F.octet_length("text"))
    out = write_shards(docs, "k", "b", limit, f"{scratch_dir}/out").toPandas()
    assert sorted(map(str, out[["k", "text"]].values.tolist())) == sorted(map(str, docs.toPandas()[["k", "text"]].values.tolist()))
    sizes = out.groupby("shard").agg(total=("b", "sum"), said=("shard_bytes", "first"))
    assert (sizes.total == sizes.said).all() and (sizes.total <= limit).all() and (len(sizes) == 1) == (limit > 60)
    files = [list(folder.glob("*.parquet")) for folder in Path(f"{scratch_dir}/out").glob("shard=*")]
    assert len(files) == len(sizes) and all(len(f) == 1 for f in files)
    assert write_shards(docs.limit(0), "k", "b", limit).count() == 0


def test_shards_run_without_python(spark):
    plan = assign_shards(spark.range(10).withColumn("b", F.lit(1)), "id", "b", 5)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block")]


def test_url_rules(spark):
    cases = [
        ("https://A.Example.COM/en/x?q=/es/#f", "a.example.com", "/en/x", "example.com/en/", "block"),
        ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com", "notexample.com", "", None, "allow"),
        ("http://x.net/es/http://y.com/", "x.net", "/es/http://y.com/", "net/es/", "block"),
        ("ftp://É.net?x", "É.net", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(1, c[0], "x") for c in cases], "page_id long, url string, host string")
    got = [tuple(r)[1:] for r in judge_urls(pages, RULES).collect()]
    assert sorted(got, key=str) == sorted((c[1:] for c in cases), key=str)
    with pytest.raises(ValueError, match="disagree"):
        judge_urls(pages, [*RULES, Rule("com", "/", "block")])


def plain_verdict(url: str | None, rules: list[Rule]) -> tuple:
    address = (url or "").partition("://")[2]
    host = address[: min([address.find(c) for c in "/?#" if c in address], default=len(address))]
    path = address[len(host) :].partition("?")[0].partition("#")[0] if not address[len(host) :].startswith(("?", "#")) else ""
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_url_rules_equal_trying_all(spark):
    rng = np.random.default_rng(8)
    hosts, paths = ["a.b", "b", "x.a.b", "xa.b", "a.b.", ".b", ""], ["/", "/en/", "/en", "/en/x/", ""]
    rules = [Rule(str(h), str(p), str(rng.choice(["allow", "block"]))) for h in hosts[:4] for p in paths[:4] if rng.random() < 0.6]
    urls = [f"{s}{h}{p}{q}" for s in ("http://", "://", "") for h in [*hosts, "Y.A.B", "." * 9 + "b"] for p in [*paths, "/en/x/y"] for q in ("", "?a/en/", "#/")]
    urls += [None, "http://" + "a." * 20_000 + "b/en/" + "y" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0 and {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    class Short:
        @staticmethod
        def xxh64_intdigest(text: str) -> int:
            return xxhash.xxh64_intdigest(text) % 3

    monkeypatch.setattr(url_filter, "xxhash", Short)
    known = [f"site{i}.com/" for i in range(20)]
    DigestArray.write(known, str(tmp_path), "rules")
    array = DigestArray(str(tmp_path), "rules")
    assert array.contains([*known, "other.com/", ""]).tolist() == [True] * 20 + [False] * 2


@pytest.mark.parametrize("spread", [0.2, 40.0])
def test_vector_search_equals_all_pairs(spark, monkeypatch, spread):
    """Blocks are small here, so that many meet; with the wider spread, a cell holds many values."""
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 3)
    rng = np.random.default_rng(3)
    vectors = [rng.normal(0, spread, 6).round(1).tolist() for _ in range(300)]
    rows = [(int(i % 280), v) for i, v in enumerate(vectors)]
    rows += [(500, None), (550, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [float("nan")] * 6), (650, [1.0, 2.0]), (None, vectors[0]), (700, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in top_k_vectors(table, F.col("vec_id") % 50 == 0).collect()]
    known = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, v in rows[:300]] + [(None, np.floor(np.array(vectors[0], np.float32).astype(float) * 256).astype(int))]
    want = []
    for q, (i, vector) in enumerate(known):
        if i is not None and i % 50 == 0:
            scores = sorted((-int(v @ vector), j is None, j or 0) for p, (j, v) in enumerate(known) if p != q)
            want += [(i, rank + 1, None if none else j, -s) for rank, (s, none, j) in enumerate(scores[:5])]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert top_k_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_crowds_of_equal_vectors_are_searched_whole(spark):
    """A third of the vectors are the same, and a query of zeros scores all alike; ties leave no more than k candidates."""
    level = np.zeros((2, 1000))
    assert [len(x) for x in vector_search.candidates(level, level, 5)] == [10, 10]
    rows = spark.range(600).selectExpr("id AS vec_id", "if(id % 3 = 0, array(1.0, 0.5), array(id / 1000, 0.1)) AS embedding")
    got = top_k_vectors(rows, F.col("vec_id") % 300 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [3, 6, 9, 12, 15, 0, 3, 6, 9, 12]
    zeros = rows.withColumn("embedding", F.array(F.lit(0.0), F.lit(0.0)))
    got = top_k_vectors(zeros, F.col("vec_id") == 3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(0, 0), (1, 0), (2, 0), (4, 0), (5, 0)]
