"""Exact copies, centroid clusters and ranked search against plain versions of their definitions."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from claimflow.llm import centroid_clusters, exact_copies, ranked_documents

DOCS = "doc_id long, text string, hash long, row long, text_sha256 string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    """Invented texts: many copies of one, repeated rows, and odd ones. The last columns clash with names inside."""
    pick = random.Random(11)
    words = [f"w{k}" for k in range(30)] + ["The", "the", "Zürich", "ÉTÉ", "x1"]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 5, 60]))) for _ in range(150)]
    texts += [texts[0]] * 80 + pick.choices(texts, k=40)
    texts += ["", None, None, " ", "a\n", "a", "日本語 🎉 x1", "the " * 30_000, "--- ..."]
    found = [(k, text, 7, k, "x") for k, text in enumerate(texts)]
    pick.shuffle(found)
    return [*found, found[0], found[0], (None, texts[0], 7, 1, "x"), (None, "alone", 7, 1, "x")]


def test_exact_copies(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOCS).repartition(7).write.parquet(str(tmp_path / "docs"))
    found = exact_copies.exact_copies(spark.read.parquet(str(tmp_path / "docs"))).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((x for x in ids if x is not None), default=None)
        want += [(x, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for x in ids]
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in found)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) == len({r["text_sha256"] for r in kept})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_no_documents_have_no_copies(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_golomb_code_gives_every_number_back():
    pick = np.random.default_rng(2)
    for count, top in [(1, 1), (1, 1 << 60), (5, 5), (1000, 1 << 46), (3000, 4000)]:
        values = np.unique(pick.integers(0, top, count, dtype=np.uint64))
        low_bits, quotients, remainders = exact_copies.golomb_coded(values)
        assert (exact_copies.golomb_decoded(len(values), low_bits, quotients, remainders) == values).all()
        assert len(quotients) + len(remainders) <= len(values) * (math.log2(top / len(values) + 1) + 3) / 8 + 2


def clustered(vectors, count, rounds):
    """The definition: every distance, in whole numbers of any size."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    centers = [list(v) for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, found in members.items():
            centers[k] = [sum(x) // len(found) for x in zip(*found)]
    found = [(vec_id, *reversed(nearest(v))) for vec_id, v in vectors]
    total = {k: sum(d for _, c, d in found if c == k) for _, k, _ in found}
    sha = lambda k: hashlib.sha256(",".join(map(str, centers[k])).encode()).hexdigest()
    return [(i, k, d, total[k], sum(total.values()), sha(k)) for i, k, d in found]


@pytest.mark.parametrize("spread", [0.0, 0.05, 3.0])
def test_centroid_clusters(spark, spread):
    pick = np.random.default_rng(4)
    centers = pick.normal(size=(6, 8))
    data = [[float(np.float32(x)) for x in centers[k % 6] + spread * pick.normal(size=8)] for k in range(300)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [math.nan] * 8), (905, [math.inf] * 8)]
    rows = [(k, v) for k, v in enumerate(data)]
    rows += [(3, data[3]), (3, data[3]), (7, data[8])]
    df = spark.createDataFrame([(*x, 1) for x in rows + odd], "vec_id long, embedding array<float>, cluster int")
    whole = centroid_clusters.whole_vectors(df, dimensions=8)
    found = centroid_clusters.centroid_clusters(whole, clusters=9, rounds=4).collect()
    want = clustered([(k, [math.floor(256 * x) for x in v]) for k, v in rows], 9, 4)
    assert sorted(map(tuple, found)) == sorted(want)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(5, [1, 2]), (6, [1, 2])], "vec_id long, vector array<long>")
    assert [r["cluster"] for r in centroid_clusters.centroid_clusters(df).collect()] == [0, 0]
    assert centroid_clusters.centroid_clusters(df.where("vec_id < 0")).count() == 0


def test_distances_lie_within_their_bounds():
    pick = np.random.default_rng(3)
    vectors = pick.integers(-500, 500, (200, 64))
    vectors[100:] = vectors[:100] // 3 + pick.integers(-20, 20, (100, 64))
    centroids = np.concatenate([vectors[:30], vectors[150:160] + 1])
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    for pivots in (1, 2, 16, 40):
        simplex = centroid_clusters.Simplex(centroids, pivots)
        lower, upper = centroid_clusters.bounds(simplex.apexes(vectors), simplex.apexes(centroids))
        assert (lower <= exact).all() and (exact <= upper).all()
    assert (lower > exact.min(axis=1)[:, None]).mean() > 0.5


def best_documents(items, docs, k):
    terms = {i: [t.translate(LOWER) for t in TERM.findall(text or "")] for i, (_, text, *_) in enumerate(docs)}
    filled, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    want = []
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(t.translate(LOWER) for t in TERM.findall(text or ""))
    for item, query in queries.items():
        scores = []
        weights = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(t in x for x in terms.values()) + 1))) for t in query}
        for i, found in terms.items():
            m = 100 - 90 + 90 * len(found) * filled // total
            score = sum(weights[t] * (10**9 * found.count(t) // (1000 * found.count(t) + 8 * m)) for t in query if t in found)
            if score > 0 and docs[i][0] is not None:
                scores.append((-score, docs[i][0]))
        want += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return want


def test_ranked_documents(spark, rows, monkeypatch):
    docs = [row for row in rows if row[0] is not None]
    items = [(k, row[1]) for k, row in enumerate(docs[:60])] + [(0, docs[0][1]), (1, "w3 other"), (70, None), (71, ""), (72, "nowhere")]
    tables = [spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(rows, DOCS).repartition(3)]
    monkeypatch.setattr(ranked_documents, "BUNDLE_ITEMS", 20)
    found = ranked_documents.ranked_documents(*tables).collect()
    assert sorted(map(tuple, found)) == sorted(best_documents(items, docs, 10))
    assert ranked_documents.ranked_documents(tables[0], tables[1].where("false")).count() == 0
    assert ranked_documents.ranked_documents(tables[0].where("false"), tables[1]).count() == 0
