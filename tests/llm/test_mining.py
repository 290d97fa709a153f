"""Phrases, clusters and nearest neighbours, compared with brute force over small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.llm.clustering import cluster_vectors
from taxilens.llm.neighbours import find_neighbours
from taxilens.llm import phrases
from taxilens.llm.phrases import mine_phrases


def phrases_one_by_one(rows, least, longest, most):
    """Best phrases of (language, text) rows, from plain counts of every phrase."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i : i + m])) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    found = {}
    for (lang, phrase), a in count.items():
        inside = [n for (other, longer), n in count.items() if other == lang and len(longer) > len(phrase) and n >= least and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))]
        if len(phrase) > 1 and a >= least and not any(100 * n >= 50 * a for n in inside):
            cuts = [(count[lang, phrase[:k]], count[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((a * a * 1_000_000 // (l * r), k) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return [(lang, i, p.decode(), -a, l, r, total[lang], -score) for lang, some in found.items() for i, (score, a, p, l, r) in enumerate(sorted(some)[:most], 1)]


@pytest.mark.parametrize("longest, dense, pairs", [(3, 1, 50), (3, 10**9, 10**6), (4, 200, 300)])
def test_phrases_equal_plain_counts(spark, monkeypatch, longest, dense, pairs):
    monkeypatch.setattr(phrases, "DENSE", dense)
    monkeypatch.setattr(phrases, "PAIRS", pairs)
    say = random.Random(5)
    words = ["Tide", "tide", "été", "ÉTÉ", "of", "the", "sea", "a.b", "harbour", "东"]
    text = lambda n: "".join(say.choice(words) + say.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(n))
    rows = [(say.choice(["en", "fr", None, ""]), text(say.randrange(60))) for _ in range(80)] + [("en", None), ("en", ""), ("fr", "the sea " * 300), (None, "the")]
    rows += rows[:10]
    docs = spark.createDataFrame([(t, l, "x", 1) for l, t in rows], "text string, lang string, id string, n int")
    got = sorted(map(tuple, mine_phrases(docs, least=4, longest=longest, per_language=40).collect()))
    assert got == sorted(phrases_one_by_one(rows, 4, longest, 40)) and len(got) > 40


def test_no_phrases_without_words(spark):
    for rows in ([], [(None, None), ("en", "")], [("en", "one two three")]):
        assert mine_phrases(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def vectors_df(spark, rows):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in rows], "vec_id long, embedding array<float>, distance int, node string")


def odd_vectors(width):
    return [(901, None), (902, []), (903, [0.5] * (width - 1)), (904, [None] + [0.5] * (width - 1)), (905, [float("nan")] * width), (906, [float("inf")] + [0.0] * (width - 1))]


@pytest.mark.parametrize("k, rounds, n", [(5, 12, 400), (3, 1, 50), (4, 10, 2), (1, 3, 20)])
def test_clusters_equal_plain_k_means(spark, k, rounds, n):
    random_state = np.random.default_rng(n)
    vectors = random_state.normal(size=(n, 8)).astype("f4")
    vectors[n // 2 :: 7] = vectors[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = cluster_vectors(vectors_df(spark, rows + odd_vectors(8)), k=k, rounds=rounds, dimensions=8).collect()

    points = np.floor(vectors.astype(float) * 1024).astype(int)
    order = sorted(range(n), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = points[order[:k]]
    for step in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        cluster = distances.argmin(1)
        if step < rounds:
            centroids = np.array([points[cluster == j].sum(0) // (cluster == j).sum() if (cluster == j).any() else c for j, c in enumerate(centroids)])
    distance = distances.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, int(c), int(distance[i]), int(distance[cluster == c].sum()), int(distance.sum()), digests[c]) for i, c in enumerate(cluster)]
    assert sorted(map(tuple, got)) == want


def test_clusters_of_nothing_and_of_huge_components(spark):
    assert cluster_vectors(vectors_df(spark, [])).count() == 0
    assert cluster_vectors(vectors_df(spark, odd_vectors(64))).count() == 0
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(vectors_df(spark, [(1, [1e30] * 8)]), dimensions=8)


def neighbours_one_by_one(rows, asks, n):
    """True neighbours of (id, vector) rows by (query, rank), with scores."""
    found = {}
    for q, v in rows:
        if asks(q):
            others = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, w in rows if i != q)
            found[q] = [(i, -score) for score, i in others[:n]]
    return found


def test_neighbours_come_back(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 16)).astype("f4")
    vectors[100:180] = vectors[5]  # more copies than a result has places
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [r for r in odd_vectors(16) if r[0] != 903] + [(907, [0.0] * 16), (None, [1.0] * 16)]
    got = find_neighbours(vectors_df(spark, rows + rows[:50] + odd), F.col("vec_id") % 5 == 0, n=10).collect()
    want = neighbours_one_by_one(rows, lambda i: i % 5 == 0, 10)
    lists = {}
    for query, rank, other, score in sorted(map(tuple, got)):
        lists.setdefault(query, []).append((other, score))
        assert rank == len(lists[query]) and other != query
        assert score == pytest.approx(float(np.dot(vectors[query].astype(float), vectors[other].astype(float))), rel=1e-12)
    assert lists.keys() == want.keys() and {len(found) for found in lists.values()} == {10}
    hits = sum(len({i for i, _ in lists[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    # Ties go to the smaller id.
    assert [i for i, _ in lists[105]] == [5, *range(100, 105), *range(106, 110)]


def test_few_vectors_give_all_others(spark):
    rows = [(i, [float(i), 1.0, -2.0]) for i in range(1, 6)] + [(6, [3.0])]
    got = find_neighbours(vectors_df(spark, rows), F.col("vec_id") > 3).collect()
    want = neighbours_one_by_one([(i, v + [0.0] * (3 - len(v))) for i, v in rows], lambda i: i > 3, 20)
    assert sorted((q, r, i, s) for q, r, i, s in got) == [(q, r, i, s) for q in sorted(want) for r, (i, s) in enumerate(want[q], 1)]
    assert find_neighbours(vectors_df(spark, []), F.col("vec_id") > 3).count() == 0
    assert find_neighbours(vectors_df(spark, rows), F.col("vec_id") > 30).count() == 0
