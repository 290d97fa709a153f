"""Jaccard groups, repeated bytes and decontamination against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from taxilens.llm import components, decontamination, jaccard, repeated_bytes


def prose(seed, n):
    say = random.Random(seed)
    return [f"{say.choice('bdfgklmnprst')}{say.choice('aeiou')}{say.randrange(200)}" for _ in range(n)]


def edited(words, seed, share):
    say = random.Random(seed)
    return [f"new{say.random()}" if say.random() < share else w for w in words]


@pytest.fixture(scope="module")
def copies(odd_rows):
    """Texts at many distances from a few originals, beside the odd ones."""
    rows = list(odd_rows)
    for k in range(6):
        base = prose(k, 60 + 40 * k)
        rows += [(100 * k + 50 + i, " ".join(edited(base, (k, i).__hash__(), 0.02 * (i % 4)))) for i in range(14)]
    return rows + [(900, " ".join(prose(1, 100)).upper())]


def groups_by_force(rows):
    sets = []
    for _, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall("[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for g, (i, _) in zip(group, rows):
        ids.setdefault(g, []).append(i)
    lowest = {g: min((i for i in members if i is not None), default=None) for g, members in ids.items()}
    return sorted(((i, len(s), lowest[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("block", [2000, 3])
def test_groups_equal_brute_force(corpus, copies, block, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    assert sorted(map(tuple, jaccard.similar_groups(corpus(copies)).collect()), key=str) == groups_by_force(copies)


def test_shared_shingles_of_a_very_long_text_are_all_counted(spark):
    text = " ".join(map(str, range(70_000)))
    docs = spark.createDataFrame([(1, text)], "id long, text string").unionAll(spark.createDataFrame([(2, text)], "id long, text string"))
    assert [(r.n, r.shared) for r in jaccard.measure_sets(docs, 1).collect()] == [(69_996, 69_996)] * 2


def test_one_document_of_each_group_stays(corpus):
    text = " ".join(prose(1, 50))
    docs = corpus([(3, text), (1, text), (2, "other words that are here alone"), (4, None), (None, "no id but some words of its own")])
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 4, None]


def test_exactly_one_row_of_each_group_stays_whatever_the_ids(corpus):
    one, two = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    docs = corpus([(1, one), (1, one), (None, one), (1, two), (None, two), (None, "rows without"), (None, None), (None, None)])
    kept = sorted(((r.doc_id, r.text) for r in jaccard.keep_one_of_each(docs).collect()), key=str)
    assert kept == sorted([(1, one), (1, two), (None, "rows without"), (None, None), (None, None)], key=str)


def test_divide_skip_counts():
    say = random.Random(0)
    for _ in range(200):
        lists = [sorted(say.sample(range(40), say.randrange(1, 30))) for _ in range(12)]
        least = say.randrange(1, 13)
        assert jaccard.divide_skip(lists, least) == {v: n for v, n in Counter(v for x in lists for v in x).items() if n >= least}


def test_distant_variants_of_one_text_are_not_searched_for(monkeypatch):
    """Each variant shares 85 of 100 shingles with the text: enough for a much smaller partner, too little for one of its size."""
    say = random.Random(0)
    sets = [np.array(sorted(say.sample(range(100), 85)) + list(range(1000 * i, 1000 * i + 15))) for i in range(1, 41)]
    nodes = pd.DataFrame({"node": range(40), "n": 100, "tokens": sets})
    searched = []
    monkeypatch.setattr(jaccard, "divide_skip", lambda lists, least: searched.append(least) or {})
    jaccard.search_block(pd.concat([nodes.assign(indexed=True), nodes.assign(node=nodes["node"] + 40, tokens=nodes["tokens"].map(lambda t: np.where(t < 100, t, -t)), indexed=False)]))
    assert not searched


def test_search_finds_partners_of_all_sizes():
    say = random.Random(1)
    sets = [np.array(say.sample(range(120), say.randrange(70, 121))) for _ in range(60)]
    nodes = pd.DataFrame({"node": range(60), "n": [len(s) for s in sets], "tokens": sets})
    for i in range(60):
        found = jaccard.search_block(pd.concat([nodes.drop(i).assign(indexed=True), nodes[i : i + 1].assign(indexed=False)]))
        both = [(len(set(sets[i]) & set(s)), len(set(sets[i]) | set(s))) for s in sets]
        assert sorted(found["b"]) == [j for j, (shared, every) in enumerate(both) if j != i and 100 * shared >= 80 * every]


def test_components_of_a_chain(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100)], "a long, b long")
    labels = {r.node: r.label for r in components.connected_components(spark, edges, scratch + "/graph").collect()}
    assert labels == {**{i: 0 for i in range(41)}, 100: 100}


def removed_by_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    often = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if often[t[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = np.frombuffer(t, "u1")[~gone].tobytes() if t else b""
        out.append((i, len(t), int(gone.sum()), int((np.diff(np.concatenate([[0], gone])) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [3000, 1])
def test_removed_bytes_equal_brute_force(corpus, copies, most, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "MOST", most)
    rows = [r for r in copies if r[0] != 12] + [(800, "ab" * 600), (801, "x" * 399), (802, "é" * 200), (803, "é" * 201)]
    got = repeated_bytes.remove_repeated_bytes(corpus(rows)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got), key=str) == removed_by_force(rows, 400)


def test_what_is_left_of_each_document_is_returned(spark, corpus, scratch):
    # A made-up passage of 80 words that two of three documents share.
    shared, before, after, other = (" ".join(prose(k, n)) for k, n in ((90, 80), (91, 20), (92, 20), (93, 100)))
    corpus([(1, f"{before}<{shared}>{after}"), (2, f"{after}[{shared}]{before}"), (3, other)]).write.parquet(f"{scratch}/documents.parquet")
    left = {r.doc_id: (bytes(r.kept).decode(), r.kept_sha256) for r in repeated_bytes.run_repeated_bytes(spark, scratch).collect()}
    expected = {1: f"{before}<>{after}", 2: f"{after}[]{before}", 3: other}
    assert left == {i: (text, hashlib.sha256(text.encode()).hexdigest()) for i, text in expected.items()}


def test_matching_statistics():
    texts = [b"abracadabra", b"cadabrac", b"zz", b"", b"abr"]
    index = repeated_bytes.RunIndex(texts)
    got, where = index.matching_statistics(), [(t, i) for t in texts for i in range(len(t) + 1)]
    for n, (text, i) in enumerate(where):
        if i < len(text):
            others = [o[j:] for m, (o, j) in enumerate(where) if m != n]
            longest = max(k for k in range(len(text) - i + 1) if any(o[:k] == text[i : i + k] for o in others))
            assert min(got[n], len(text) - i) == longest


def test_leaks_with_replaced_words(spark, corpus, odd_rows):
    items = [" ".join(prose(50 + k, 30)) for k in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (5, None), (6, ""), (7, items[0]), (8, "too short")], "item_id long, text string")
    replaced = items[1].split()
    replaced[7] = replaced[14] = replaced[22] = "other"
    docs = corpus([
        (50, "before " * 20 + items[0].upper() + " after"), (51, " ".join(replaced)), (52, " ".join(items[2].split()[:13])),
        (53, " ".join(items[2].split()[:12])), (54, " ".join(items[3].split()[::2])), *odd_rows,
    ])
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(50, 0): (20, 30, 30), (50, 7): (20, 30, 30), (51, 1): (0, 30, 27), (52, 2): (0, 13, 13)}
    clean = decontamination.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3


def test_no_stretch_with_four_of_five_equal_words_is_lost(spark, corpus):
    # Made-up patterns of replaced words (x): near an end, side by side, and spread so that few masks fit between.
    patterns = ["11x" + "1" * 12, "x" + "1" * 12, "1" * 12 + "xxx" + "1" * 12, "111x1x1111x1111", "1111x1111x1x1111x1111"]
    say = random.Random(5)
    patterns += ["".join(say.choice("11111x") for _ in range(say.randrange(13, 40))) for _ in range(300)]
    items = [prose(1000 + k, len(pattern)) for k, pattern in enumerate(patterns)]
    texts = [" ".join(w if p == "1" else "other" for w, p in zip(*pair)) for pair in zip(items, patterns)]
    expected = {}
    for k, pattern in enumerate(patterns):
        longest = max(b - a for a in range(len(pattern)) for b in range(a, len(pattern) + 1) if 5 * pattern[a:b].count("1") >= 4 * (b - a))
        if longest >= 13:
            expected[k, k] = longest
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(corpus(enumerate(texts)), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.n_words for r in found} == expected and len(found) == len(expected)


def test_texts_that_say_one_thing_over_and_over(spark, corpus):
    # Made-up texts: one word, and a line of three words, repeated many times.
    benchmark = spark.createDataFrame([(1, "so " * 200 + "it ends here"), (2, "row your boat " * 30)], "item_id long, text string")
    docs = corpus([(1, "so " * 100_000 + "it ends here"), (2, "row your boat " * 20_000), (3, "so " * 12), (4, "other words")])
    longest = {}
    for r in decontamination.find_leaks(docs, benchmark).collect():
        longest[r.doc_id, r.item_id] = max(longest.get((r.doc_id, r.item_id), 0), r.n_equal)
    assert longest == {(1, 1): 203, (2, 2): 90}


def test_short_equal_texts_beside_each_other(spark, corpus):
    # Texts of twelve words or fewer must not count as one text that repeats itself.
    item = " ".join(prose(70, 8))
    others = [" ".join(prose(71 + k, 20)) for k in range(4)]
    benchmark = spark.createDataFrame([(0, item), (1, item + "!"), (2, item + "?"), *((3 + k, t) for k, t in enumerate(others))], "item_id long, text string").coalesce(1)
    docs = corpus([(i, item + "." * i) for i in range(5)] + [(9, "clean"), (None, "so " + others[2])]).coalesce(1)
    expected = {(i, k) for i in range(5) for k in range(3)} | {(None, 5)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == expected
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()] == [9]


def test_empty_benchmark_or_documents(spark, corpus):
    benchmark = spark.createDataFrame([(1, " ".join(prose(70, 20)))], "item_id long, text string")
    docs = corpus([(1, " ".join(prose(70, 20)))])
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == 1


def test_empty_tables(corpus):
    assert jaccard.similar_groups(corpus([])).count() == 0
    assert repeated_bytes.remove_repeated_bytes(corpus([])).count() == 0
