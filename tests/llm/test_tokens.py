"""Token counts, id shards and packing against the tokenizers library."""

import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxilens.llm import encoding, id_shards, packing
from taxilens.llm.token_counts import MergeCounter, count_tokens


def library_ids(tokenizer_json, texts, end=None):
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array(e.ids + ([] if end is None else [end]), "<u4") for e in encoded]


def test_counts_equal_the_library(corpus, odd_rows, tokenizer_json):
    spec = tokenizer_json("byte_bpe_50k.json")
    got = count_tokens(corpus(odd_rows), spec).collect()
    want = [(i, len((t or "").encode()), len(ids), len(ids) > 512) for (i, t), ids in zip(odd_rows, library_ids(spec, [t for _, t in odd_rows]))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_merge_order_on_every_short_word(tokenizer_json):
    spec = tokenizer_json("byte_bpe_50k.json")
    texts = [a + b + c + " " + c + a for a in "aeÉ1'" for b in "thß.s" for c in "in\n 語"]
    counter = MergeCounter(spec)
    assert [counter.count(t) for t in texts] == [len(ids) for ids in library_ids(spec, texts)]


def test_other_vocabularies_are_refused(tokenizer_json):
    with pytest.raises(ValueError):
        MergeCounter(tokenizer_json("word_bpe_49k.json"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_ids_equal_the_library_when_the_cache_turns_over(odd_rows, tokenizer_json, name, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED", 5)
    monkeypatch.setattr(encoding, "AT_ONCE", 2)
    encoder = encoding.PackedEncoder(tokenizer_json(name))
    texts = [t for _, t in odd_rows] * 2
    assert [np.frombuffer(p, encoder.dtype).tolist() for p in encoder.encode(texts)] == [i.tolist() for i in library_ids(tokenizer_json(name), texts)]


def test_shards_read_back_in_order(spark, corpus, odd_rows, tokenizer_json):
    spec, path = tokenizer_json("byte_bpe_50k.json"), tempfile.mkdtemp(prefix="taxilens-test-") + "/shards"
    id_shards.write_id_shards(corpus(odd_rows), path, spec, shard_bytes=4000)
    got = id_shards.corpus_positions(id_shards.read_id_shards(spark, path)).orderBy("start").collect()
    want = [(i, len(ids), zlib.crc32(ids.tobytes())) for (i, _), ids in zip(odd_rows, library_ids(spec, [t for _, t in odd_rows], 0))]
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    keys = [r.doc_id for r in got]
    assert keys == [None] + sorted(k for k in keys if k is not None)


def test_shard_lookups():
    keys = [None, -5, -5, *range(0, 3000, 3)]
    ids = [np.arange(i % 7, dtype="<u2").tobytes() for i in range(len(keys))]
    shard = id_shards.IdShard(id_shards.IdShard.packed(keys, ids, 2, 0, 0) + b"\n")
    assert [d.tobytes() for d in shard.get(-5)] == ids[1:3]
    assert all(shard.get(k)[0].tobytes() == ids[i] for i, k in enumerate(keys) if i > 2)
    assert (shard.find(np.array([k for k in range(3000) if k % 3])) == -1).all()
    assert sorted(id_shards.unmixed(shard.prints).tolist()) == sorted({*keys[1:]})
    # The hash is minimal: slots are exactly 0 ... n - 1.
    assert sorted(shard.find(np.array(sorted({*keys[1:]})))) == list(range(len(keys) - 2))


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_loses_nothing_and_pads_once(corpus, odd_rows, tokenizer_json):
    spec = tokenizer_json("word_bpe_49k.json")
    pieces = packing.pack_documents(corpus(odd_rows), spec, length=100).collect()
    documents = {}
    for (i, _), ids in zip(odd_rows, library_ids(spec, [t for _, t in odd_rows], 1)):
        documents.setdefault(i, []).append(ids)
    assert all(any(zlib.crc32(d[p.start : p.start + p.length].tobytes()) == p.ids_crc32 and len(d) == p.doc_tokens for d in documents[p.doc_id]) for p in pieces)
    total = sum(len(d) for ds in documents.values() for d in ds)
    filled = sorted((p.sequence_id * 100 + p.offset, p.length) for p in pieces)
    assert [at for at, _ in filled] == np.cumsum([0] + [n for _, n in filled])[:-1].tolist() and sum(n for _, n in filled) == total
    assert all(p.offset + p.length <= 100 for p in pieces)


def test_empty_tables(spark, corpus, tokenizer_json):
    none = corpus([])
    assert count_tokens(none, tokenizer_json("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(none, tokenizer_json("word_bpe_49k.json")).count() == 0
    path = tempfile.mkdtemp(prefix="taxilens-test-") + "/shards"
    id_shards.write_id_shards(none, path, tokenizer_json("byte_bpe_50k.json"))
    assert id_shards.corpus_positions(id_shards.read_id_shards(spark, path)).count() == 0
