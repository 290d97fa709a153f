"""Token ids of a corpus in binary shards, with constant-time access by document key.

A shard file holds the raw ids of its documents one after the other, then an index: a
minimal perfect hash over the document keys (levels of bits; a key's slot is the rank of
the first set bit it hits), and for each slot the key's fingerprint and the place of its
ids. The fingerprint is an invertible mix of the whole 64-bit key, so a lookup of an
absent key never gives a false answer, and keys can be listed from the index.

Documents lie in ascending order of key over the whole set of shards. Files are written and
read by Spark, so any storage that Spark reaches will do, and lost tasks are repeated.

Null texts are empty documents that hold the end id alone. Rows that share a key keep an
entry each, one after the other. Rows with a null key come first and can be scanned, not
looked up. An empty table gives no shards. Other input columns are ignored.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.encoding import crc32_of_ids, packed_encoder
from taxilens.session import run_folder

#: Magic, bytes of an id, documents, keys, levels, task that wrote the shard, its shards before this one.
HEADER = struct.Struct("<8s6Q")
MAGIC = b"IDSHARD1"
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
#: Hash slots per key and level: more makes fewer levels and more bits.
SPREAD = 2


def mixed(keys: np.ndarray) -> np.ndarray:
    """Fingerprints of 64-bit keys: an invertible mix of all their bits."""
    x = keys.astype(np.uint64)
    for factor in MIX:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def unmixed(prints: np.ndarray) -> np.ndarray:
    """The keys of fingerprints."""
    x = prints ^ (prints >> np.uint64(32))
    for factor in reversed(MIX):
        x = x * np.uint64(pow(factor, -1, 1 << 64))
        x = x ^ (x >> np.uint64(32))
    return x.astype(np.int64)


def slot_at(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each fingerprint hits on a level of ``size`` bits."""
    return (mixed(prints + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def build_levels(prints: np.ndarray) -> list[np.ndarray]:
    """Bits of each level; keys that share a bit on one level go on to the next."""
    levels = []
    while len(prints):
        at = slot_at(prints, len(levels), SPREAD * len(prints))
        hits = np.bincount(at, minlength=SPREAD * len(prints))
        levels.append(hits == 1)
        prints = prints[hits[at] > 1]
    return levels


class IdShard:
    """A shard file's content, opened for lookups."""

    def __init__(self, content: bytes):
        magic, width, n_docs, n_keys, n_levels, self.task, self.part = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        at = HEADER.size

        def take(dtype: str, n: int) -> np.ndarray:
            nonlocal at
            at += np.dtype(dtype).itemsize * n
            return np.frombuffer(content, dtype, n, at - np.dtype(dtype).itemsize * n)

        self.ends = np.cumsum(take("<u4", n_docs), dtype=np.int64)
        self.prints, self.first, self.rows = take("<u8", n_keys), take("<u4", n_keys), take("<u4", n_keys)
        sizes = take("<u8", n_levels)
        self.levels = [np.unpackbits(take("u1", -(-int(n) // 8)), count=int(n)).astype(bool) for n in sizes]
        self.ranks = [np.cumsum(bits) for bits in self.levels]
        self.before = np.cumsum([0, *(r[-1] for r in self.ranks)])
        self.ids = take(f"<u{width}", int(self.ends[-1]) if n_docs else 0)

    @staticmethod
    def packed(keys: list[int | None], ids: list[bytes], width: int, task: int, part: int) -> bytes:
        """A shard of documents given in ascending order of key, nulls first."""
        nulls = sum(k is None for k in keys)
        distinct, first, rows = np.unique(np.array(keys[nulls:], np.int64), return_index=True, return_counts=True)
        prints = mixed(distinct)
        levels = build_levels(prints)
        slots = np.full(len(prints), -1)
        found = 0
        for level, bits in enumerate(levels):
            at = slot_at(prints, level, len(bits))
            here = (slots < 0) & bits[at]
            slots[here] = found + np.cumsum(bits)[at[here]] - 1
            found += int(bits.sum())
        order = np.argsort(slots)
        return b"".join(
            [
                HEADER.pack(MAGIC, width, len(keys), len(prints), len(levels), task, part),
                np.array([len(i) // width for i in ids], "<u4").tobytes(),
                prints[order].astype("<u8").tobytes(), (first[order] + nulls).astype("<u4").tobytes(), rows[order].astype("<u4").tobytes(),
                np.array([len(b) for b in levels], "<u8").tobytes(), *(np.packbits(b).tobytes() for b in levels), *ids,
            ]
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index slot of each key, -1 for keys that the shard does not hold."""
        prints = mixed(keys)
        slots = np.full(len(prints), -1)
        for level, bits in enumerate(self.levels):
            at = slot_at(prints, level, len(bits))
            here = (slots < 0) & bits[at]
            slots[here] = self.before[level] + self.ranks[level][at[here]] - 1
        known = slots >= 0
        known[known] = self.prints[slots[known]] == prints[known]
        return np.where(known, slots, -1)

    def document(self, n: int) -> np.ndarray:
        """Ids of the shard's n-th document."""
        return self.ids[self.ends[n - 1] if n else 0 : self.ends[n]]

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of the documents with this key: one as a rule, none if it is absent."""
        slot = int(self.find(np.array([key], np.int64))[0])
        return [] if slot < 0 else [self.document(n) for n in range(self.first[slot], self.first[slot] + self.rows[slot])]


def write_id_shards(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, shard_bytes: int = 32 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, end each with ``end_id`` and write shards of about ``shard_bytes`` to folder ``path``."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = packed_encoder(tokenizer_json)
        end = np.array([end_id], encoder.dtype).tobytes()
        keys, ids, held, part = [], [], 0, 0
        pack = lambda: pa.RecordBatch.from_pydict({"shard": pa.array([IdShard.packed(keys, ids, len(end), TaskContext.get().partitionId(), part)], pa.binary())})
        for batch in batches:
            for key, packed in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                keys.append(key)
                ids.append(packed + end)
                held += len(ids[-1])
                if held >= shard_bytes:
                    yield pack()
                    keys, ids, held, part = [], [], 0, part + 1
        if keys:
            yield pack()

    # The row number only splits a key that very many rows share.
    by_key = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    in_order = by_key.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("key", "text")
    files = in_order.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_id_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, found through the index of its shard.

    Returns doc_id, task and part (which order the shards), shard_start (ids before it in its
    shard), n_tokens and ids_crc32 (of its ids as 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if not len(data := content.as_buffer()):
                    continue
                shard = IdShard(data)
                keys = unmixed(shard.prints)
                slots = shard.find(keys)
                doc = np.repeat(shard.first[slots], shard.rows[slots]) + np.concatenate([np.arange(n) for n in shard.rows[slots]] or [[]]).astype(int)
                rest = np.setdiff1d(np.arange(len(shard.ends)), doc)
                key = pa.array([*np.repeat(keys, shard.rows[slots]).tolist(), *[None] * len(rest)], pa.int64())
                doc = np.concatenate([doc, rest]).astype(int)
                starts = np.concatenate([[0], shard.ends])[doc]
                crc = [crc32_of_ids(shard.document(n)) for n in doc]
                same = lambda value: pa.array(np.full(len(doc), value, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [key, same(shard.task), same(shard.part), pa.array(starts, pa.int64()), pa.array(shard.ends[doc] - starts, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "task", "part", "shard_start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(documents, "doc_id long, task long, part long, shard_start long, n_tokens long, ids_crc32 long")


def corpus_positions(documents: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before this one, over all shards."""
    shards = documents.groupBy("task", "part").agg(F.sum("n_tokens").alias("ids"))
    # One row per shard file, so this window stays small whatever the corpus holds.
    before = F.sum("ids").over(Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("task", "part", F.coalesce(before, F.lit(0)).alias("base"))
    return documents.join(bases, ["task", "part"]).withColumn("start", F.col("base") + F.col("shard_start"))


def run_id_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of every document under the 50k byte-level vocabulary, then read the shards back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = run_folder(spark, "id_shards")
    write_id_shards(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/shards", tokenizer_json)
    # The small table of positions is read twice, the shards once.
    read_id_shards(spark, f"{folder}/shards").write.parquet(f"{folder}/positions")
    return corpus_positions(spark.read.parquet(f"{folder}/positions")).select("doc_id", "start", "n_tokens", "ids_crc32")
