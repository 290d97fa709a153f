"""Remove long byte strings that occur more than once in a corpus.

Every byte goes that is covered by a string of ``LENGTH`` bytes which also starts at any other
place, in the same text or another one. Strings are judged on the input, not on what is left.

1. Each string of that length has an anchor: the smallest hash of a few bytes in it. Equal
   strings have equal anchors, so texts are cut into stretches whose strings share one, and only
   hashes of anchors and stretches are shuffled.
2. A stretch that occurs again as a whole is repeated throughout; copies end here.
3. Where an anchor has several different stretches, at the rims of repeated passages, one of each
   goes into an index: a Burrows-Wheeler transform compressed to its runs, with text
   positions and common prefix lengths kept at run ends only. From these the matching statistics
   (the longest match of every position elsewhere) are streamed along the text.
4. An anchor with more stretches than one task should index has its strings counted by hash.

Null texts count as empty. Texts shorter than ``LENGTH`` keep all bytes. Rows that repeat an id and text
are copies of each other and both lose what they share. Other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.llm.word_hashes import BASE, powers, scrambled, text_chunks
from taxilens.session import run_folder

#: Bytes of a repeated string, and of the pieces whose smallest hash is its anchor.
LENGTH, PIECE = 400, 100
#: Stretches of one anchor that an index may hold, and bytes of text under one index.
MOST, INDEXED = 3000, 1 << 20


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums that give the hash of any byte range in constant time."""
    values = scrambled(np.arange(1, 257, dtype=np.uint64))
    size = 1 << max(20, (len(data) + 1).bit_length())
    return np.concatenate([[np.uint64(0)], np.cumsum(values[data] * powers(BASE, size)[: len(data)], dtype=np.uint64)])


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = 1 << max(20, len(sums).bit_length())
    return scrambled((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts])


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    from_left = np.minimum.accumulate(padded, axis=1).ravel()
    from_right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first and last string start, anchor hash and hash of each stretch of strings with one anchor."""
    empty = np.array([], np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    sums = byte_sums(data)
    at = np.arange(len(data) - PIECE + 1)
    pieces = range_hashes(sums, at, at + PIECE)
    # The position in the low bits settles ties by order, alike in every copy.
    bits = np.uint64(len(data).bit_length())
    anchor = (sliding_minima((pieces >> bits << bits) | at.astype(np.uint64), LENGTH - PIECE + 1) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
    valid = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
    start = np.flatnonzero(valid)
    if not len(start):
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    new = np.concatenate([[True], (anchor[start[1:]] != anchor[start[:-1]]) | (text[start[1:]] != text[start[:-1]])])
    first, last = start[new], start[np.append(np.flatnonzero(new)[1:], len(start)) - 1]
    where = scrambled(((anchor[first] - first) * 1000 + last - first).astype(np.uint64))
    return text[first], first, last, pieces[anchor[first]], scrambled(range_hashes(sums, first, last + LENGTH) + where)


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of several texts, sampled at the ends of its runs."""

    SYMBOLS, BITS = 7, 9

    def __init__(self, texts: list[bytes]):
        self.starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        symbols = np.zeros(self.starts[-1] + self.SYMBOLS, np.int64)
        for start, text in zip(self.starts, texts):
            symbols[start : start + len(text)] = np.frombuffer(text, "u1").astype(np.int64) + 1
        n = self.n = int(self.starts[-1])
        #: Seven symbols from every position on, in one number.
        self.packed = np.zeros(n + 1, np.int64)
        for k in range(self.SYMBOLS):
            self.packed[:n] = (self.packed[:n] << self.BITS) | symbols[k : n + k]
        order = self.suffix_order()
        before = symbols[order - 1]
        before[order == 0] = -1
        change = before[1:] != before[:-1]
        common = np.zeros(n, np.int64)  # with the suffix before, known where a run begins or ends
        at = np.flatnonzero(change) + 1
        common[at] = self.common_prefix(order[at - 1], order[at])
        heads, tails = np.concatenate([[True], change]), np.concatenate([change, [True]])
        self.heads = order[heads], common[heads]
        self.tails = order[tails], np.append(common[1:], 0)[tails]

    def suffix_order(self) -> np.ndarray:
        """Positions in the order of the texts that begin there: sorted by ever longer prefixes."""
        _, rank = np.unique(self.packed[: self.n], return_inverse=True)
        length = self.SYMBOLS
        while True:
            then = np.zeros(self.n, np.int64)
            then[: max(0, self.n - length)] = rank[length:] + 1
            key = rank * (self.n + 1) + then
            order = np.argsort(key)
            rank = np.empty(self.n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
            if rank[order[-1]] == self.n - 1:
                return order
            length *= 2

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes at ``a`` and ``b`` have in common."""
        length, going = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(going):
            left, right = np.minimum(a[going] + length[going], self.n), np.minimum(b[going] + length[going], self.n)
            differ = self.packed[left] ^ self.packed[right]
            equal = sum((differ >> (self.BITS * k) == 0).astype(np.int64) for k in range(self.SYMBOLS))
            length[going] += equal
            going = going[(equal == self.SYMBOLS) & (np.maximum(left, right) < self.n)]
        return length

    def matching_statistics(self) -> np.ndarray:
        """For every position, the longest match of what begins there with any other position.

        Within a run the neighbour in suffix order moves along with the text, so between two
        sampled positions the match gets one symbol shorter a step.
        """
        longest = np.zeros(self.n, np.int64)
        for places, common in (self.heads, self.tails):
            value, last = np.zeros(self.n, np.int64), np.zeros(self.n, np.int64)
            value[places], last[places] = common, places
            last = np.maximum.accumulate(last)
            longest = np.maximum(longest, value[last] - (np.arange(self.n) - last))
        return longest


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2] - 1


def repeated_starts(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of string starts in the stretches of one index whose strings occur elsewhere among them."""
    index = RunIndex(rows["bytes"].tolist())
    repeated = index.matching_statistics() >= LENGTH
    repeated &= np.repeat(index.starts[1:] - 1, np.diff(index.starts)) - np.arange(index.n) >= LENGTH
    first, last = true_runs(repeated)
    row = np.searchsorted(index.starts, first, "right") - 1
    found = rows[["id", "key", "first"]].iloc[row].reset_index(drop=True)
    return pd.DataFrame({"id": found["id"], "key": found["key"], "first": found["first"] + first - index.starts[row], "last": found["first"] + last - index.starts[row]})


def string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for every string of ``LENGTH`` bytes in stretches of very common anchors."""
    for batch in batches:
        for i in range(batch.num_rows):
            data = np.frombuffer(batch.column(3)[i].as_buffer(), "u1")
            at = np.arange(len(data) - LENGTH + 1)
            hashes = range_hashes(byte_sums(data), at, at + LENGTH).view(np.int64)
            same = [pa.array(np.full(len(at), batch.column(k)[i].as_py(), np.int64)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(at + batch.column(2)[i].as_py(), pa.int64()), pa.array(hashes)], ["id", "key", "first", "hash"])


def repeated_ranges(spark: SparkSession, texts: DataFrame, folder: str) -> DataFrame:
    """Ranges of string starts (id, key, first, last) whose strings occur more than once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch.column(2)):
                text, first, last, anchor, whole = stretches(data, offsets)
                numbers = [pa.array(first - offsets[text]), pa.array(last - offsets[text]), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))]
                of_text = pa.array(text + row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of_text), batch.column(1).take(of_text), *numbers], ["id", "key", "first", "last", "anchor", "whole"])

    texts.mapInArrow(cut, "id long, key long, first long, last long, anchor long, whole long").write.parquet(f"{folder}/stretches")
    found = spark.read.parquet(f"{folder}/stretches")
    kinds = found.groupBy("anchor", "whole").agg(F.min(F.struct("id", "key", "first", "last")).alias("one"), F.count("*").alias("n"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    copied = found.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("id", "key", "first", "last")

    kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").write.parquet(f"{folder}/rims")
    rims = kinds.join(spark.read.parquet(f"{folder}/rims"), "anchor").select("anchor", "kinds", "one.*")
    part = F.expr(f"substring(cast(text as binary), cast(first + 1 as int), cast(last - first + {LENGTH} as int))")
    texts.join(rims, ["id", "key"]).select("id", "key", "first", "anchor", "kinds", part.alias("bytes")).distinct().write.parquet(f"{folder}/rim_bytes")
    rims = spark.read.parquet(f"{folder}/rim_bytes")
    size = rims.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    indexes = F.pmod(F.xxhash64("anchor"), F.lit(size // INDEXED + 1))
    few = rims.where(F.col("kinds") <= MOST).groupBy(indexes).applyInPandas(repeated_starts, "id long, key long, first long, last long")

    many = rims.where(F.col("kinds") > MOST).select("id", "key", "first", "bytes").mapInArrow(string_hashes, "id long, key long, first long, hash long")
    many.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash").write.parquet(f"{folder}/common")
    common = many.join(spark.read.parquet(f"{folder}/common"), "hash").select("id", "key", "first", F.col("first").alias("last"))
    return copied.unionAll(few).unionAll(common)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the other bytes)."""
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated_bytes")
    # Id and content name a text: equal rows are copies that lose the same bytes.
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("doc_id", "text").alias("key"), "text"
    )
    ranges = repeated_ranges(spark, texts.select("id", "key", "text"), folder)
    ranges.groupBy("id", "key").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")).write.parquet(f"{folder}/ranges")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, first, last in zip(batch.column(1), batch.column(2), batch.column(3)):
                data = np.frombuffer(text.as_buffer() or b"", "u1")
                edges = np.zeros(len(data) + 1, np.int64)
                if first.is_valid:
                    np.add.at(edges, first.values.to_numpy(), 1)
                    np.add.at(edges, last.values.to_numpy() + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((len(data), int(gone.sum()), len(true_runs(gone)[0]), data[~gone].tobytes()))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    with_ranges = texts.join(spark.read.parquet(f"{folder}/ranges"), ["id", "key"], "left")
    schema = T.StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return with_ranges.select("doc_id", F.col("text").cast("binary").alias("text"), "first", "last").mapInArrow(cleaned, schema)


def run_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the long strings that occur more than once: its counts, and the digest and bytes of what is left."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept")
