"""Find benchmark passages in training documents, tolerating replaced words.

Spaced seeds are fixed masks over word positions. A hash of the words under a mask ignores
those between them, so a passage with some words replaced still shares hashes with the
benchmark item. Together the masks meet every stretch of 13 words or more where at least four
of five agree. Every hit gives an alignment of item and document, and its longest such
stretch is the overlap.

Words are runs of letters and digits, without regard to the case of A-Z. A document is
contaminated by an item when the overlap has 13 words, or the whole item if it is shorter.
Items of under 13 words can be missed when words are replaced, and those with fewer words than
any mask spans are not looked for. Null or empty texts match
nothing; repeated rows each get their own result; items with equal text are all reported.

1. A mask's hashes are taken of every benchmark text and every document, and joined. A bit map of the benchmark's
   hashes, of fixed size, first holds back the documents' hashes that can't match. The larger the benchmark, the more
   it lets through; the join settles those.
2. Each pair of equal hashes lays an item over a document. Only the words of that alignment, never a whole document,
   go to the task that verifies it.

Equal texts are settled once, however many copies there are. No step gathers the hits of a document in one task. A hash that
very many documents share is joined where they lie while the benchmark's hashes fit a broadcast; beyond that, Spark's
adaptive execution splits it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.word_hashes import Words, hash_words, text_chunks, window_hashes
from taxilens.session import run_folder

#: Word places that each seed looks at; the others may differ.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 6, 8, 9), (0, 1, 4, 6, 7, 10), (0, 1, 3, 6, 10, 11))
#: Words of an overlap, and what a differing word costs against 1 for an equal one: four of five equal make 0.
LEAST, PENALTY = 13, 4
#: The bit map has two to this power bits (8 MB), in pieces of two to the second power, as Spark's bitmap functions make them.
MAP_BITS, PIECE_BITS = 26, 15

#: Words that any seed spans. The same hash again within as many words means that the text repeats itself there.
SPAN = max(seed[-1] for seed in SEEDS) + 1

IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes of which ``bits`` marks both the first bits and those that follow."""
    places = np.arange(len(hashes))
    for left in (0, MAP_BITS):
        at = (hashes[places] << np.uint64(left)) >> np.uint64(64 - MAP_BITS)
        places = places[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return places


def seeds_of(words: Words, bits: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of the seeds of some texts, by text; with ``bits``, of those that it marks.

    A stretch that says one thing over and over would match itself at every shift, so of a hash that repeats at short
    distances in a text only the first and last place are taken.
    """
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    places, hashes = [], []
    for k, seed in enumerate(SEEDS):
        found = window_hashes(words.hashes, seed) + np.uint64(k)
        at = np.arange(len(found)) if bits is None else in_map(bits, found)
        at = at[text[at] == text[at + seed[-1]]]
        places.append(at)
        hashes.append(found[at])
    at, found = np.concatenate(places), np.concatenate(hashes)
    order = np.lexsort((at, found))
    at, found = at[order], found[order]
    near = (found[1:] == found[:-1]) & (at[1:] - at[:-1] <= SPAN) & (text[at[1:]] == text[at[:-1]])
    ends = np.flatnonzero(~(np.append(False, near) & np.append(near, False))[: len(at)])
    ends = ends[np.argsort(at[ends], kind="stable")]
    return text[at[ends]], at[ends] - words.bounds[text[at[ends]]], found[ends]


def seeded_texts(texts: DataFrame, bits: np.ndarray | None = None) -> DataFrame:
    """key, words (their hashes, eight bytes each) and seeds (hash, place) of the texts (key, text) that have seeds."""

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                words = hash_words(data, offsets, IN_WORD)
                text, place, found = seeds_of(words, bits)
                used, starts = np.unique(text, return_index=True)
                seeds = pa.StructArray.from_arrays([pa.array(found.view(np.int64)), pa.array(place, pa.int64())], ["hash", "place"])
                hashes = [words.hashes[words.bounds[i] : words.bounds[i + 1]].tobytes() for i in used]
                lists = pa.ListArray.from_arrays(pa.array([*starts, len(text)], pa.int32()), seeds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first).take(pa.array(used)), pa.array(hashes, pa.binary()), lists], ["key", "words", "seeds"])

    return texts.mapInArrow(seeded, "key binary, words binary, seeds array<struct<hash: long, place: long>>")


def map_of_seeds(seeds: DataFrame) -> np.ndarray:
    """The bit map of all hashes of ``seeds``: 8 MB at any size."""
    number = lambda left: F.shiftrightunsigned(F.shiftleft("hash", left), 64 - MAP_BITS)
    marks = seeds.select(F.explode(F.array(number(0), number(MAP_BITS))).alias("bit"))
    pieces = marks.groupBy(F.shiftright("bit", PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(F.col("bit") % (1 << PIECE_BITS)).alias("bits"))
    bits = np.zeros((1 << (MAP_BITS - PIECE_BITS), 1 << (PIECE_BITS - 3)), np.uint8)
    for row in pieces.collect():
        bits[row.piece] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def longest_overlap(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch in which four of five words are equal."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -PENALTY))])
    # For each start, the last place with no lower score.
    best_after = np.maximum.accumulate(score[::-1])[::-1]
    stops = np.searchsorted(-best_after, -score, "right") - 1
    start = int(np.argmax(stops - np.arange(len(score))))
    return start, int(stops[start])


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The overlaps among alignments (key, item, first, item_words, here, there)."""
    for batch in batches:
        found = []
        for row, (first, size, here, there) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(2, 6)))):
            equal = np.frombuffer(here, np.uint64) == np.frombuffer(there, np.uint64)
            start, stop = longest_overlap(equal)
            if stop - start >= min(LEAST, size):
                found.append((row, first + start, stop - start, int(equal[start:stop].sum())))
        row, *numbers = zip(*found) if found else [()] * 4
        at = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *(pa.array(n, pa.int64()) for n in numbers)], ["key", "item", "first_word", "n_words", "n_equal"])


def text_key(text_col: str | Column) -> Column:
    """Sixteen bytes that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text_col, F.lit(""))))


def text_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str) -> DataFrame:
    """key (of a document's text), item (key of a benchmark text), first_word, n_words and n_equal of every overlap."""
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    keyed = lambda table, text: table.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    seeded_texts(keyed(benchmark, "text").dropDuplicates(["key"])).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    item_seeds = items.select(F.col("key").alias("item"), F.inline("seeds")).withColumnRenamed("place", "item_place")
    # Copies are dropped after the map, so that only texts with a hit are shuffled.
    seeded_texts(keyed(docs, text_col), map_of_seeds(item_seeds)).dropDuplicates(["key"]).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    hits = candidates.select("key", F.inline("seeds")).join(item_seeds, "hash")
    hits.select("key", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct().write.parquet(f"{folder}/alignments")
    laid = spark.read.parquet(f"{folder}/alignments").join(items.select(F.col("key").alias("item"), F.col("words").alias("item_words")), "item")
    n_item, n_doc = F.length("item_words") / 8, F.length("words") / 8
    begin, end = F.greatest(F.lit(0), -F.col("shift")), F.least(n_item, n_doc - F.col("shift"))
    part = lambda words, start: F.substr(F.col(words), (8 * start + 1).cast("int"), (8 * (end - begin)).cast("int"))
    pairs = laid.join(candidates.select("key", "words"), "key").select(
        "key", "item", (begin + F.col("shift")).cast("long").alias("first"), n_item.cast("long").alias("size"),
        part("words", begin + F.col("shift")).alias("here"), part("item_words", begin).alias("there"),
    )
    pairs.mapInArrow(verified, "key binary, item binary, first_word long, n_words long, n_equal long").write.parquet(f"{folder}/overlaps")
    return spark.read.parquet(f"{folder}/overlaps")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per overlap of a document with a benchmark item (item_id, text).

    Returns doc_id, item_id, first_word (from 0, in the document), n_words and n_equal.
    """
    found = text_overlaps(docs, benchmark, text_col)
    named = found.join(benchmark.select("item_id", text_key(F.col("text")).alias("item")), "item")
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("key"))
    return rows.join(named, "key").select("doc_id", "item_id", "first_word", "n_words", "n_equal")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item, columns unchanged."""
    leaking = text_overlaps(docs, benchmark, text_col).select("key").distinct()
    return docs.select(text_key(F.col(text_col)).alias("key"), F.struct("*").alias("doc")).join(leaking, "key", "left_anti").select("doc.*")


def run_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Overlaps of every document with every benchmark item."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
