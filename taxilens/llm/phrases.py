"""Mine phrases whose words stand together far more often than apart.

Phrases grow word by word. A phrase of m words is two neighbouring phrases of m - 1 words that overlap, so
each round counts pairs of units of the round before: words first, then frequent pairs of words. Units are ranked by
frequency. The ranks of the most frequent ones address a table directly: it is cut into tiles, and a tile
that many pairs of a batch fall into is counted with one dense ``bincount``. All other pairs are sorted and
counted as coordinates. Spark adds up the counts of all batches.

A phrase can't be more frequent than its parts, so only pairs of frequent units are counted. A bit table of fixed size tells
most rare ones apart; those that slip through are dropped by their count.

All counts are per language; a null language is ``und``. A-Z count as a-z. Null texts have no words, repeated rows count
every time, and an empty table gives an empty result. Other input columns are ignored. Units are told apart by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.word_hashes import Words, hash_words, scrambled, text_chunks
from taxilens.session import run_folder

#: Units with a rank, and ranks along the side of a tile.
RANKED, TILE = 16_384, 1_024
#: Pairs that a task counts at once; a tile with at least a sixteenth as many of them as it has cells is counted densely.
PAIRS, DENSE = 3_000_000, TILE * TILE // 16
#: Bits of the table that tells rare units apart; a multiple of 32,768.
BITS = 1 << 26
#: Parts of a language that are ranked one by one before they are ranked together.
PARTS = 64

ENDS_PIECE = np.array([b in b".,;:!?\n\v\f\r" for b in range(256)])
IN_WORD = np.array([b not in b" \t" for b in range(256)]) & ~ENDS_PIECE


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of a batch (language number, text): bytes, words, and the row, unit id and piece of each word."""
    languages = batch.column(0).to_numpy().view(np.uint64)
    for first, last, data, offsets in text_chunks(batch.column(1)):
        words = hash_words(data, offsets, IN_WORD)
        row = np.repeat(np.arange(first, last), np.diff(words.bounds))
        piece = np.concatenate([[0], np.cumsum(ENDS_PIECE[data])])[words.starts] + row
        yield data, words, row, scrambled(words.hashes ^ languages[row]), piece


def joined(ids: np.ndarray) -> np.ndarray:
    """Ids of the phrases that each unit makes with the next."""
    return scrambled(scrambled(ids[:-1]) + ids[1:])


def count_words(texts: DataFrame) -> DataFrame:
    """id, lang, word and n of every word in ``texts`` (code, text, lang)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, words, row, ids, _ in words_of(batch):
                ids, at, n = np.unique(ids, return_index=True, return_counts=True)
                content = data.tobytes()
                spelled = [content[a:b].lower() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                columns = [pa.array(ids.view(np.int64)), batch.column(2).take(pa.array(row[at])), pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "n"])

    return texts.mapInArrow(counted, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


class UnitRanks:
    """The most frequent units by rank, and a bit for every unit that may be frequent."""

    def __init__(self, units: DataFrame):
        top = np.array([row.id for row in units.orderBy(F.desc("n"), "id").limit(RANKED).select("id").collect()], np.int64).view(np.uint64)
        self.rank = np.argsort(top)
        self.ids = top[self.rank]
        self.bits = np.zeros(BITS // 8, np.uint8)
        bit = F.pmod("id", F.lit(BITS)) + 1  # Spark's bitmaps count from 1
        tables = units.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        for row in tables.collect():  # of which there are a fixed number
            part = np.frombuffer(row.bits, np.uint8)
            self.bits[(row.part - 1) * len(part) :][: len(part)] = part

    def maybe_frequent(self, ids: np.ndarray) -> np.ndarray:
        bit = ids & np.uint64(BITS - 1)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each unit, -1 for those without."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, self.rank[at], -1)

    def count(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of one pair of each kind, and how many pairs are of that kind."""
        a, b = self.ranks(one), self.ranks(two)
        ranked = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[ranked], b[ranked]
        tile, cell = (a // TILE * (RANKED // TILE) + b // TILE).astype(np.uint16), a % TILE * TILE + b % TILE
        order = np.argsort(tile, kind="stable")
        bounds = np.flatnonzero(np.diff(tile[order], prepend=-1, append=-1))
        rest = np.setdiff1d(np.arange(len(one)), ranked, assume_unique=True)
        _, first, n = np.unique(scrambled(scrambled(one[rest]) + two[rest]), return_index=True, return_counts=True)
        found, counts = [rest[first]], [n]
        for begin, end in zip(bounds, bounds[1:]):
            here = order[begin:end]
            if end - begin >= DENSE:
                n, one_of = np.bincount(cell[here], minlength=TILE * TILE), np.empty(TILE * TILE, int)
                one_of[cell[here]] = here
                first, n = one_of[n > 0], n[n > 0]
            else:
                _, first, n = np.unique(cell[here], return_index=True, return_counts=True)
                first = here[first]
            found.append(ranked[first])
            counts.append(n)
        return np.concatenate(found), np.concatenate(counts)


def count_neighbours(texts: DataFrame, ranks: UnitRanks, size: int) -> DataFrame:
    """Neighbouring units of ``size`` words that may be frequent: id (of both together), one, two and n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, twos, held = [], [], 0

        def totals() -> pa.RecordBatch:
            one, two = np.concatenate(ones), np.concatenate(twos)
            at, n = ranks.count(one, two)
            one, two = one[at], two[at]
            columns = [scrambled(scrambled(one) + two), one, two]
            return pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n)], ["id", "one", "two", "n"])

        for batch in batches:
            for *_, ids, piece in words_of(batch):
                for _ in range(size - 1):
                    ids = joined(ids)
                frequent = ranks.maybe_frequent(ids)
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[: len(ids) - 1] == piece[size:])) if len(piece) > size else np.array([], int)
                ones.append(ids[at])
                twos.append(ids[at + 1])
                held += len(at)
                if held >= PAIRS:
                    yield totals()
                    ones, twos, held = [], [], 0
        if held:
            yield totals()

    return texts.mapInArrow(counted, "id long, one long, two long, n long").groupBy("id", "one", "two").agg(F.sum("n").alias("n"))


def lowest_cut() -> Column:
    """The cut of a phrase with the lowest score: score, k, l and r."""
    exact = lambda c: c.cast("decimal(38,0)")

    def cut(l: Column, k: Column) -> Column:
        r = F.get("rights", k)
        score = F.call_function("div", 1_000_000 * exact(F.col("n")) * exact(F.col("n")), exact(l) * exact(r))
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform("lefts", cut))


def mine_phrases(
    docs: DataFrame, least: int = 10, longest: int = 3, per_language: int = 2000, covered: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Each language's ``per_language`` best phrases of two to ``longest`` words that occur ``least`` times or more.

    A phrase is scored by 1,000,000 * a * a / (l * r), where a counts the phrase and l and r the two parts of
    its worst cut. Phrases that occur to ``covered`` percent or more inside one longer phrase are
    left out. Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("code"), F.col(text_col).alias("text"), lang.alias("lang")).where("text is not null")
    words = written(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    # lefts and rights: how often the first 1, 2, ... words occur, and the rest after them.
    none = F.array().cast("array<long>")
    units = words.where(F.col("n") >= least).select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", none.alias("lefts"), none.alias("rights"))
    phrases = []
    for size in range(1, longest):
        found = written(count_neighbours(texts, UnitRanks(units), size).where(F.col("n") >= least), f"counts{size + 1}")
        one = units.select(F.col("id").alias("one"), "lang", "phrase", F.concat("lefts", F.array("n")).alias("lefts"))
        two = units.select(F.col("id").alias("two"), "last", F.concat(F.array("n"), "rights").alias("rights"))
        longer = found.join(one, "one").join(two, "two").withColumn("phrase", F.concat_ws(" ", "phrase", "last"))
        longer = written(longer, f"phrases{size + 1}")
        if phrases:
            inside = longer.select(F.explode(F.array("one", "two")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("inside"))
            phrases[-1] = phrases[-1].join(inside, "id", "left").where(F.col("inside").isNull() | (100 * F.col("inside") < covered * F.col("n"))).drop("inside")
        phrases.append(longer.select("id", "lang", "phrase", "n", "lefts", "rights"))
        units = longer

    scored = None
    for some in phrases:
        some = some.select("lang", "phrase", F.col("n").alias("a"), lowest_cut().alias("cut"))
        scored = some if scored is None else scored.unionAll(some)
    # First the best of each of some parts, so that few rows of a language meet in one task.
    ranked = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= per_language)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def run_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return mine_phrases(spark.read.parquet(f"{tables}/documents.parquet"))
