"""Token counts under a byte-level BPE vocabulary, without producing token ids.

A text is cut at added special tokens and then into pretokens. For each pretoken
the byte-pair merges run over a linked list of symbols: a heap gives the adjacent
pair of lowest rank, the pair is merged, and its new neighbours are pushed. The
count is the number of initial symbols minus the number of merges. Counts of short
pretokens are remembered in the worker, so running text costs one lookup a word.

Null texts count as empty (0 tokens). Rows are independent: repeated ids, ties and
repeated texts each keep their own row, and other input columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level BPE vocabularies of this family cut text into pretokens.
PRETOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pretokens of one generation of the cache (two are kept), and the longest one worth remembering.
CACHED, CACHED_CHARS = 600_000, 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take code points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeCounter(dict):
    """Token counts by pretoken; a missing pretoken is counted by merging and remembered."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.older: dict[str, int] = {}
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without normalizer or prefix space are supported")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.letters = byte_letters()
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.findall = regex.compile(PRETOKENS).findall

    def __missing__(self, pretoken: str) -> int:
        n = self.older.get(pretoken) or self.merged_count([self.letters[b] for b in pretoken.encode()])
        if len(pretoken) <= CACHED_CHARS:
            if len(self) >= CACHED:
                self.older = dict(self)
                self.clear()
            self[pretoken] = n
        return n

    def merged_count(self, symbols: list[str]) -> int:
        """Symbols left after all merges, lowest rank first and leftmost among equals."""
        ranks, n = self.ranks, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue  # one of the two symbols has been merged meanwhile
            merges += 1
            symbols[i], symbols[j] = symbols[i] + symbols[j], ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (p := (symbols[a], symbols[b])) in ranks:
                    heapq.heappush(heap, (ranks[p], a, p))
        return n - merges

    def count(self, text: str) -> int:
        """Tokens of a text; each added special token in it counts as one."""
        pieces = self.special.split(text) if self.special else [text]
        return len(pieces) - 1 + sum(sum(map(self.__getitem__, self.findall(piece))) for piece in pieces)


@lru_cache(1)
def merge_counter(tokenizer_json: str) -> MergeCounter:
    """The counter of this worker, kept from task to task."""
    return MergeCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file. Returns the id column,
    n_bytes, n_tokens and over_limit.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(tokenizer_json)
        for batch in batches:
            tokens = pa.array([counter.count(t) if t else 0 for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text")
    )
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(counted, schema).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def run_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), f.read())
