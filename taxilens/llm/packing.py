"""Pack documents into fixed-length training sequences, neighbours in meaning side by side.

Each document's token ids give a hashed vector, projected to a few dimensions. A Hilbert
curve through that space turns the vector into one sortable key, so documents near each
other on the curve are alike. The documents are laid end to end in curve order and cut
every ``length`` tokens: only the very last sequence needs padding.

Null texts are empty documents that hold the end id alone. Equal vectors are ordered by
id and then input row, so copies never share a fate by chance and one large group of
copies spreads over many tasks. An empty table gives no pieces. Other input columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.llm.encoding import crc32_of_ids, packed_encoder
from taxilens.session import run_folder

#: Dimensions of the projected vectors and bits kept of each: together they must fit a signed 64-bit key.
DIMENSIONS, BITS = 4, 15
#: Documents whose token vectors are in memory at once.
AT_ONCE = 256


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point (a row of integers below ``2 ** bits``) along the Hilbert curve."""
    x = [column.astype(np.int64) for column in points.T]
    # From the coarsest level down, turn and mirror the finer bits so that the cells join up.
    for level in range(bits - 1, 0, -1):
        bit = np.int64(1 << level)
        finer = bit - 1
        for i in range(len(x)):
            inverted = (x[i] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & finer)
            x[0] = np.where(inverted, x[0] ^ finer, x[0] ^ swap)
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips = np.where((x[-1] >> level) & 1 == 1, flips ^ ((1 << level) - 1), flips)
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            keys = (keys << 1) | (((column ^ flips) >> level) & 1)
    return keys


def projection(vocabulary: int) -> np.ndarray:
    """The few-dimensional vector that each token id hashes to."""
    return np.random.default_rng(20).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)


def document_points(documents: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """Grid cells of documents: the direction of their mean token vector."""
    sizes = np.array([len(d) for d in documents])
    sums = np.add.reduceat(vectors[np.concatenate(documents)], np.cumsum(sizes) - sizes, axis=0, dtype=np.float64)
    unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return ((unit + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def encode_with_keys(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed ids (column ids), their number (n) and the curve key of every document, with its id and row number."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = packed_encoder(tokenizer_json)
        end = np.array([end_id], encoder.dtype).tobytes()
        vectors = projection(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            packed = [ids + end for ids in encoder.encode(batch.column(2).to_pylist())]
            documents = [np.frombuffer(ids, encoder.dtype) for ids in packed]
            columns = [
                batch.column(0), batch.column(1), pa.array([len(d) for d in documents], pa.int64()),
                pa.array(hilbert_keys(document_points(documents, vectors)), pa.int64()), pa.array(packed, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n", "key", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"]]).add("row", "long").add("n", "long").add("key", "long").add("ids", "binary")
    return rows.mapInArrow(encoded, schema)


def curve_positions(spark: SparkSession, encoded: DataFrame, folder: str) -> DataFrame:
    """Row number and first token position of each document when all lie end to end along the curve."""

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            ends = total + np.cumsum(batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ends - batch.column(1).to_numpy()), batch.column(1)], ["row", "local", "n"])
            total = int(ends[-1]) if len(ends) else total

    in_order = encoded.select("key", "doc_id", "row", "n").repartitionByRange("key", "doc_id", "row").sortWithinPartitions("key", "doc_id", "row")
    local = in_order.select("row", "n").mapInArrow(running, "row long, local long, n long").withColumn("part", F.spark_partition_id())
    local.write.parquet(folder)  # fixes which rows are in which part before their totals are taken
    local = spark.read.parquet(folder)
    # One row per part, so this window stays small whatever the corpus holds.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = local.groupBy("part").agg(F.sum("n").alias("tokens")).select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return local.join(bases, "part").select("row", (F.col("base") + F.col("local")).alias("position"))


def cut_pieces(placed: DataFrame, dtype: np.dtype, length: int) -> DataFrame:
    """Cut documents (doc_id, position, ids) where a sequence of ``length`` tokens is full."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            source, rows = [], []
            for i, (position, packed) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                ids = np.frombuffer(packed.as_buffer(), dtype)
                cuts = [0, *range(length - position % length, len(ids), length), len(ids)]
                for a, b in zip(cuts, cuts[1:]):
                    source.append(i)
                    rows.append((a, b - a, crc32_of_ids(ids[a:b]), len(ids), (position + a) // length, (position + a) % length))
            values = [pa.array(v, pa.int64()) for v in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *values], ["doc_id", *names])

    schema = T.StructType([placed.schema["doc_id"]])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    return placed.select("doc_id", "position", "ids").mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents and their places in sequences of ``length`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset, one row a piece.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    # Encoded once; sorting and cutting read the packed ids from here.
    encode_with_keys(docs, tokenizer_json, end_id, id_col, text_col).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    placed = encoded.select("doc_id", "row", "ids").join(curve_positions(spark, encoded, f"{folder}/positions"), "row")
    return cut_pieces(placed, packed_encoder(tokenizer_json).dtype, length)


def run_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens of the 49k word vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), f.read())
