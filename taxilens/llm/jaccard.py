"""Group documents whose word shingles overlap: an exact Jaccard join by T-occurrence search.

A text is the set of its distinct five-word shingles, without regard to the case of A-Z;
a shorter text is one shingle. Two documents are linked when their sets have a Jaccard
similarity of 0.8 or more, and a component is what links connect.

1. One pass hashes all shingles and counts, for every document, those that occur in any other
   document too. A document with a partner has at least four fifths of such shingles;
   most have far fewer and are done.
2. Equal sets are one node from here on, however many copies there are.
3. The rarest shingles of two linked sets have one in common. They gather the remaining
   nodes into neighbourhoods. The node with the most frequent shingles leads each: those linked to it
   are joined at once.
4. The others search their neighbourhood's inverted lists for nodes that occur in enough of
   them: short lists are merged through a heap, long ones probed by binary search. A large
   neighbourhood is dealt out as a grid of bounded blocks.

No step lists the pairs of a group, and no link is lost. Null texts and texts without words
have no shingles, and every such document is its own component. Repeated rows each get their row. Rows with a null id
take part; a component of only such rows has a null id. Other input columns are ignored.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.components import connected_components
from taxilens.llm.word_hashes import hash_words, scrambled, text_chunks, window_hashes
from taxilens.session import run_folder

#: Words in a shingle; least similarity in percent.
SHINGLE, PERCENT = 5, 80
#: Nodes of a neighbourhood that one task indexes or searches for at once.
BLOCK = 500
#: Sets of one index differ in size by this factor at most.
BAND = 1.03
#: Rows whose shingles are counted together before they are shuffled, and the mark for "several of these".
ROWS, SEVERAL = 50_000, 65_535
#: Stands for a null id, so that it is never the smallest of a component with others.
NO_ID = 2**63 - 1

IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct shingles, sorted by both."""
    rows, shingles = [], []
    for first, last, data, offsets in text_chunks(texts):
        words = hash_words(data, offsets, IN_WORD)
        text = np.repeat(np.arange(last - first), np.diff(words.bounds))
        hashes = window_hashes(words.hashes, tuple(range(SHINGLE)))
        whole = text[: len(hashes)] == text[len(text) - len(hashes) :]
        row, shingle = text[: len(hashes)][whole], hashes[whole]
        short = [i for i in np.flatnonzero(np.diff(words.bounds) < SHINGLE) if words.bounds[i] < words.bounds[i + 1]]
        few = [window_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], tuple(range(words.bounds[i + 1] - words.bounds[i])))[0] for i in short]
        row, shingle = np.concatenate([row, np.array(short, int)]), np.concatenate([shingle, np.array(few, np.uint64)])
        order = np.lexsort((shingle, row))
        row, shingle = row[order], shingle[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
        rows.append(row[new] + first)
        shingles.append(shingle[new])
    return np.concatenate(rows or [np.array([], int)]), np.concatenate(shingles or [np.array([], np.uint64)])


def set_prints(row: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit fingerprint per set, whatever the order of its shingles."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(scrambled(shingle), dtype=np.uint64)])
    bounds = np.searchsorted(row, np.arange(n + 1))
    return scrambled(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def measure_sets(docs: DataFrame, buckets: int) -> DataFrame:
    """id, node (fingerprint of the set), n (its size) and shared (shingles that other documents have too)."""

    def scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            row, shingle = shingle_sets(batch.column(2))
            size, prints = np.bincount(row, minlength=batch.num_rows), set_prints(row, shingle, batch.num_rows)
            order = np.argsort(shingle, kind="stable")
            row, shingle = row[order], shingle[order]
            first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])) if len(shingle) else np.array([], int)
            copies = np.diff(np.append(first, len(shingle)))
            twice = np.repeat(copies > 1, copies)
            head = np.stack([batch.column(0).to_numpy(), prints, size, np.bincount(row[twice], minlength=batch.num_rows)])
            # One entry per distinct shingle: 40 bits of it, and its row unless several have it.
            owner, shingle = np.where(copies > 1, SEVERAL, row[first]).astype("<u2"), shingle[first]
            bucket = (shingle % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            entries = np.concatenate([(shingle >> np.uint64(24)).astype("<u8").view("u1").reshape(-1, 8)[:, :5], owner.view("u1").reshape(-1, 2)], axis=1)[order]
            used, starts = np.unique(bucket[order], return_index=True)
            data = [head.astype("<i8").tobytes(), *(part.tobytes() for part in np.split(entries, starts[1:]))][: len(used) + 1]
            chunk = batch.column(1)[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(data), pa.int64()), pa.array([chunk % buckets, *used.tolist()], pa.int32()), pa.array([True] + [False] * len(used)), pa.array(data, pa.binary())],
                ["chunk", "bucket", "head", "data"],
            )

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        """In place of a bucket's entries, the row of each that other chunks have too."""
        entries = rows[~rows["head"]]
        if len(entries):
            parts = [np.frombuffer(d, "u1").reshape(-1, 7) for d in entries["data"]]
            every = np.concatenate(parts)
            shingle = np.zeros((len(every), 8), "u1")
            shingle[:, :5] = every[:, :5]
            _, at, copies = np.unique(shingle.view("<u8").ravel(), return_inverse=True, return_counts=True)
            owner = np.ascontiguousarray(every[:, 5:]).view("<u2").ravel()
            counted = (copies[at] > 1) & (owner != SEVERAL)
            ends = np.cumsum([len(p) for p in parts])
            found = [owner[a:b][counted[a:b]].tobytes() for a, b in zip([0, *ends], ends)]
            rows = pd.concat([rows[rows["head"]], entries.assign(data=found)])
        return rows[["chunk", "head", "data"]]

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        ids, node, size, shared = np.frombuffer(rows["data"][rows["head"]].iloc[0], "<i8").reshape(4, -1).copy()
        for data in rows["data"][~rows["head"]]:
            shared += np.bincount(np.frombuffer(data, "<u2"), minlength=len(shared))
        return pd.DataFrame({"id": ids, "node": node, "n": size, "shared": shared})

    return (
        docs.select("id", F.monotonically_increasing_id().alias("chunk"), "text")
        .mapInArrow(scattered, "chunk long, bucket int, head boolean, data binary")
        .groupBy("bucket").applyInPandas(marked, "chunk long, head boolean, data binary")
        .groupBy("chunk").applyInPandas(summed, "id long, node long, n long, shared long")
    )


def node_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of the texts behind ``nodes`` (id, node): node, n and tokens."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shingle = shingle_sets(batch.column(1))
            prints = set_prints(row, shingle, batch.num_rows)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingle.view(np.int64)))
            found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds), pa.int64()), tokens], ["node", "n", "tokens"])
            # Another text under the same id has another fingerprint.
            yield found.filter(pa.array(prints == batch.column(0).to_numpy()))

    return docs.join(nodes, "id").select("node", "text").mapInArrow(sets, "node long, n long, tokens array<long>")


def neighbourhoods(spark: SparkSession, sets: DataFrame, folder: str) -> DataFrame:
    """node, label (of its neighbourhood) and weight (how frequent its shingles are), for nodes that may have partners."""
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1").write.parquet(f"{folder}/shared")
    known = tokens.join(spark.read.parquet(f"{folder}/shared"), "token").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("tokens"))
    # Two linked sets agree in one of this many rarest shingles; those that no other set has come first.
    rarest = F.floor(F.col("n") * (100 - PERCENT) / 100).cast("int") + 1 - (F.col("n") - F.size("tokens")).cast("int")
    weight = F.aggregate("tokens", F.lit(0.0), lambda total, t: total + F.log(t["df"].cast("double"))) / F.col("n")
    known.where(rarest > 0).select("node", weight.alias("weight"), F.slice("tokens", 1, rarest)["token"].alias("rare")).write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    labels = connected_components(spark, rare.select(F.col("node").alias("a"), F.explode("rare").alias("b")), f"{folder}/near")
    return rare.select("node", "weight").join(labels, "node")


def similar(overlap, n, other):
    """The link condition, in whole numbers."""
    return 100 * overlap >= PERCENT * (n + other - overlap)


def divide_skip(lists: list[list[int]], least: int) -> dict[int, int]:
    """Values that occur in at least ``least`` of the sorted lists, with their numbers of occurrences.

    The longest lists are set aside. A value must occur in the others often enough to get there
    at all; those are merged through a heap, and only what passes is looked up in the long ones.
    """
    lists = sorted(lists, key=len)
    short, long = lists[: len(lists) - least + 1], lists[len(lists) - least + 1 :]
    found = {}
    for value, same in groupby(heapq.merge(*short)):
        count = sum(1 for _ in same)
        for left, values in zip(range(len(long), 0, -1), long):
            if count + left < least:
                break
            at = bisect_left(values, value)
            count += at < len(values) and values[at] == value
        if count >= least:
            found[value] = count
    return found


def search_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the searching nodes of a block and its indexed ones, as few as connect the same nodes.

    Nodes of about one size have an index of their own. Two sets of one size must agree in eight ninths,
    not just four fifths. Most variants of one text that are not linked to it share less than that with
    all others together, so they are passed over without a search.
    """
    indexed, searching = rows[rows["indexed"]].sort_values("n", kind="stable"), rows[~rows["indexed"]]
    names, sizes = indexed["node"].tolist(), indexed["n"].tolist()
    bands: list[tuple[int, int, dict[int, list[int]]]] = []
    for i, (n, tokens) in enumerate(zip(sizes, indexed["tokens"])):
        if not bands or n > bands[-1][0] * BAND:
            bands.append((n, n, {}))
        smallest, _, inverted = bands[-1]
        bands[-1] = smallest, n, inverted
        for token in tokens.tolist():
            inverted.setdefault(token, []).append(i)
    parent = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for node, n, tokens in zip(searching["node"].tolist(), searching["n"].tolist(), searching["tokens"]):
        tokens = tokens.tolist()
        for smallest, largest, inverted in bands:
            least = -(-(n + smallest) * PERCENT // (100 + PERCENT))
            if least > min(n, largest):
                continue
            lists = [inverted[t] for t in tokens if t in inverted]
            if len(lists) < least:
                continue
            for i, overlap in divide_skip(lists, least).items():
                if similar(overlap, n, sizes[i]) and root(node) != root(names[i]):
                    parent[root(node)] = root(names[i])
                    links.append((node, names[i]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def node_links(spark: SparkSession, sets: DataFrame, near: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) that connect all nodes connected by similarity."""
    sets.join(near, "node").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    leaders = members.groupBy("label").agg(F.max(F.struct("weight", "node", "n", "tokens")).alias("leader"))
    leaders.select("label", F.col("leader.node").alias("leader"), F.col("leader.n").alias("leader_n"), F.col("leader.tokens").alias("leader_tokens")).write.parquet(f"{folder}/leaders")
    overlap = F.size(F.array_intersect("tokens", "leader_tokens"))
    led = members.join(spark.read.parquet(f"{folder}/leaders"), "label").withColumn("linked", similar(overlap, F.col("n"), F.col("leader_n")))
    led.select("label", "node", "tokens", "leader", "linked").write.parquet(f"{folder}/led")
    led = spark.read.parquet(f"{folder}/led")
    # Any link still unknown has a node at one end that is not linked to the leader.
    sizes = led.groupBy("label").agg(F.count("*").alias("all"), F.count_if(~F.col("linked")).alias("rest")).where("rest > 0")
    down = F.ceil(F.col("all") / BLOCK).cast("int")
    across = F.ceil(F.col("rest") / BLOCK).cast("int")
    sizes.select("label", down.alias("down"), across.alias("across")).write.parquet(f"{folder}/grid")
    open_ones = led.select("label", "node", "tokens", "linked").join(spark.read.parquet(f"{folder}/grid"), "label")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    index = open_ones.select("label", own("down").alias("i"), every("across").alias("j"), "node", F.size("tokens").alias("n"), "tokens", F.lit(True).alias("indexed"))
    search = open_ones.where("not linked").select("label", every("down").alias("i"), own("across").alias("j"), "node", F.size("tokens").alias("n"), "tokens", F.lit(False).alias("indexed"))
    found = index.unionAll(search).groupBy("label", "i", "j").applyInPandas(search_block, "a long, b long")
    return led.where("linked").select(F.col("node").alias("a"), F.col("leader").alias("b")).unionAll(found)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id connected by links) of every document."""
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    buckets = max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    measure_sets(texts, buckets).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")

    equal = measured.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.max(100 * F.col("shared") - PERCENT * F.col("n")).alias("over"))
    equal.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    node_sets(texts, nodes.where("over >= 0").select("id", "node")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    links = node_links(spark, sets, neighbourhoods(spark, sets, folder), folder)

    labels = connected_components(spark, links, f"{folder}/linked")
    joined = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    lowest = joined.groupBy("label").agg(F.min("id").alias("component"))
    joined.join(lowest, "label").select("node", "component").write.parquet(f"{folder}/components")
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    with_words = measured.where("n > 0").join(spark.read.parquet(f"{folder}/components"), "node").select("id", "n", "component")
    return with_words.unionAll(measured.where("n = 0").select("id", "n", "id")).select(
        known("id").alias("doc_id"), F.col("n").alias("n_shingles"), known("component").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each component, columns unchanged: the one with the smallest id.

    Rows are told apart by a number of their own, so repeated ids and null ids make no difference. A row with an id is
    preferred to one without.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard_kept")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    texts = numbered.select("row", F.col(f"doc.{id_col}").alias("id"), F.col(f"doc.{text_col}").alias("text"))
    similar_groups(texts, "row").where("n_shingles > 0").select(F.col("doc_id").alias("row"), "component_id").write.parquet(f"{folder}/groups")
    members = spark.read.parquet(f"{folder}/groups").join(texts.select("row", "id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("first"))
    members.select("row", "component_id").join(first, "component_id").where("row <> first").select("row").write.parquet(f"{folder}/dropped")
    return numbered.join(spark.read.parquet(f"{folder}/dropped"), "row", "left_anti").select("doc.*")


def run_jaccard_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
