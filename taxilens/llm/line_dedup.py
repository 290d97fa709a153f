"""Remove runs of lines that already stood earlier in the corpus, by winnowing over line hashes.

A run of lines counts as repeated when it has eight words or 50 characters in all. So a long line is a run of
its own, while short ones, such as a closing brace or an answer of one word, go only as part of a longer run.

1. Every text is a sequence of line hashes. A window slides over it that is just large enough for a run,
   and its smallest line hash is its fingerprint. Neighbouring windows mostly share theirs, and
   two equal runs always have one in common.
2. Fingerprints that stand in one place only are dropped, and most texts are done.
3. From each place of the others, the match is extended both ways: windows that reach from it to either side are compared as a
   whole with the first such window in the corpus. All lines of equal later windows go, which together are
   exactly the runs that stood earlier.

"Earlier" is by document id, then input row, then line. Lines without a word take no part
and stay. Null texts are kept as they are, as are texts that nothing is removed from; a text
whose lines all go becomes empty. Other columns pass through untouched. An empty table gives
an empty result.

All work is native Spark. What is joined are hashes, some bytes a line; the texts
themselves are shuffled once, to meet the numbers of their removed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.session import run_folder

#: Words of a run, or characters, for scripts without spaces between words.
WORDS, CHARACTERS = 8, 50
SPACE, LETTER = r"[ \t\n\x0B\f\r]", r"[^ \t\n\x0B\f\r]"


def positions(n: Column) -> Column:
    """0, 1, ... n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def window_size(at: Column, step: int) -> Column:
    """Lines of the smallest run that begins (``step`` 1) or ends (-1) at a line, null if there are too few."""
    words, characters, sizes = F.lit(0), F.lit(0), []
    for n in range(WORDS):  # every line has a word
        line = F.get("lines", at + n * step)
        words, characters = words + line["words"], characters + line["characters"]
        sizes.append(F.when((words >= WORDS) | (characters >= CHARACTERS), n + 1))
    return F.coalesce(*sizes)


def windows(numbered: DataFrame) -> DataFrame:
    """The windows of each text: row, id, low (fingerprint), place (of that line), print (of all lines) and their numbers."""
    line = lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(f"{LETTER}++")).alias("words"), F.length(F.trim(line)).alias("characters")
    )
    lines = F.array_compact(F.transform(F.split("text", "\n"), lambda text, i: F.when(text.rlike(LETTER), line(text, i))))
    span = lambda first, size: F.when(size.isNotNull(), F.struct(first.alias("first"), size.alias("size")))
    ahead = F.transform(positions(F.size("lines")), lambda i: span(i, window_size(i, 1)))
    back = F.transform(positions(F.size("lines")), lambda i: span(i - window_size(i, -1) + 1, window_size(i, -1)))
    inside = F.transform("spans", lambda s: F.slice("lines", s["first"] + 1, s["size"]))
    fingerprint = F.array_min(F.transform("window", lambda line: F.struct(line["hash"], line["at"])))
    return (
        numbered.where("text is not null").select("row", "id", lines.alias("lines"))
        .select("row", "id", "lines", F.array_distinct(F.array_compact(F.concat(ahead, back))).alias("spans"))
        .select("row", "id", F.explode(inside).alias("window"))
        .select("row", "id", fingerprint.alias("lowest"), F.xxhash64(F.col("window.hash")).alias("print"), F.col("window.at").alias("numbers"))
        .select("row", "id", F.col("lowest.hash").alias("low"), F.xxhash64("row", "lowest.at").alias("place"), "print", "numbers")
    )


def repeated_lines(spark: SparkSession, numbered: DataFrame, folder: str) -> DataFrame:
    """Numbers of the lines to remove: row and gone (array), one row per text that loses any."""

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")  # so that joins know sizes, and deal a very common key out over several tasks
        return spark.read.parquet(f"{folder}/{name}")

    every = written(windows(numbered), "windows")
    shared = every.groupBy("low").agg(F.min("place").alias("one"), F.max("place").alias("other")).where("one <> other")
    met = written(every.drop("place").join(written(shared.select("low"), "shared"), "low"), "met").withColumn("begin", F.get("numbers", F.lit(0)))
    first = met.groupBy("print").agg(F.min(F.struct("id", "row", "begin")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = written(first.select("print", F.col("first.row").alias("first_row"), F.col("first.begin").alias("first_begin")), "first")
    later = met.join(first, "print").where("row <> first_row or begin <> first_begin")
    return later.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("numbers"))).alias("gone"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as struct ``doc``, with the cleaned ``text`` and ``n_removed``, the number of lines that went."""
    spark = docs.sparkSession
    folder = run_folder(spark, "line_dedup")
    # Rows get numbers that stay the same however often later steps are repeated.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    gone = repeated_lines(spark, numbered.select("row", F.col(f"doc.{id_col}").alias("id"), F.col(f"doc.{text_col}").alias("text")), folder)
    text = F.col(f"doc.{text_col}")
    lines = F.split(text, "\n")
    kept = F.transform(F.array_except(positions(F.size("lines")), F.col("gone")), lambda i: F.get("lines", i))
    return (
        numbered.join(gone, "row", "left")
        .select("doc", "gone", text.alias("whole"), F.when(F.col("gone").isNotNull(), lines).alias("lines"))
        .select("doc", F.when(F.col("gone").isNull(), F.col("whole")).otherwise(F.array_join(kept, "\n")).alias("text"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))
    )


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines and runs of lines removed, columns unchanged; documents of which nothing is left go."""
    cleaned = remove_repeated_lines(docs, id_col, text_col).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    return cleaned.select(F.col("doc").withField(text_col, F.col("text")).alias("doc")).select("doc.*")


def run_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines and runs of lines that stand earlier in the corpus."""
    cleaned = remove_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("doc.doc_id", "n_removed", "text")
