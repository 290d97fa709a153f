"""Quality rules for documents: a table of thresholds compiled into Spark column expressions.

Every measure of a text (lengths, symbols, stop words, repeated lines and passages) is a
native expression over that one row, so the rules run inside the scan's tasks and
nothing is shuffled.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. A null text counts as empty: it has no words and fails. Ratios of
an empty text are 0. Rows are judged alone, so repeated rows and ties get equal verdicts;
other columns, whatever their names, pass through untouched.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[ \t\n\x0B\f\r]"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with was on be by are this as at from or "
    "le la les de des du et un une que est en pour dans qui sur par pas au "
    "der die das und den von zu mit sich nicht ist ein eine auf für im dem als "
    "el los las del se y por con su para no lo una"
).split()
#: Words in a window, when looking for passages that a text repeats.
WINDOW = 8


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``."""

    name: str
    measure: str
    low: float
    high: float


#: Shortest text in words, and the largest part of its words, in percent, that may lie in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Thresholds on what running text looks like.
TEXT_RULES = (
    Rule("word_length", "mean_word_chars", 2, 15),
    Rule("symbols", "symbols_per_word", 0, 0.1),
    Rule("stop_words", "stop_word_ratio", 0.04, 1),
    Rule("repeated_lines", "dup_line_ratio", 0, 0.3),
)


def passes(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression for a whole table of thresholds."""
    return reduce(lambda a, b: a & b, [F.col(r.measure).between(F.lit(r.low), F.lit(r.high)) for r in rules], F.lit(True))


def failed_names(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a text fails, in the order of the table."""
    return F.array_compact(F.array(*[F.when(~passes((r,)), r.name) for r in rules]))


def too_short_or_repetitive() -> Column:
    """Compared in whole numbers, so that a text at exactly the limit passes."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs more than once among a text's ``hashes``."""
    def covered(by_hash: Column) -> Column:
        same = lambda e, at: F.coalesce(e["h"] == F.get(by_hash, at)["h"], F.lit(False))
        twice = F.filter(by_hash, lambda e, i: same(e, i - 1) | same(e, i + 1))
        starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
        # A window adds all its words, or those before the next repeated window begins.
        gaps = F.transform(F.array(starts), lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(F.flatten(gaps), F.lit(0), lambda total, gap: total + gap)

    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.transform(F.array(by_hash), covered)[0])


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as struct ``doc``, with the measures that rules can name."""
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    words = F.filter(F.split("t", f"{SPACES}+"), lambda w: w != "")
    windows = F.when(F.size("words") < WINDOW, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.size("words") - WINDOW + 1))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
        .select("doc", "t", words.alias("words"), lines.alias("lines"))
        .select(
            "doc",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join("lines", "")).alias("line_chars"),
            F.length(F.array_join(F.array_distinct("lines"), "")).alias("distinct_line_chars"),
            F.transform(windows, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("hashes"),
        )
        .withColumn("n_repeat_words", repeated_words(F.col("hashes")).cast("long"))
        .withColumn("dup_line_chars", F.col("line_chars") - F.col("distinct_line_chars"))
        .drop("hashes")
        .withColumns(
            {
                "mean_word_chars": ratio("word_chars", "n_words"),
                "symbols_per_word": ratio("n_symbols", "n_words"),
                "stop_word_ratio": ratio("n_stop_words", "n_words"),
                # By characters, so that a short line that stands twice doesn't outweigh long ones.
                "dup_line_ratio": ratio("dup_line_chars", "line_chars"),
            }
        )
    )


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = TEXT_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict per document, with the names of the rules it fails."""
    base_failed = too_short_or_repetitive()
    verdict = F.struct(
        F.col(f"doc.{id_col}").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(rules)).alias("kept"), failed_names(rules).alias("failed_rules"),
    )
    # A caller's filter stops at the generator; below it, it would compute every measure anew.
    return measured(docs, text_col).select(F.inline(F.array(verdict)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = TEXT_RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the base rules and ``rules``, columns unchanged."""
    kept = ~too_short_or_repetitive() & passes(rules)
    # The row number keeps the optimizer from moving the filter below the measures, where each would be computed anew.
    return measured(docs, text_col).withColumn("row", F.monotonically_increasing_id()).where((F.col("row") >= 0) & kept).select("doc.*")


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
