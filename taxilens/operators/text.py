"""Word count over a text collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs of the six ASCII white-space characters: space, tab, line feed,
# vertical tab, form feed, carriage return.
WORD_SEPARATOR = r"[ \t\n\x0B\f\r]+"


def word_count(docs: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each word; case, punctuation and non-ASCII spaces are kept.

    Tokens are exploded in place and counted with a partial + final
    aggregate, so frequent words are pre-summed in every task.
    """
    words = docs.select(F.explode(F.split(F.col(column), WORD_SEPARATOR)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


# DuckDB reference SQL: occurrences of each white-space separated word of ``documents``.
WORD_COUNT_SQL = r"""SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word"""
