"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node that it is connected to.

    Each round a node takes the smallest label among its own, its neighbours' and that of the
    node its label names, so labels travel fast along chains. Rounds are written to ``folder``,
    which keeps plans short and lets lost tasks restart from the last one. Returns node and label.
    """
    edges.select("a", "b").unionAll(edges.select("b", "a")).distinct().write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("label")).write.parquet(f"{folder}/0")
    labels, step = spark.read.parquet(f"{folder}/0"), 0
    while True:
        asked = both.unionAll(labels)  # a node asks its neighbours and the node that its label names
        heard = asked.join(labels.select(F.col("node").alias("b"), "label"), "b").select("a", "label", F.lit(None).cast("long").alias("own"))
        said = heard.unionAll(labels.select("node", "label", F.col("label").alias("own")))
        new = said.groupBy(F.col("a").alias("node")).agg(F.min("label").alias("label"), F.max("own").alias("own"))
        step += 1
        new.select("node", "label", (F.col("label") != F.col("own")).alias("changed")).write.parquet(f"{folder}/{step}")
        written = spark.read.parquet(f"{folder}/{step}")
        labels = written.select("node", "label")
        if written.where("changed").isEmpty():
            return labels
