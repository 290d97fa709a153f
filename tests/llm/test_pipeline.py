"""Planted documents, all made up for the test, followed through the whole corpus pipeline."""

import random

import corpus_pipeline

STOP = "the of and to in is that for it with on as are this".split()


def prose(seed, n):
    say = random.Random(seed)
    return [say.choice(STOP) if say.random() < 0.3 else f"{say.choice('bdfgklmnprst')}{say.choice('aeiou')}{say.choice('lmnrst')}{say.choice('aeiou')}{say.choice('dkmt')}" for _ in range(n)]


def test_planted_documents(spark, scratch):
    notice = "all rights to this page are with the harbour office"
    item, copied, edited = " ".join(prose(7, 30)), prose(8, 120), prose(8, 120)
    edited[60] = "other"
    documents = [
        (1, " ".join(prose(1, 80)) + "\n" + notice), (2, " ".join(prose(2, 80)) + "\n" + notice), (3, "too short"), (4, "# | # | " * 30),
        (5, " ".join(copied)), (6, " ".join(edited)), (6, " ".join(edited)), (7, " ".join(prose(3, 60)) + " " + item), (8, None), (None, " ".join(prose(4, 90))),
    ]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({p.doc_id for p in pieces}, key=str) == [1, 2, 5, None]

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    assert left == {"quality_rules": [1, 2, 5, 6, 6, 7, None], "line_dedup": [1, 2, 5, 6, 7, None], "jaccard_join": [1, 2, 5, 7, None], "decontamination": [1, 2, 5, None]}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[1].endswith(notice) and texts[2] == " ".join(prose(2, 80))
