"""Stages of the corpus pipeline on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from leadspark.session import materialize


def test_near_dedup_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{word}{i}" for i in range(40)) for word in ("ash", "birch", "cedar", "doum"))
    rows = [(1, a, "x"), (2, a, "x"), (3, b, "y"), (3, b, "x"), (3, b, "x"), (4, c, "x"), (4, a, "x"), (None, d, "x"), (None, None, "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a, "x"), (3, b, "x"), (4, c, "x"), (None, d, "x"), (None, None, "x"), (5, None, "x")], key=str)


def test_all_stages_with_null_empty_and_repeated_rows(spark, tiny, scratch_dir):
    """Documents of the test tables, and odd rows made up for the test."""
    docs, labels = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels"))
    row = docs.where("length(text) > 2000").orderBy("doc_id").limit(1)
    own = row.withColumns({"doc_id": F.lit(None).cast("long"), "text": F.concat(F.reverse("text"), F.lit(" end"))})
    odd = own.union(own.withColumn("source", F.lit(None).cast("string"))).union(row.withColumn("text", F.lit(""))).union(row.withColumn("text", F.lit(None).cast("string")))
    docs.union(row).union(row).union(odd).write.parquet(f"{scratch_dir}/documents.parquet")
    labels.union(labels.limit(3)).write.parquet(f"{scratch_dir}/labels.parquet")
    left = docs.union(row).union(row).union(odd)
    for name, stage in corpus_pipeline.STAGES:
        before, left = left, materialize(stage(spark, left, scratch_dir))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert left.columns == docs.columns
        if name == "near dedup":
            assert left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    assert left.count() == before.count() and left.where("n_pieces <= 0 or ids is null").isEmpty()
    assert corpus_pipeline.run(spark, scratch_dir).count() == left.count()
    for name in ("documents", "labels"):
        spark.read.parquet(f"{scratch_dir}/{name}.parquet").where("false").write.parquet(f"{scratch_dir}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").collect() == []
