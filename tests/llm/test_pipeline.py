"""The corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_no_stage_cuts_its_rows(spark, tmp_path, monkeypatch):
    """All addresses are made up."""
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("Write to name"), "id", F.lit("@host.example about item "), F.col("id") * 7_654_321 + 1_000_000, F.lit(".")).alias("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")

    limit = type(docs).limit

    def cut(df, *args, **kwargs):
        assert args == (1,), "a stage works on a part of its rows"   # first() and isEmpty() ask for one row
        return limit(df, 1)

    for name in ("limit", "sample", "sampleBy"):
        monkeypatch.setattr(type(docs), name, cut)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality"](spark, docs, str(tmp_path))
    masked = stages["personal_data"](spark, kept, str(tmp_path)).collect()
    assert len(masked) == 60 and all("[EMAIL]" in r.text for r in masked)
