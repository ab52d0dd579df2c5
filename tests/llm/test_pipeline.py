"""Stages of the corpus pipeline on made-up rows with awkward ids and columns."""

import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    other = " ".join(f"v{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (7, "seven says one thing here"), (7, "another row has the same number"), (None, "no number at all, first"), (None, "second text without any number"), (None, other), (9, other), (9, other)]
    df = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], COLUMNS)
    return df.withColumns({"topic": F.lit("own"), "key": F.lit(1), "sampled": F.lit(False)})


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted((r["doc_id"] or 0, r["text"][:6]) for r in rows) == [(0, "no num"), (0, "second"), (3, "W0 W1 "), (7, "anothe"), (7, "seven "), (9, "v0 v1 ")]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_sampling_keeps_the_rows_as_they_are(spark):
    docs = documents(spark)
    sampled = corpus_pipeline.sample_mix(spark, docs, "")
    assert sampled.columns == docs.columns and sampled.count() > 0
    assert sampled.exceptAll(docs).count() == 0
    assert corpus_pipeline.sample_mix(spark, docs.limit(0), "").count() == 0


def test_sampling_repeats_rows_of_a_scarce_topic(spark):
    rows = [(i, "plain words " * 10 + "copyright" * (i == 0), "en", "web", 1) for i in range(400)]
    sampled = corpus_pipeline.sample_mix(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sampled.where("doc_id = 0").count() > 10 and sampled.select("doc_id").distinct().count() > 300
