"""Prepare a document corpus for training: clean, de-duplicate, anonymise, mix, tokenise.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns
a DataFrame, which ``run`` writes as Parquet in the shared folder and reads again as the
next step's documents, so a lost executor never costs an earlier step. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import jobs, mixing, pii, simhash
from tabreg.llm.byte_bpe import ByteBPE
from tabreg.session import scratch_path
from tabreg.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below 0.5."""
    model = jobs.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: the smallest id, a missing one last.

    Rows are told apart by id and text, so different documents that share an id, or have
    none, are judged one by one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    kept = simhash.simhash_groups(rows, id_col="key").where("key = component_id").select("key").distinct()
    return rows.select("row", "key").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Surrogates for personal data and secrets; every document stays."""
    return pii.replace_personal_data(docs, jobs.SURROGATE_KEY)


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents, scarce ones repeatedly, so that sources, languages and topics reach their target shares."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    mixed = mixing.mix_documents(rows, jobs.LANGUAGES, jobs.TOPICS, source_power=0.95, size=jobs.SAMPLE_SIZE)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    bpe = ByteBPE.from_file(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.round_trip(docs.select("doc_id", "source", "lang", "text"), offsets=False)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids", same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", sample_mix),
    ("byte-level bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenised corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
