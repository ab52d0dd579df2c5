"""The text operators applied to the tables of a data folder, with production parameters.

Every job is a function ``(spark, data_dir)`` over whole tables: ``documents``,
``labels``, ``embeddings`` and ``conversations``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import exact_dedup, mixing, pii, phrases, simhash, syncmers, toxicity, vector_codes, vector_dedup, whitening
from tabreg.llm.byte_bpe import ByteBPE
from tabreg.llm.tables import join_totals
from tabreg.llm.token_counts import UnigramCounter
from tabreg.sources.tables import read_table

SURROGATE_KEY = "surrogates-1"  # a stand-in; real runs take theirs from a secret store
LANGUAGES = {"en": 0.58, "de": 0.15, "fr": 0.15, "es": 0.12}
TOPICS = {mixing.OTHER: 0.83, "legal notices": 0.05, "contacts": 0.045, "credentials and code": 0.04, "menus and tables": 0.035}
SAMPLE_SIZE = 1.0  # tokens of the mixed corpus for each token of the documents


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on four fifths of the labelled documents; the rest, by a checksum of the id, is held out."""
    known = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    return toxicity.fit_toxicity(known.where(~held_out(F.col("doc_id"))))


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels were never learned."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return pii.replace_personal_data(read_table(spark, data_dir, "documents"), SURROGATE_KEY)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document, the same document with its last quarter replaced by the start
    of the next one, and say how alike both and the next document's are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", syncmers.fingerprint(F.col("text")))
    pairs = syncmers.with_next_row(docs, "doc_id", ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - moved)
    edited = pairs.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), moved)))
    edited = edited.select("doc_id", "n_chars", sha256(F.col("edited")).alias("edited_sha256"), "fingerprint", syncmers.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    near = [syncmers.likeness(F.col("fingerprint"), F.col(f"{other}_fingerprint")).alias(f"near_{other}") for other in ("edited", "next")]
    return edited.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", *near)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of copies that bring sources, languages and topics to their target shares."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents"), LANGUAGES, TOPICS, source_power=0.95, keep=("doc_id", "source", "lang"), size=SAMPLE_SIZE)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, one representative each."""
    return vector_dedup.link_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: SimHash of four-word shingles within 4 bits."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that start earlier."""
    cleaned = phrases.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    bpe = ByteBPE.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.round_trip(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(ids).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce(F.array_max("ends"), F.lit(0)).alias("n_chars"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    counter = UnigramCounter.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    return read_table(spark, data_dir, "documents").select("doc_id", counter.counts("text").alias("n_tokens"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as 16 codebook indexes each, with their errors and those of their label."""
    found = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), keep=("label",))
    numbers = ",".join(map(str, found.codebooks.ravel().tolist()))
    per_label = found.rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = join_totals(found.rows, per_label, "label", "n")
    return rows.select("vec_id", code.alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the document with the largest id stays."""
    groups = exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their four leading principal components, at unit variance."""
    rows, fitted = whitening.whiten_vectors(read_table(spark, data_dir, "embeddings"))
    shares = F.array(*[F.lit(float(s)) for s in fitted.explained]).cast("array<double>")
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),  # NULL where it outgrows a long
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
