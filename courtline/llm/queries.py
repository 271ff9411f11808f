"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (
    decontaminate, language_id, license_notices, neighbours, repeated_passages, secret_scan, similar_documents, source_divergence,
    source_mix, token_files, whitening,
)
from courtline.session import new_work_path
from courtline.sources.tables import read_table

#: Rows whose id has remainder 0 in this many are kept out of training, to measure accuracy.
HOLD_OUT_EVERY = 5


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_EVERY == 0, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training mix takes of each document, and when in training."""
    return source_mix.mix_sources(read_table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate documents share a component id."""
    return similar_documents.similar_documents(read_table(spark, root, "documents"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses as a passage of an earlier one, and a digest of the rest."""
    cut = repeated_passages.without_repeated_passages(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which ones."""
    hits = decontaminate.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what these hold."""
    path = new_work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path, with_ids=False).drop("ids")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in every document."""
    return license_notices.license_notices(read_table(spark, root, "documents"), license_notices.notice_templates(spark))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's value on each of the 32 leading components, scaled to unit variance."""
    white = whitening.whiten(read_table(spark, root, "embeddings"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("k", "at")
    return white.select("vec_id", "n", "deviation", "identity_error", values).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in their vocabulary, and the terms that set each apart."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document: counts by form, a digest of these, and all spans."""
    found = secret_scan.secret_spans(read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.FORMS))
    return found.select("doc_id", *map(count, secret_scan.FORMS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
