"""From raw documents to token files: the stages of a training corpus.

Each stage takes a session, the documents that its predecessor kept, and the folder
of tables, and returns the documents that it keeps; the last one returns an index of
the token files. Between stages the documents are stored as Parquet.

Document ids may repeat or be NULL. So the first stage numbers the rows and stores them
with their numbers, and all decisions are made and applied by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import decontaminate, language_id, similar_documents, source_mix, token_files
from courtline.llm.queries import default_tokenizer
from courtline.session import new_work_path
from courtline.sources.storage import stage
from courtline.sources.tables import read_table


#: The number of a row, unique and stored with it. After mixing it is the row's position in training.
ROW = "corpus_row"
#: Texts of which even the best language is less certain than this are noise to all of them.
LEAST_SCORE = 0.35


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with stored row numbers; those that have them already stay as they are."""
    return docs if ROW in docs.columns else stage(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    """Numbered documents as an operator takes them, with the row number for an id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows with these numbers. The decisions are stored first: mostly few, they are then broadcast."""
    return docs.join(stage(rejected.select(F.col("doc_id").alias(ROW)), "rejected"), ROW, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose language can be told; texts without a letter and texts like no language's go.

    Without a labelled document no language can be learned; all texts with a letter are kept then.
    """
    docs = _numbered(docs)
    model = language_id.fit_language_model(_by_row(docs))
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language_id.predict_languages(_by_row(docs), model)
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < LEAST_SCORE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest document id, and of its repeats the first."""
    docs = _numbered(docs)
    later = stage(similar_documents.similar_documents(_by_row(docs)).where("doc_id != component_id").select("doc_id", "component_id"), "later")
    first = later.select(F.col("component_id").alias("doc_id"), "component_id").distinct()
    members = later.unionByName(first).withColumnRenamed("doc_id", ROW).join(docs.select(ROW, "doc_id"), ROW)
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW))
    return _without(docs, members.join(kept, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents without a passage of the benchmark."""
    docs = _numbered(docs)
    return _without(docs, decontaminate.benchmark_passages(_by_row(docs), read_table(spark, root, "benchmark")).where("n_hit > 0"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in training order."""
    docs = _numbered(docs)
    copies = source_mix.mix_sources(_by_row(docs)).select(F.col("doc_id").alias(ROW), F.explode("positions").alias("position"))
    mixed = docs.join(copies, ROW).repartitionByRange("position").sortWithinPartitions("position")
    return mixed.withColumn(ROW, F.monotonically_increasing_id()).select(*docs.columns)  # numbers rise with the sorted rows


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files in training order and return where each document lies in them."""
    docs, path = _numbered(docs), new_work_path(spark, "corpus")
    token_files.write_token_files(docs, path, default_tokenizer(), order=ROW)
    return token_files.read_token_files(spark, path, with_ids=False).drop("ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("mixing", mixed_sources),
    ("token files", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, root, "documents")
    for name, keep in STAGES[:-1]:
        docs = stage(keep(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
