"""The corpus pipeline on documents without labels and with ids that repeat or are missing."""

from collections import Counter

import corpus_pipeline
from courtline.llm.decontaminate import benchmark_passages
from courtline.sources.storage import stage
from courtline.sources.tables import read_table


def test_unlabelled_documents_are_kept(spark, documents):
    kept = corpus_pipeline.known_language(spark, documents, "")  # no row has a language
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in documents.collect()} - {0, 1, 2, 4}


def test_ids_may_repeat_or_be_missing(spark):
    # Made-up documents: one stored three times, one id with two texts, two rows without an id.
    text = lambda k: " ".join(f"w{'abcdefghij'[k]}{n}" for n in range(50))
    rows = [(7, text(0))] * 3 + [(8, text(1)), (8, text(2)), (None, text(3)), (None, text(4))]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    docs = stage(corpus_pipeline.known_language(spark, docs, ""))
    docs = stage(corpus_pipeline.one_of_each_group(spark, docs, ""))
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted({(i or 0, t) for i, t in rows})
    copies = Counter(r.text for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert set(copies) == {text(k) for k in range(5)} and set(copies.values()) <= {1, 2}
    # Repeats that reach the mixing stage are rows of their own.
    repeated = spark.createDataFrame([(7, text(0), "s")] * 4, "doc_id long, text string, source string")
    assert corpus_pipeline.mixed_sources(spark, repeated, "").count() == 6


def test_language_and_training_order_take_effect(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents")
    monkeypatch.setattr(corpus_pipeline, "LEAST_SCORE", 0.9)
    strict = stage(corpus_pipeline.known_language(spark, docs, root), "strict")
    monkeypatch.undo()
    kept = stage(corpus_pipeline.known_language(spark, docs, root), "kept")
    assert 0 < strict.count() < kept.count() <= docs.count()
    mixed = stage(corpus_pipeline.mixed_sources(spark, kept, root), "mixed")
    order = [r.doc_id for r in mixed.orderBy(corpus_pipeline.ROW).collect()]
    index = corpus_pipeline.tokens(spark, mixed, root).orderBy("start").collect()
    assert [r.doc_id for r in index] == order != sorted(order)


def test_all_stages_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    index = corpus_pipeline.run(spark, root).collect()
    contaminated = {r.doc_id for r in benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).where("n_hit > 0").collect()}
    assert index and contaminated and not contaminated & {r.doc_id for r in index}
