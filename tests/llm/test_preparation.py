"""Languages, mixing, tokens, licenses, chats and neighbours: round trips, accuracy and stated bounds."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import interleaved_ans
from courtline.llm.chat_format import format_conversations, unescaped
from courtline.llm.edited_counts import edited_token_counts
from courtline.llm.language_id import fit_language_model, predict_languages
from courtline.llm.license_notices import license_notices, notice_templates
from courtline.llm.license_texts import license_texts
from courtline.llm.neighbours import nearest_neighbours
from courtline.llm.source_mix import mix_sources
from courtline.llm.token_files import TextEncoder, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_languages(spark, data_dir, documents, no_documents):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    right = predict_languages(docs, model).join(docs.where(held_out).select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in predict_languages(documents, model).collect()}
    assert [odd[k].lang_pred == "und" for k in range(6)] == [True, True, True, False, True, False]
    assert all(0 <= r.score <= 1 for r in odd.values())
    unlearned = fit_language_model(documents)  # no row has a language
    assert {r.lang_pred for r in predict_languages(documents, unlearned).collect()} == {"und"}
    assert predict_languages(no_documents, model).count() == 0


def test_source_mix(documents, no_documents, corpus):
    rows = mix_sources(documents).collect()
    sizes = {i: len((t or "").split()) for i, t in corpus}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r["size"] and len(r.positions) == -(-r.taken // max(1, r["size"])) for r in rows)
    source = lambda i: f"s{i % 4}" if i % 7 else None
    total = 0.0
    for name in {source(i) for i in sizes}:
        own = [r for r in rows if source(r.doc_id) == name]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5 and own[0].target <= 2 * own[0].source_size
        total += own[0].target
    assert total == pytest.approx(1.5 * sum(sizes.values()))
    places = [r.position for r in rows if r.position is not None]
    assert places == sorted(places) and 0 <= places[0] and places[-1] < 1
    assert mix_sources(no_documents).count() == 0


def test_interleaved_ans_round_trip():
    random_ids = np.random.default_rng(1)
    for ids in (np.zeros(0), np.array([7]), np.full(5000, 3), random_ids.zipf(1.3, 300_000) % 49_000):
        ids = ids.astype(np.uint32)
        symbols, shares = interleaved_ans.frequency_table(ids)
        if len(ids):
            block = interleaved_ans.encode_block(ids, symbols, shares)
            slots = interleaved_ans.decoding_table(shares)
            assert np.array_equal(interleaved_ans.decode_block(block, symbols, shares, slots), ids)
            with pytest.raises(ValueError):  # a deliberately wrong checksum
                interleaved_ans.decode_block(block | {"crc32": block["crc32"] ^ 1}, symbols, shares, slots)


def test_whole_columns_have_the_ids_of_the_tokenizer(tokenizer_file):
    texts = ["left out", "Hi...!! ab.,", "été$%&*. q.!q.!", "a\r\nb\x0bc\x0cd", "", " ", "don't I'LL 12.5 </s>", "x;:?# " + "z" + "!" * 40, "\x85 İstanbul <|endoftext|>", ""]
    encoder, tokenizer = TextEncoder(Path(tokenizer_file).read_text()), Tokenizer.from_file(tokenizer_file)
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts[1:]]
    assert encoder.encode_column(pa.array(texts)[1:]) == encoder.encode(texts[1:]) == want
    assert encoder.encode_column(pa.array([], pa.string())) == [] and encoder.encode_column(pa.array(["", ""])) == [b"", b""]


def test_token_files(spark, documents, no_documents, corpus, tokenizer_file, tmp_path):
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file), 0, {}
    for i, text in corpus:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        raw = np.array(ids, "<u4").tobytes()
        want[i] = start, len(ids), zlib.crc32(raw), raw
        start += len(ids)
    write_token_files(documents, str(tmp_path / "some"), tokenizer_file)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) for r in read_token_files(spark, str(tmp_path / "some")).collect()} == want
    write_token_files(no_documents, str(tmp_path / "none"), tokenizer_file)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_edited_counts(spark, corpus, tokenizer_file):
    tokenizer, pick = Tokenizer.from_file(tokenizer_file), random.Random(2)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    rows, want = [], {}
    for i, text in corpus:
        edits = [(pick.randint(0, len(text or "") + 3), pick.choice([0, 1, 9, 900]), pick.choice([None, "", " ", "new words", "x"])) for _ in range(4)]
        now = text or ""
        for position, removed, inserted in edits:
            now = now[:position] + (inserted or "") + now[position + removed :]
        rows.append((i, text, edits))
        want[i] = count(text or ""), count(now)
    table = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<position: long, removed: long, inserted: string>>")
    assert {r.doc_id: (r.tokens_before, r.tokens_after) for r in edited_token_counts(table, tokenizer_file).collect()} == want


def test_license_notices(spark, documents, no_documents):
    # Made-up texts around known notices; the last one changes too much of its notice.
    texts = [
        "Some words. Released under the MIT License. And more words follow here", "LICENSED under the Apache License,\nVersion 2.0",
        "This work is licensed under the GNU General Public License, version 2", "This work is owned under the General License", None, "",
    ]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notice_templates(spark))
    assert {r.doc_id: (r.licenses, r.first_words) for r in found.collect()} == {
        0: (["MIT"], [2]), 1: (["Apache-2.0"], [0]), 2: (["GPL-2.0"], [0]), 3: ([], []), 4: ([], []), 5: ([], [])}
    assert license_notices(documents, notice_templates(spark).limit(0)).where("size(licenses) > 0").count() == 0
    assert license_notices(no_documents, notice_templates(spark)).count() == 0


def test_full_license_texts_and_versions(spark):
    full = {name: text for name, text in license_texts() if len(text) > 250 and "\n" in text}
    # Made-up files: each full text after a few words, headers, and several licenses in one file.
    cases = [([name], f"Some words before. {text}") for name, text in full.items()]
    cases += [
        (["GPL-2.0"], "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
         "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
        (["GPL-1.0-or-later"], "Licensed under the GNU General Public License. See the file."),
        (["LGPL-2.1"], "Distributed under the GNU Lesser General Public License, version 2.1"), (["ISC"], "Released under the ISC License"),
        (["CC-BY-SA-3.0"], "Licensed under CC BY-SA 3.0."), (["GPL-2.0", "GPL-3.0"], full["GPL-2.0"] + " Licensed under the GNU General Public License, version 3"),
        (["BSD-2-Clause", "BSD-3-Clause", "MIT"], full["BSD-2-Clause"] + full["BSD-3-Clause"] + full["MIT"]),
        (["BSD-3-Clause"], full["BSD-3-Clause"].replace("the copyright holder nor", "Example Works Inc nor")),
    ]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r for r in license_notices(docs, notice_templates(spark)).collect()}
    assert {k: found[k].licenses for k in found} == {k: want for k, (want, _) in enumerate(cases)}
    assert {tuple(found[k].first_words) for k in range(len(full))} == {(3,)}


def test_chats_can_be_read_back(spark):
    # Made-up turns that quote control strings, escaped and not.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"[\INST] <\\s> <s> é <"), (2, None, None, None), (2, 1, "<s>", "["),
        (2, 1, "assistant", ""), (2, 1, "assistant", ""), (None, 1, "user", "lost"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in format_conversations(table).collect()}
    assert {k: r.n_turns for k, r in rows.items()} == {1: 2, 2: 4}
    learned = [unescaped(rows[1].text[s.start : s.end]) for s in rows[1].loss]
    assert learned == [turns[1][3]] and rows[1].text.count("<s>") == 2 and rows[1].text.count("</s>") == 2
    assert format_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("rows, found", [(1, 0), (5, 4), (30, 10)])
def test_small_tables_give_all_candidates(spark, rows, found):
    vectors = np.random.default_rng(rows).normal(size=(rows, 8))
    data = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(100, [1.0, 2.0])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    got = sorted((r["rank"], r.vec_id) for r in nearest_neighbours(table, table.where("vec_id = 0")).collect())
    assert len(got) == found
    if rows == 5:
        assert [i for _, i in got] == (1 + np.argsort(((vectors[1:] - vectors[0]) ** 2).sum(axis=1))).tolist()


def test_neighbours_reach_the_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 24))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [None] + [1.0] * 23), (9300, [float("nan")] * 24), (9400, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    assert {r.query_id for r in found} == {*range(0, 3000, 100), 9400}
    assert {(r.vec_id, r.score) for r in found if r.query_id == 0 and r.rank == 1} == {(9400, 0.0)}
    hits = 0
    for query in range(100, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = [r for r in found if r.query_id == query]
        assert [r.score for r in own] == pytest.approx([distance[r.vec_id] if r.vec_id < 3000 else r.score for r in own])
        hits += len({r.vec_id for r in own} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 290
    assert nearest_neighbours(table.limit(0), table).count() == 0
