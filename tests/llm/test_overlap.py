"""Operators that compare texts, against plain versions of the same definitions."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np

from courtline.llm.decontaminate import benchmark_passages
from courtline.llm.links import component_ids
from courtline.llm.repeated_passages import without_repeated_passages
from courtline.llm.similar_documents import similar_documents
from courtline.llm.suffix_sort import sorted_windows


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component_id for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}}


def test_similar_documents_match_all_pairs(documents, no_documents, corpus):
    sets = {}
    for i, text in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert similar_documents(no_documents).count() == 0


def test_sorted_windows():
    random = np.random.default_rng(3)
    base = random.integers(0, 3, 300).astype(np.uint8)
    data = np.concatenate([np.where(random.random(300) < 0.02, 9, base).astype(np.uint8) for _ in range(20)])
    starts = random.permutation(len(data) - 50)
    order, new = sorted_windows(data, starts, 50)
    windows = [data[s : s + 50].tobytes() for s in starts[order]]
    assert windows == sorted(windows)
    assert new.tolist() == [True] + [a != b for a, b in zip(windows, windows[1:])]


def test_repeated_passages_match_a_scan(documents, no_documents, corpus):
    first, want = {}, {}
    for i, text in corpus:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        want[i] = len(raw), [m.span() for m in re.finditer(b"\1+", gone)], bytes(b for b, g in zip(raw, gone) if not g)
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in without_repeated_passages(documents).collect()}
    assert got == want
    assert without_repeated_passages(no_documents).count() == 0


def test_benchmark_passages_match_a_scan(spark, documents, no_documents, corpus):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    long_text = next(t for _, t in corpus[12:] if len(split(t)) > 80)
    words = split(long_text)
    items = [(1, " ".join(words[20:45]).upper()), (2, " ".join(words[5:9])), (10, "never seen at all in any of these made up texts"), (3, None), (None, "word word"), (4, "...")]
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for k in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    want = {}
    for i, text in corpus:
        own, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])] - {None}
        want[i] = len(own), len(hit), sorted(found)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_passages(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
    assert all(sum(s.end_word - s.first_word for s in r.spans) == r.n_hit for r in rows)
    assert benchmark_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_passages(no_documents, benchmark).count() == 0
