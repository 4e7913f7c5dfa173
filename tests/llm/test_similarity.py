"""Similarity joins against brute force, and the corpus pipeline.

All texts and vectors written here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from panelkit.llm.components import connected_components, thin_links
from panelkit.llm import ngram_join as ngram_join_module
from panelkit.llm.ngram_join import ngram_join
from panelkit.llm.pivot_index import near_duplicate_vectors
from panelkit.llm.tables import read_table
from tests.conftest import data_root

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i, s in sets.items() if s]
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
             if 4 * min(len(sets[a]), len(sets[b])) >= 3 * max(len(sets[a]), len(sets[b])) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(sets, links).items()}


def test_ngram_join_equals_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", "one", "One ", "a b c d", "long " * 20_000]
    for _ in range(60):  # short texts near the threshold, with copies
        words = [draw.choice("abcdefghijkl") for _ in range(draw.randrange(4, 60))]
        for _ in range(3):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = draw.choice("xyz")
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in [*rows, rows[7], (None, "no id")]], "doc_id bigint, text string, n_shingles int")
    got = ngram_join(docs).collect()
    want = brute_force(rows)
    assert len(got) == len(rows) + 2
    assert all((r.n_shingles, r.component_id) == want[r.doc_id] for r in got if r.doc_id is not None)
    assert ngram_join(docs.limit(0)).collect() == []


def test_groups_of_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join_module, "BLOCK_ROWS", 7)
    monkeypatch.setattr(ngram_join_module, "BLOCK_SHINGLES", 300)
    draw = random.Random(8)
    texts = []
    for base in ([draw.choice("abcdefghijklmnop") for _ in range(n)] for n in (40, 60, 90)):
        texts += [" ".join([*base[: draw.randrange(25, len(base) + 1)], f"w{i}", f"v{i}"]) for i in range(60)]  # near copies of several lengths
    rows = list(enumerate(texts))
    got = ngram_join(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    vectors = [(c + draw.normal(size=16) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.2)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + vectors[:9])]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, vectors[0], None), (1004, [], 0), (1005, [1.0, None], 0)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v, _ in rows}
    links = [(a, b) for a, _, x in rows for b, _, y in rows if a > b and x == y and unit[a] @ unit[b] >= 0.98]
    found = sum(got[i].n_links for i in unit)
    assert 0.9 * 2 * len(links) <= found <= 2 * len(links)
    want = components(unit, links)
    assert np.mean([got[i].component_id == c for i, c in want.items()]) > 0.9
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)


def test_components_of_long_paths_and_stars(spark):
    draw = random.Random(9)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = components({n for pair in links for n in pair}, links)
    assert all(got.get(n, n) == c for n, c in want.items())


def test_dense_groups_are_thinned_out(spark):
    links = [(b, a) for low, high in ((0, 60), (100, 103)) for a in range(low, high) for b in range(a + 1, high)]
    thin = thin_links(spark.createDataFrame(links, "node bigint, low bigint")).collect()
    assert sorted(map(tuple, thin)) == [(i, 0) for i in range(1, 60)] + [(101, 100), (102, 100)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pipeline_keeps_clean_documents(spark, name):
    folder = os.path.join(data_root(), name)
    docs = read_table(spark, folder, "documents")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    labels = [r for r in read_table(spark, folder, "labels").join(docs, "doc_id").collect() if r.quality is not None and r.toxic is not None]
    junk = [r.doc_id in ids for r in labels if r.quality == 0 or r.toxic == 1]
    assert np.mean(junk) < 0.15
    copies = {r.doc_id for r in ngram_join(docs).where("component_id <> doc_id").collect()}
    clean = [r.doc_id in ids for r in labels if r.quality == 1 and r.toxic == 0 and r.doc_id not in copies]
    assert np.mean(clean) > 0.95


def test_stages_return_the_columns_they_got(spark):
    folder = os.path.join(data_root(), "odd")
    docs = read_table(spark, folder, "documents").limit(50)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
