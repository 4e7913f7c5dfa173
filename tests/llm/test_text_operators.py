"""Operators on texts against plain definitions, exact round trips and held-out labels.

All texts, labels and credentials here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkit.llm import byte_bpe, fingerprint, license_scan, packing, quality, secret_scan, toxicity
from panelkit.llm.tables import fold, read_table, tokenizer_file
from tests.conftest import data_root

ODD = [None, "", " ", "a", "\n\n  x  \n", "naïve 日本 😀 text", "word " * 30_000, "a" * 50_000, "\x1c\x85   end ", "<|endoftext|>"]


def frame(spark, texts, extra="other"):
    """Documents with a repeated row, a null id and a column whose name an operator might use."""
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {extra} string")


def folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_byte_bpe_equals_tiktoken_and_round_trips(spark):
    bpe = byte_bpe.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    draw = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "日本", "1", "'ll", "!!", "===", "\r\n", "x" * 40]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)] + ODD
    got = frame(spark, texts, "ids").withColumn("ids", byte_bpe.encode("text")).withColumn("back", byte_bpe.decode("ids")).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()


def test_license_notices_are_found_with_small_edits(spark):
    notice = license_scan.NOTICES["MIT-text"]
    texts = [f"start {notice} end", notice.replace("without restriction", "without any restriction"), "the license of " * 50, "Licensed under CC BY-NC 4.0.", *ODD]
    got = {r.doc_id: [n.name for n in r.found] for r in frame(spark, texts, "found").withColumn("found", license_scan.license_notices("text")).collect()}
    assert [got[i] for i in range(4)] == [["MIT-text"], ["MIT-text"], [], ["CC-BY-NC-4.0"]]
    assert not any(got[i] for i in range(4, len(texts)))


def test_common_license_notices_are_named():
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    want = {
        "Licensed under the MIT License": ["MIT"], "Released under the MIT License": ["MIT"], "// SPDX-License-Identifier: MIT": ["MIT"],
        gpl.format("General", "3"): ["GPL-3.0"], gpl.format("General", "2"): ["GPL-2.0"], gpl.format("Affero General", "3"): ["AGPL-3.0"],
        gpl.format("Lesser General", "2.1"): ["LGPL-2.1"], gpl.format("Lesser General", "3"): ["LGPL-3.0"],
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"], "SPDX-License-Identifier: LGPL-3.0-only": ["LGPL-3.0"],
        "Licensed under the Apache License, Version 2.0 (the \"License\")": ["Apache-2.0"], "Licensed under the Apache License, Version 1.1": [],
        "Use of this source code is governed by a BSD-style license": ["BSD"], "Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "under the license": [], "The MIT library is open": [],
    }
    templates = license_scan.templates_of(license_scan.NOTICES)
    assert {text: [n[0] for n in license_scan.find_notices(text, templates)] for text in want} == want


def test_permissive_and_public_domain_texts_are_told_apart():
    terms = license_scan._BSD_TERMS.replace("1.", "*").replace("2.", "*")
    disclaimer = license_scan._BSD_DISCLAIMER.upper().replace("THE COPYRIGHT HOLDERS", "THE REGENTS")
    third = license_scan._BSD_NAMES.replace("[", "").replace("]", "")
    want = {
        terms + disclaimer: {"BSD-text", "BSD-2-Clause-text"}, terms + third + disclaimer: {"BSD-text", "BSD-3-Clause-text"},
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it": {"Unlicense"},
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": {"BSL-1.0"},
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at": {"EPL-2.0"},
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.": {"CC0-1.0"},
        license_scan.NOTICES["Zlib-text"].replace("the authors", "the contributors"): {"Zlib-text"},
        "This software was released to the public as free software by the author": set(),
    }
    templates = license_scan.templates_of(license_scan.NOTICES)
    assert {text: {n[0] for n in license_scan.find_notices(text, templates)} for text in want} == want


def test_every_copy_of_a_license_notice_is_found():
    text = "Released under the MIT License. " * 3 + "some code " * 40 + "Licensed under CC BY 4.0. Released under the MIT License " + (license_scan.NOTICES["MIT-text"] + " ") * 2
    found = license_scan.find_notices(text, license_scan.templates_of(license_scan.NOTICES))
    size = len(license_scan.license_words(license_scan.NOTICES["MIT-text"]))
    want = [("MIT", 0, 4), ("MIT", 5, 9), ("MIT", 10, 14), ("CC-BY-4.0", 95, 100), ("MIT", 101, 105), ("MIT-text", 106, 105 + size), ("MIT-text", 106 + size, 105 + 2 * size)]
    assert [(name, first, last) for name, _, first, last in found] == want


def test_alignment_keeps_order_and_equal_words():
    draw = random.Random(5)
    for _ in range(300):
        a, b = ([draw.choice([b"a", b"b", b"c", b"d", b"e"]) for _ in range(draw.randrange(12))] for _ in range(2))
        pairs = license_scan.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p < r and q < s for (p, q), (r, s) in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_classifiers_on_held_out_labels(spark, name):
    docs, labels = (read_table(spark, folder(name), t) for t in ("documents", "labels"))
    good = quality.fit_quality(docs, labels.where(fold() != 0))
    toxic = toxicity.fit_toxicity(docs, labels.where(fold() != 0))
    scored = docs.where(fold() == 0).select("doc_id", quality.quality_score("text", good).alias("good"), toxicity.toxicity_score("text", toxic).alias("bad"))
    rows = scored.join(labels.where("quality is not null and toxic is not null"), "doc_id").collect()
    assert np.mean([(r.good >= 0.3) == (r.quality == 1) for r in rows]) > 0.95
    assert np.mean([(r.bad >= 0.5) == (r.toxic == 1) for r in rows]) > 0.95
    odd = frame(spark, ODD, "score").select(quality.quality_score("text", good).alias("a"), toxicity.toxicity_score("text", toxic).alias("b")).collect()
    assert all(0 <= x <= 1 for r in odd for x in r)
    assert [toxic.plain(w) for w in ("1d10t", "i.d.i.o.t", "idiiiooot", "cl0wn!!", "plain,")] == ["idiot", "idiot", "idiot", "clown", "plain"]


def test_toxic_words_in_spaced_or_stretched_spelling():
    # Made-up texts with deliberately distorted spelling.
    letters = toxicity.CharacterModel.of({"you": 500, "are": 500, "a": 900, "an": 300, "as": 400, "clown": 3, "idiot": 3, "stupid": 3, "ass": 2, "plain": 50, "s": 5})
    model = toxicity.ToxicityModel({"|clown|": 0.9, "|idiot|": 0.9, "|ass|": 0.9}, 0.0, letters)
    toxic = ["you are a c l o w n", "s t u p i d i d i o t", "an a s s!", "c  l  0  w  n", "c - l - o - w - n", "i d i i i i o t", "cl" + "o" * 60 + "wn", "i" + "." * 50 + "diot"]
    assert [model.score(t) > 0.5 for t in toxic] == [True] * len(toxic)
    assert [model.score(t) for t in ("you are a plain", "4 5 5", "a b c", "- a - " * 20_000, "x y " * 20_000)] == [0.0] * 5
    assert letters.split("a n i d i o t") == ["an", "idiot"]


def test_documents_with_a_shared_passage_all_count_for_toxicity(spark):
    # Made-up documents: a long passage that all share, and a few words of their own.
    shared = " ".join(f"word{i}" for i in range(3000))
    rows = [(i, f"{shared} number{i} {'clown' if i % 2 else 'guest'}", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert model.score("a clown") > 0.5 > model.score("a guest")


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up documents: the toxic ones are the last in the order of hashed ids.
    order = [r.id for r in spark.range(21_000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, f"guest number{i} {'clown' if at >= 20_950 else 'hello'}", int(at >= 20_950)) for at, i in enumerate(order)]
    docs = spark.createDataFrame([*rows, *rows[-5:]], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert model.score("a clown") > 0.5 > model.score("a guest")
    assert model.terms["|clown|"] == pytest.approx(50.5 / 51)  # copies count once


def test_classifiers_without_labels(spark):
    docs, none = frame(spark, ODD), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    scores = docs.select(quality.quality_score("text", quality.fit_quality(docs, none)).alias("a"), toxicity.toxicity_score("text", toxicity.fit_toxicity(docs, none)).alias("b"))
    assert {tuple(r) for r in scores.collect()} == {(0.5, 0.0)}


def test_isotonic_curve_rises():
    assert quality.isotonic(np.array([1.0, 3, 2, 4]), np.ones(4)).tolist() == [1, 2.5, 2.5, 4]


def test_packing_places_every_token_once(spark):
    texts = [*ODD, *("some words " * n for n in range(1, 900, 7))]
    docs = frame(spark, texts, "tokens").coalesce(1)
    rows = packing.pack_documents(docs).collect()
    tokenizer = Tokenizer.from_buffer(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,)) for r in docs.where("doc_id > 0").collect())
    pieces: dict = {}
    for r in sorted((r for r in rows if r.doc_id), key=lambda r: (r.doc_id, r.piece)):
        ids = pieces.setdefault(r.doc_id, [])
        assert r.start == len(ids)
        ids += np.frombuffer(r.tokens, "<u4").tolist()
    assert Counter((i, tuple(ids)) for i, ids in pieces.items()) == want
    places: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096 and len(places) <= math.ceil(sum(places.values()) / 4096 * 1.02) + 1


def test_word_tokens_equal_those_of_whole_texts():
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    letters, pick = "aB É\nñßçÀ's.,;!?0İΣσς\x1c\x85\xa0e\u0301ЙйЁё-ÿŸ😀ıſ<|>", random.Random(3)
    texts = ["".join(pick.choices(letters, k=pick.randrange(30))) for _ in range(5000)]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(t, "<u4").tolist() for t in packing.word_tokens(texts, vocabulary)] == want


def test_two_small_items_replace_a_looser_one():
    assert sorted(map(sorted, packing.best_two_fit([6, 3, 2, 2], 10))) == [[0, 2, 3], [1]]


def test_fingerprints(spark):
    text = "First sentence here. " * 3 + "\n" + ". ".join(f"part {i} of the text" for i in range(60))
    edited = text.replace("part 30 of", "part XX of")
    a, b = map(fingerprint.merkle_fingerprint, (text, edited))
    assert fingerprint.compare_fingerprints(a, a) == 1 > fingerprint.compare_fingerprints(a, b) > 0.9
    assert len(fingerprint.edited_paragraphs(a, b)) == 1 and not fingerprint.edited_paragraphs(a, a)
    rows = frame(spark, ODD, "print").withColumn("print", fingerprint.fingerprint("text")).collect()
    assert len({r.print for r in rows}) == len({r.text or "" for r in rows})


def base_secrets(text):
    kinds = {
        "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
        "hex": (r"[0-9a-f]+", 0, 0, 24),
    }
    found = []
    for rank, (kind, (pattern, flags, group, least)) in enumerate(kinds.items()):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return ",".join(x for _, _, x in sorted(found))


def test_secrets_and_redaction(spark):
    # Made-up credentials.
    made_up = ["😀 Token: 'abc123456' password=x AKIA" + "ABCD1234" * 3, "token = zz1 " * 700 + "deadbeef" * 4, "key Zq8Lw0PxT4vNs7Rb2MkYh9Uc here", *ODD]
    text = F.coalesce("text", F.lit(""))
    docs = frame(spark, made_up, "base").union(read_table(spark, folder(), "documents").select("doc_id", "text", "lang"))
    found = docs.select("text", secret_scan.base_secrets(text).alias("base"), secret_scan.random_strings(text).alias("random"))
    rows = found.select("text", secret_scan.describe("base").alias("known"), secret_scan.find_secrets("base", "random").alias("all")).select(
        "*", secret_scan.describe("all").alias("spans"), secret_scan.redact("text", "all").alias("clean")).collect()
    for r in rows:
        assert r.known == base_secrets(r.text)
        assert set(filter(None, r.known.split(","))) <= set(r.spans.split(","))
        assert r.spans or r.clean == r.text
    assert next(r.clean for r in rows if r.text and r.text.startswith("key Z")) == "key [secret] here"


def test_random_letters_are_secrets_and_identifiers_are_not(spark):
    # Made-up keys.
    draw = random.Random(4)
    lower, mixed = "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = {n: ["".join(draw.choices(letters, k=24)) for _ in range(500)] for n, letters in (("lower", lower), ("upper", lower.upper()), ("mixed", mixed))}
    names = [
        "getHTTPSConnectionFactory", "AbstractApplicationContextProvider", "Rechtsschutzversicherungsgesellschaften", "DEFAULT_CONNECTION_TIMEOUT_MS",
        "path/to/some/source/folder", "internationalization", "anticonstitutionnellement", "state-of-the-art-technology", "------------------------x", "eMailAddressOfTheCustomer",
    ]
    rows = [(kind, v) for kind, values in {**keys, "name": names}.items() for v in values]
    got = spark.createDataFrame(rows, "kind string, v string").select("kind", "v", (F.size(secret_scan.random_strings("v")) > 0).alias("found")).collect()
    assert [r.v for r in got if r.kind == "name" and r.found] == []
    share = {kind: np.mean([r.found for r in got if r.kind == kind]) for kind in keys}
    assert share["mixed"] > 0.98 and share["lower"] > 0.85 and share["upper"] > 0.85, share


def test_window_entropy_equals_its_definition(spark):
    draw = random.Random(2)
    values = ["".join(draw.choices("abc123XYZ", k=n)) for n in (20, 21, 35, 80, 259, 260, 1000)]
    entropy = lambda w: -sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())
    for r in spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.window_entropy(F.col("v")).alias("e")).collect():
        assert r.e == pytest.approx(max(entropy(r.v[i : i + 20]) for i in range(len(r.v) - 19)))


def test_very_long_strings_are_scanned_whole(spark):
    draw = random.Random(5)
    key = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30))  # made up
    values = {"path": "ab1/" * 100_000, "image": "data:image/png;base64," + "".join(draw.choices("ABCDEFabcdef0123456789+/", k=300_000)), "end": "x0" * 5000 + key}
    got = spark.createDataFrame(list(values.items()), "kind string, text string").select("kind", secret_scan.describe(secret_scan.random_strings("text")).alias("spans")).collect()
    assert {r.kind: r.spans for r in got} == {"path": "", "image": "entropy:22:300022", "end": f"entropy:0:{10_030}"}
