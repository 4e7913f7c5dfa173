"""Rules and counts over the whole corpus against plain definitions.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from panelkit.llm import phrase_mining, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def test_statistics_of_documents_and_lines_shared_by_a_host(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t", "x", "naïve 日本 | # é\x0b<b>\x1c a\n\na\na", "one two three four five six seven eight " * 3, "long " * 30_000, "a" * 300_000]
    texts += ["\n".join(" ".join(draw.choices("abcABC", k=draw.randrange(12))) for _ in range(draw.randrange(1, 9))) for _ in range(80)]
    menu = "\n".join(f"{name}s 2024 | About {name} | Contact" for name in ("Home", "News", "Work", "Help"))
    story = lambda n: " ".join(f"{'abcdefghijklmnopqrstuvwxyz'[n]}{k}" for k in range(60))
    hosts = {"shop": [f"{menu}\n{story(i)[:24]}" for i in range(12)] + [f"{menu}\n{story(i)}" for i in range(20, 25)],  # mostly menu; mostly story
             "copies": [f"{story(0)}\n{story(1)}"] * 30, None: [f"{menu}\n{story(7)[:24]}"]}
    rows = [(i, t, "mixed") for i, t in enumerate(texts)] + [(1000 + i, t, host) for i, (host, t) in enumerate((h, t) for h, ts in hosts.items() for t in ts)]
    docs = spark.createDataFrame([(*r, "other") for r in [*rows, (None, None, None)]], "doc_id bigint, text string, source string, lines string")
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    assert len(got) == len(rows) + 1
    for i, text, host in rows:
        figures = statistics(text or "")
        assert tuple(got[i][name] for name in quality_rules.STATISTICS) == figures, (text or "")[:60]
        assert got[i].base_failed == (figures[0] < 20 or 100 * figures[4] > 30 * figures[0])
    kept = {host: [got[i].kept for i, _, h in rows if h == host] for host in hosts}
    assert kept == {"shop": [False] * 12 + [True] * 5, "copies": [True] * 30, None: [not got[rows[-1][0]].base_failed]}
    assert quality_rules.quality_rules(docs.limit(0)).collect() == []


def test_what_is_left_of_a_document_is_judged_by_all_statistics(spark):
    draw = random.Random(5)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(3, 8))) for _ in range(n))
    banner = "*** $$$ ### Sale ### $$$ ***"
    texts = {
        "prose": (prose(60), True),
        "symbols": (" ".join(f"{w}***" for w in prose(60).split()), False),
        "initials": (" ".join(draw.choices("abcdefghijkl", k=60)), False),
        "chains": (" ".join(prose(4).replace(" ", "-") for _ in range(30)), False),
        "echo": ("\n".join([prose(30), prose(30), *["so it goes"] * 5]), False),
        "few left": (f"{banner}\n{prose(15)}", False),
    }
    rows = [(name, text, "one") for name, (text, _) in texts.items()] + [(f"shop {i}", f"{banner}\n{prose(25)}\n***\n{banner.lower()}", "one") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    result = quality_rules.quality_rules(docs)
    got = {r.doc_id: r for r in result.collect()}
    assert not any(r.base_failed for r in got.values())
    assert {name: got[name].kept for name in texts} == {name: kept for name, (_, kept) in texts.items()}
    # The banner has many symbols, but every page shows it, so it is no fault of the page.
    assert all(got[f"shop {i}"].kept and got[f"shop {i}"].boilerplate_lines == [0, 3] for i in range(12))
    left = result.join(docs, "doc_id").select("doc_id", quality_rules.without_lines("text", "boilerplate_lines").alias("left"))
    plain = {name: "\n".join(line for line in text.split("\n") if line.lower() != banner.lower()) for name, text, _ in rows}
    assert {r.doc_id: r.left for r in left.collect()} == plain


def phrases(rows, reported=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            longer = [q for q in f if len(q) == 3 and len(p) == 2 and f[q] >= 10 and p in (q[:2], q[1:])]
            if len(p) > 1 and a >= 10 and not any(100 * f[q] >= 50 * a for q in longer):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:reported])]
    return sorted(out)


@pytest.mark.parametrize("group", [1_000_000, 300])
def test_phrases_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(phrase_mining, "GROUP_SUFFIXES", group)  # small groups split the common words
    draw = random.Random(3)
    names = ["the", "THE", "of", "é", "日", "a\x1cb", "x\x85", "|", "und", "q"]
    texts = ["".join(draw.choice(names) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\x0b", "!"]) for _ in range(draw.randrange(60))) for _ in range(200)]
    rows = [(draw.choice(["en", "en", "fr", None, ""]), t) for t in [*texts, None, "", " . ", "one", "of the " * 5000, "New York City. " * 40]]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id bigint, lang string, text string, n int")
    assert sorted(map(tuple, phrase_mining.mine_phrases(docs).collect())) == phrases(rows)
    assert phrase_mining.mine_phrases(docs.limit(0)).collect() == []
