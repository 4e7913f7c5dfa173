"""Toxicity scores that see through obfuscated spelling.

Words written with digits or symbols for letters, with repeated letters or with
separators between letters are read as a noisy channel: a Viterbi search through the letters
each character may stand for finds the likeliest word under a character language
model.  Letters that stand alone are split into words by the same kind of search.  The restored words are scored by terms learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.ngram_join import may_hold, shingle_set
from panelkit.llm.tables import materialise

#: Letters that a character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e",
}
#: Characters put between letters.
SEPARATORS = frozenset(".-_*~'/\\,:")
#: Log-probability of a substitution, and of a dropped separator or repeated letter.
SUBSTITUTED, DROPPED = -1.0, -0.5
#: Log-probability of a word's end among letters that stand alone.
BREAK = -3.0
#: Terms considered, and words behind the language model, at most: the best supported of all labelled documents.
TERMS, LANGUAGE_WORDS = 50_000, 50_000
#: Terms that a task counts before it passes them on.
PARTIAL_TERMS = 300_000
#: Documents a term must explain, and its least share of toxic ones.
SUPPORT, PURITY = 3, 0.8
#: A term also counts if chance would give so many toxic documents to fewer than this many terms.
BY_CHANCE = 1e-3
#: Remembered words per Python worker.
KNOWN_WORDS = 200_000

_SPACED = re.compile(r"(?<!\S)[^\w\s]*\S(?:\s+\S)+[^\w\s]*(?!\S)")
_EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”„«»…–—¡¿"
_REPEATED = re.compile(r"(.)\1{2,}", re.DOTALL)


def _readings(char: str, droppable: bool) -> list[tuple[str, float]]:
    """Letters that a character may stand for, or none, with their log-probabilities."""
    options = [(letter, SUBSTITUTED) for letter in STANDS_FOR.get(char, "")]
    if char.isalpha():
        options.append((char, 0.0))
    if droppable or char in SEPARATORS or not options:
        options.append(("", DROPPED))
    return options


@dataclass
class CharacterModel:
    """Trigram model of the letters of words, and log-probabilities of the words."""

    triples: dict[str, float]
    words: dict[str, float] = field(default_factory=dict)
    unseen: float = -12.0

    @classmethod
    def of(cls, words: dict[str, int]) -> CharacterModel:
        triples, pairs = Counter(), Counter()
        for word, count in words.items():
            letters = f"^^{word}$"
            for i in range(2, len(letters)):
                triples[letters[i - 2 : i + 1]] += count
                pairs[letters[i - 2 : i]] += count
        total = sum(words.values())
        return cls({t: math.log((n + 0.1) / (pairs[t[:2]] + 5)) for t, n in triples.items()}, {w: math.log(n / total) for w, n in words.items()})

    @cached_property
    def beginnings(self) -> set[str]:
        return {word[:n] for word in self.words for n in range(1, len(word) + 1)}

    def restore(self, written: str) -> str:
        """Likeliest word behind a spelling: Viterbi search over the last two letters."""
        best: dict[str, tuple[float, tuple]] = {"^^": (0.0, ())}
        stretched = _REPEATED.search(written)
        written = _REPEATED.sub(r"\1\1", written)
        for at, char in enumerate(written):
            options = _readings(char, bool(stretched and at and written[at - 1] == char))
            after: dict[str, tuple[float, tuple]] = {}
            for state, (score, word) in best.items():
                for letter, cost in options:
                    new = state[-1] + letter if letter else state
                    total = score + cost + (self.triples.get(state + letter, self.unseen) if letter else 0.0)
                    if new not in after or total > after[new][0]:
                        after[new] = (total, (word, letter) if letter else word)
            best = after
        link = max(((score + self.triples.get(state + "$", self.unseen), word) for state, (score, word) in best.items()), key=lambda x: x[0])[1]
        letters = []
        while link:
            link, letter = link
            letters.append(letter)
        return "".join(reversed(letters))

    def split(self, run: str) -> list[str]:
        """Likeliest words behind characters that stand alone: Viterbi search over the words' ends.

        Letters of no known word stay together.
        """
        chars, droppable = "", []
        for char, same in groupby("".join(run.lower().split())):
            n = len(list(same))
            chars += char * min(n, 2)
            droppable += [not char.isalnum(), n > 2 or not char.isalnum()][: min(n, 2)]
        best = [(0.0, 0, "")] + [(-math.inf, 0, "")] * len(chars)
        for start in range(len(chars)):
            live = {"": best[start][0] + BREAK}
            lettered = False
            for at in range(start, len(chars)):
                after: dict[str, float] = {}
                for letter, cost in _readings(chars[at], droppable[at]):
                    for beginning, score in live.items():
                        new = beginning + letter
                        if new in self.beginnings and score + cost > after.get(new, -math.inf):
                            after[new] = score + cost
                live = after
                if not live:
                    break
                lettered = lettered or chars[at].isalpha()
                for word, score in live.items():
                    if lettered and word in self.words and score + self.words[word] > best[at + 1][0]:
                        best[at + 1] = (score + self.words[word], start, word)
            if best[start][0] + self.unseen > best[start + 1][0]:
                best[start + 1] = (best[start][0] + self.unseen, start, "")
        found, rest, end = [], "", len(chars)
        while end:
            _, start, word = best[end]
            if word:
                found += [rest, word]
                rest = ""
            elif chars[start].isalnum():
                rest = chars[start] + rest
            end = start
        return [word for word in reversed([*found, rest]) if word]


def terms_of(word: str) -> list[str]:
    """Terms of a word: its beginnings of four to six letters, and the word between bars."""
    return [word[:n] for n in (4, 5, 6) if len(word) >= n] + [f"|{word}|"]


@dataclass
class ToxicityModel:
    """Terms with their share of toxic documents, the share without any, and the language model."""

    terms: dict[str, float]
    without: float
    letters: CharacterModel
    known: dict[str, frozenset[str]] = field(default_factory=dict)

    def plain(self, written: str) -> str:
        """A written word in lower case without outer punctuation, restored if it is obfuscated."""
        word = written.lower()
        core = word.strip(_EDGE)
        if word.startswith(("$", "@")) and core[:1].isalpha():
            core = word[word.index(core) - 1 :].rstrip(_EDGE)
        if (core.isalpha() and not _REPEATED.search(core)) or not any(map(str.isalpha, core)):
            return core
        return self.letters.restore(core)

    def words(self, text: str) -> set[str]:
        """Distinct written words, and the runs of characters that stand alone."""
        return set(text.split()).union(_SPACED.findall(text))

    def terms_behind(self, written: str) -> set[str]:
        """Terms of a written word, or of all words behind a run of characters that stand alone."""
        plain = [self.plain(written)] if len(written.split()) == 1 else self.letters.split(written)
        return {t for word in plain for t in terms_of(word)}

    def matched(self, text: str) -> set[str]:
        """Terms of the model in a text."""
        out: set[str] = set()
        for written in self.words(text):
            terms = self.known.get(written)
            if terms is None:
                if len(self.known) > KNOWN_WORDS:
                    self.known.clear()
                terms = self.known[written] = frozenset(t for t in self.terms_behind(written) if t in self.terms) or _NONE
            if terms is not _NONE:
                out |= terms
        return out

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic: that not all of its terms are harmless."""
        harmless = 1 - self.without
        for term in self.matched(text or ""):
            harmless *= 1 - self.terms[term]
        return 1 - harmless

    def __getstate__(self):
        return self.__dict__ | {"known": {}}


_NONE: frozenset[str] = frozenset()


def _letters_in(text: str | None) -> str:
    """Distinct written words of letters only, one per line; a space leads what stood as single letters."""
    found = set()
    for written in ToxicityModel({}, 0.0, CharacterModel({})).words(text or ""):
        parts = written.lower().split()
        word = "".join(parts).strip(_EDGE)
        if word.isalpha():
            found.add(word if len(parts) == 1 else f" {word}")
    return "\n".join(sorted(found))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic texts that hold each term, as partial counts of bounded size."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    known: dict[str, list[str]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        terms = list(counts[0].keys() | counts[1].keys())
        for k in range(0, len(terms), 50_000):
            part = terms[k : k + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([c[t] for t in part], pa.int64()) for c in counts)], ["term", "clean", "toxic"])

    for batch in batches:
        for letters, label in zip(batch.column("letters").to_pylist(), batch.column("label").to_pylist()):
            found: set[str] = set()
            for word in letters.split("\n") if letters else ():
                if word not in known:
                    # Where letters that stand alone part into words is not known yet, so only their beginnings count.
                    known[word] = terms_of(word[1:])[:-1] if word[0] == " " else terms_of(word)
                found.update(known[word])
            counts[label].update(found)
            if len(counts[0]) + len(counts[1]) > PARTIAL_TERMS:
                yield from counted()
                counts = (Counter(), Counter())
                known.clear()
    yield from counted()


def _cover(left: list[tuple[set[str], int]], able: dict[str, tuple[int, int]], purity: dict[str, float]) -> Iterator[str]:
    """Terms that explain most of the texts left, one by one; each takes its texts out of `left`.

    A term's gain only falls, so the best one is found by looking again at the top of a heap.
    """
    holding: dict[str, list[int]] = {}
    gains: Counter = Counter()
    for at, (found, times) in enumerate(left):
        for term in found:
            holding.setdefault(term, []).append(at)
            gains[term] += times
    place = {t: i for i, t in enumerate(sorted(gains, reverse=True))}
    rank = lambda t: (-gains[t] * purity[t] ** 8, -able[t][0], len(t), place[t], t)
    heap = [rank(t) for t in gains]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        term = entry[-1]
        if entry != (now := rank(term)):
            heappush(heap, now)
            continue
        if gains[term] < SUPPORT:
            break
        yield term
        for at in holding[term]:
            found, times = left[at]
            for other in found:
                gains[other] -= times
            left[at] = (set(), 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn terms and spelling from all labelled documents (label 0 or 1).

    Documents with the same word shingles count once.  Terms are chosen if too many toxic documents hold them to
    be chance, and then one by one: each time the one that explains most toxic documents
    without a term so far.  Without toxic documents every score is the share of toxic ones, or 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    copy = F.xxhash64(shingle_set("text")).alias("copy")
    marked = materialise(texts.select("id", copy).join(known, "id").groupBy("label", "copy").agg(F.min("id").alias("id")), "toxicity-labels")

    @F.arrow_udf("string")
    def letters_in(column: pa.Array) -> pa.Array:
        return pa.array([_letters_in(t) for t in column.to_pylist()], pa.string())

    # Only the distinct words of labelled texts move, and once: to their copies and labels.
    words_of = texts.select("text", copy).where(may_hold(marked, "copy")).select("copy", letters_in("text").alias("letters"))
    rows = words_of.groupBy("copy").agg(F.min("letters").alias("letters")).join(marked.select("copy", "label"), "copy")
    counts = materialise(rows.select("letters", "label").mapInArrow(_count_terms, "term string, clean bigint, toxic bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity-terms")
    words = counts.where("term like '|%'").select("term", (F.col("clean") + F.col("toxic")).alias("n")).orderBy(F.desc("n"), "term").limit(LANGUAGE_WORDS)
    letters = CharacterModel.of({term.strip("|"): n for term, n in words.collect()})
    toxic, total = marked.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    able = counts.where((F.col("toxic") >= SUPPORT) & (F.col("toxic") >= PURITY * (F.col("toxic") + F.col("clean"))))
    able = {t: (b, a) for t, a, b in able.orderBy(F.desc("toxic"), "term").limit(TERMS).collect()}
    purity = {t: (a + 0.5) / (a + b + 1) for t, (a, b) in able.items()}
    certain = math.log(max(1, counts.count()) / BY_CHANCE) / -math.log(min(max(toxic, 1) / max(total, 2), 0.99))
    chosen = {t: purity[t] for t, (n, _) in able.items() if n >= certain}
    finder = ToxicityModel(dict.fromkeys(able, 0.0), 0.0, letters)

    @F.arrow_udf("array<string>")
    def unexplained(texts: pa.Array) -> pa.Array:
        """Terms of a text that holds no chosen one; null for all others."""
        found = [finder.matched(t or "") for t in texts.to_pylist()]
        return pa.array([None if terms & chosen.keys() else sorted(terms) for terms in found], pa.list_(pa.string()))

    # Terms that are not certain are in few toxic texts each, so few texts are left however many there are.
    toxic_copies = marked.where("label = 1").select("id", "copy")
    toxic_texts = texts.where(may_hold(toxic_copies, "id")).join(toxic_copies, "id").groupBy("copy").agg(F.min("text").alias("text"))
    open_texts = toxic_texts.select(unexplained("text").alias("terms")).where("terms is not null").groupBy("terms").count().collect()
    left = [(set(terms), times) for terms, times in open_texts]
    for term in _cover(left, able, purity):
        chosen[term] = purity[term]
    unknown = sum(times for _, times in left)
    return ToxicityModel(chosen, (unknown + 0.1) / (max(total - toxic, 0) + unknown + 1) if total else 0.0, letters)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)
