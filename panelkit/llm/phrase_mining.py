"""Collocations: phrases whose words occur together far more often than alone.

Every word is the start of a suffix of up to three words that stays inside its piece of text.  Suffixes
are routed by their leading words, so that all that begin alike meet in one task, and sorted there by
multikey three-way quicksort: a pivot word splits them into smaller, equal and larger, the
equal ones go on with their next word, and how many are equal is the phrase's count.
Parts with too few suffixes to hold a frequent phrase are abandoned unsorted.

Equal suffixes of a batch travel as one with their number.  A leading word with more suffixes than
a task should hold is routed by all three words instead, and the counts of its prefixes are added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.tables import materialise
from panelkit.llm.words import hash_words, mix

#: Longest phrase in words, least count of a phrase, and phrases reported per language.
LONGEST, LEAST, REPORTED = 3, 10, 2000
#: A phrase is dropped if a longer one that holds it has at least this percentage of its count.
COVERED_PERCENT = 50
#: Suffixes of a task's group, characters read at once, and classes of leading words whose suffixes are counted.
GROUP_SUFFIXES, BATCH_CHARS, CLASSES = 500_000, 1 << 21, 1 << 20

_LOWER = bytes(c + 32 if 65 <= c < 91 else 10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))
_END = b"."  # ends a piece; no word holds it
_PIECE_END = re.compile("[.,;:!?\n\x0b\x0c\r]")


def phrase_words(texts: list[str]) -> list[bytes]:
    """The words of all pieces of the texts, each piece followed by an end."""
    return "\n".join(texts).encode().translate(_LOWER).replace(b"\n", b" . ").split(b" ")


def _words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the end among them as number 0, their hashes, and the numbers of all words in order."""
    words = pa.array([_END, *filter(None, phrase_words(texts)), _END, _END], pa.binary()).dictionary_encode()
    return words.dictionary, hash_words(words.dictionary.to_pylist(), fold_case=False)[0], words.indices.to_numpy().astype(np.int64)


def _suffixes(code: np.ndarray, names: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of up to three words, as a column of numbers each, and how often each occurs."""
    first, second = code[:-2], code[1:-1]
    third = np.where(second == 0, 0, code[2:])
    inside = first != 0
    if names > 1 << 21:  # a piece of millions of different words
        return np.unique(np.stack([first, second, third])[:, inside], axis=1, return_counts=True)
    packed, count = np.unique((first << 42 | second << 21 | third)[inside], return_counts=True)
    return np.stack([packed >> 42, packed >> 21 & 0x1FFFFF, packed & 0x1FFFFF]), count


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts by language, about BATCH_CHARS at a time; longer ones are cut where a piece ends."""
    held: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text, start = text.as_py(), 0
            while start < len(text):
                end = _PIECE_END.search(text, start + BATCH_CHARS)
                stop = end.end() if end else len(text)
                held.setdefault(lang, []).append(text[start:stop])
                size[lang] = size.get(lang, 0) + stop - start
                start = stop
                if size[lang] >= BATCH_CHARS:
                    yield lang, held.pop(lang)
                    del size[lang]
    yield from held.items()


def frequent_phrases(suffixes: np.ndarray, weight: np.ndarray, least: tuple[int, ...], end: int = 0) -> np.ndarray:
    """Phrases that begin the suffixes (one column each) often enough, by multikey three-way quicksort.

    All parts of a round are split at once, each by a pivot of its own.  Returns columns: an example's number,
    the phrase's length and its count.  `least` has the least count by length; smaller parts are abandoned.
    """
    found = [np.zeros((3, 0), np.int64)]
    rows, size, depth = np.arange(suffixes.shape[1]), np.array([suffixes.shape[1]]), np.array([0])
    enough = np.array(least)
    while len(rows):
        part = np.repeat(np.arange(len(size)), size)
        word = suffixes[depth[part], rows]
        pivot = word[np.cumsum(size) - size + size // 2]
        side = 3 * part + 1 + np.sign(word - pivot[part])  # smaller, equal, larger
        count = np.bincount(side, weights=weight[rows], minlength=3 * len(size)).astype(np.int64).reshape(-1, 3)
        keep = count >= np.maximum(enough[depth], 1)[:, None]
        keep[:, 1] &= pivot != end
        example = np.zeros(3 * len(size), np.int64)
        example[side] = rows
        equal = np.flatnonzero(keep[:, 1])
        found.append(np.stack([example[3 * equal + 1], depth[equal] + 1, count[equal, 1]]))
        depth = np.stack([depth, depth + 1, depth], axis=1).ravel()
        keep = keep.ravel() & (depth < len(suffixes))
        rows, side = rows[keep[side]], side[keep[side]]
        order = np.argsort(side, kind="stable")
        rows, size = rows[order], np.bincount(side, minlength=len(keep))[keep]
        depth = depth[keep]
    return np.concatenate(found, axis=1)


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to three words with at least LEAST occurrences (lang, words, phrase, f), and all words per language (lang, n)."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))

    def of_class(lang: str, hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes ^ hash_words([lang.encode() + b"."], fold_case=False)[0][:1]) % np.uint64(CLASSES)).astype(np.int64)

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for lang, part in _batches(batches):
            names, hashes, code = _words(part)
            count = np.bincount(code, minlength=len(names))[1:]  # without ends
            total[lang] = total.get(lang, 0) + np.bincount(of_class(lang, hashes[1:]), weights=count, minlength=CLASSES).astype(np.int64)
        for lang, sums in total.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(sums[used])], ["lang", "class", "n"])

    classes = materialise(texts.mapInArrow(count_classes, "lang string, class bigint, n bigint").groupBy("lang", "class").agg(F.sum("n").alias("n")), "leading-words")
    totals = materialise(classes.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    groups = max(1, -(-(totals.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES))
    # One byte per class, whatever the number of words: 1 may hold frequent words, 2 has more suffixes than a group should hold.
    kind = F.when(F.col("n") > GROUP_SUFFIXES, 2).otherwise(1)
    of_classes = classes.where(F.col("n") >= LEAST).groupBy("class").agg(F.max(kind).alias("kind")).toArrow()
    kinds = np.zeros(CLASSES, np.int8)
    kinds[of_classes["class"].to_numpy()] = of_classes["kind"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(kinds)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _batches(batches):
            names, hashes, code = _words(part)
            of_word = shared.value[of_class(lang, hashes)]
            suffixes, count = _suffixes(np.where(of_word[code] > 0, code, 0), len(names))  # a rare word ends all phrases
            if not len(count):
                continue
            split = of_word[suffixes[0]] == 2
            key = hashes[suffixes[0]]
            whole = mix(mix(key + hashes[suffixes[1]]) + hashes[suffixes[2]])
            group = (mix(np.where(split, whole, key)) % np.uint64(groups)).astype(np.int64) * 2 + split
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
            rows = []
            for own in np.split(order, cuts[1:-1]):
                used, code = np.unique(suffixes[:, own], return_inverse=True)
                rows.append((lang, int(group[own[0]]), b" ".join(names.take(pa.array(used)).to_pylist()), code.astype(np.int32).tobytes(), count[own].astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), *[pa.binary()] * 3))], ["lang", "part", "names", "suffixes", "times"])

    def sort(rows: pa.Table) -> pa.Table:
        lists = [[_END], *(names.as_py().split(b" ") for names in rows["names"])]
        words = pa.array([word for names in lists for word in names]).dictionary_encode()
        number, first = words.indices.to_numpy(), np.cumsum([len(names) for names in lists])
        suffixes = np.concatenate([number[a:][np.frombuffer(s.as_py(), np.int32).reshape(LONGEST, -1)] for a, s in zip(first, rows["suffixes"])], axis=1)
        weight = np.concatenate([np.frombuffer(t.as_py(), np.int32) for t in rows["times"]]).astype(np.int64)
        # The prefixes of a split word are counted in several groups, so none may be abandoned here.
        least = (1,) * (LONGEST - 1) + (LEAST,) if rows["part"][0].as_py() % 2 else (LEAST,) * LONGEST
        example, size, count = frequent_phrases(suffixes, weight, least)
        names = [words.dictionary.take(pa.array(s[example])).to_pylist() for s in suffixes]
        phrases = [b" ".join(parts[:n]).decode() for n, *parts in zip(size.tolist(), *names)]
        return pa.table([pa.array([rows["lang"][0].as_py()] * len(phrases), pa.string()), pa.array(size, pa.int32()), pa.array(phrases, pa.string()), pa.array(count)], names=["lang", "words", "phrase", "f"])

    routed = texts.mapInArrow(route, "lang string, part bigint, names binary, suffixes binary, times binary")
    partial = routed.groupBy("lang", "part").applyInArrow(sort, "lang string, words int, phrase string, f bigint")
    counts = partial.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= LEAST)
    return materialise(counts, "phrases"), totals


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", reported: int = REPORTED) -> DataFrame:
    """The strongest collocations of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two or three words is cut in two so that the parts explain it best: of all cuts
    the least a² / (l * r) counts, in millionths, where a, l and r count the phrase and its parts.  Phrases mostly seen inside
    a longer one are dropped.  Ties go to the more frequent phrase, then to byte order.  A null language counts
    as `und`, a null text as empty; repeated rows all count.  Texts without frequent phrases give no rows.
    """
    counts, totals = count_phrases(docs, text_col, lang_col)
    candidates = counts.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))

    def words(first: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice("w", first, size), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", words(1, F.col("k")).alias("left"), words(F.col("k") + 1, F.size("w")).alias("right"))
    known = counts.select("lang", "phrase", "f")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", (F.lit(1_000_000).cast("decimal(7,0)") * whole("a") * whole("a")).cast("decimal(38,0)"), (whole("l") * whole("r")).cast("decimal(38,0)"))
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("best"))
    inner = candidates.where(F.size("w") == LONGEST).select("lang", F.explode(F.array(words(1, 2), words(2, 2))).alias("phrase"), F.col("a").alias("longer"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "best.l", "best.r", "n", "best.score")
