"""Quality rules: statistics of single documents, and lines that many documents of a host share.

Menus, footers and notices repeat across the pages of a host.  Lines are normalised and hashed,
the distinct documents of the host that hold each line are counted, and lines above the limit
are removed.  A document that loses most of its words this way is rejected, and so is one whose
remaining lines have too few words, words of unusual length, too many symbols or too many repeated lines.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.tables import materialise
from panelkit.llm.words import hash_words, mix, slices

#: A text needs so many words, and at most this share in repeated windows of so many words.
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 20, 30, 8
#: A line is boilerplate from so many documents of its host on, or this share of them if that is more.
LINE_DOCUMENTS, LINE_SHARE = 10, 0.001
#: A document is depleted if fewer than this percentage of its words are left.
LEAST_LEFT_PERCENT = 50
#: Mean length of words in running text.
SHORTEST_MEAN, LONGEST_MEAN = 2, 12
#: Symbols for every hundred words, and lines in a hundred that repeat an earlier one, at most.
MOST_SYMBOLS_PERCENT, MOST_DUP_LINES_PERCENT = 30, 50

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_OTHER = re.compile(r"[\W_]+")
_DIGITS = re.compile(r"\d+")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Figures of single lines; those of a text are their sums.
LINE_FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines")


def normal_line(line: str) -> str:
    """A line as it is compared: lower case, numbers as 0, and one space for anything between words."""
    return _OTHER.sub(" ", _DIGITS.sub("0", line.lower())).strip()


def _repeated_words(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each text inside windows that occur twice or more in it."""
    count = len(words) - WINDOW + 1
    starts = np.concatenate([[0], ends[:-1]])
    if count < 1:
        return np.zeros(len(ends), dtype=np.int64)
    text = np.repeat(np.arange(len(ends)), ends - starts)
    window = np.zeros(count, dtype=np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    window = mix(window) ^ mix(text[:count].astype(np.uint64))
    inside = text[:count] == text[WINDOW - 1 :]
    order = np.argsort(window, kind="stable")
    order = order[inside[order]]
    same = window[order[1:]] == window[order[:-1]]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    change = np.bincount(repeated, minlength=len(words) + 1)[: len(words) + 1] - np.bincount(repeated + WINDOW, minlength=len(words) + 1)[: len(words) + 1]
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[ends] - covered[starts]


def _lines(text: bytes) -> list[tuple[str, int, tuple[int, ...]]]:
    """Lines with a word: as they are compared, their places in the text, and their LINE_FIGURES."""
    found, seen = [], set()
    for place, line in enumerate(text.split(b"\n")):
        if solid := line.translate(None, _SPACES):
            symbols = len(solid) - len(solid.translate(None, _SYMBOLS))
            found.append((normal_line(line.decode()), place, (len(line.split()), len(solid.decode()), symbols, int(line in seen), 1)))
            seen.add(line)
    return found


def document_lines(text: Column | str) -> Column:
    """Figures of a text, a digest of it, and its lines as hashes with their places and figures.

    Lines without letters or digits count in the figures of the text, but are not listed.
    """
    totals = [*LINE_FIGURES, "n_repeat_words"]
    listed = ["place", *LINE_FIGURES]

    @F.arrow_udf(", ".join([*(f"{name} bigint" for name in totals), "digest bigint, line array<bigint>", *(f"line_{name} array<int>" for name in listed)]))
    def read(texts: pa.Array) -> pa.Array:
        figures, repeated, digests, hashes, sizes, lines = [], [], [], [], [], []
        for part in slices(texts):
            words, ends, _ = hash_words(part, fold_case=False)
            repeated.append(_repeated_words(words, ends))
            digests.append(_text_hashes(part))
            for text in part:
                found = _lines(text)
                figures.append([sum(column) for column in zip(*(f for _, _, f in found))] or [0] * len(LINE_FIGURES))
                kept = [(key, place, *f) for key, place, f in found if key]
                sizes.append(len(kept))
                lines += [row[1:] for row in kept]
                hashes.append(_text_hashes([row[0].encode() for row in kept]))
        none = np.zeros(0, np.int64)
        offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
        nested = [pa.ListArray.from_arrays(offsets, pa.array(c, pa.int32())) for c in np.array(lines, np.int32).reshape(-1, len(listed)).T]
        columns = [*(pa.array(c) for c in np.array(figures, np.int64).reshape(-1, len(LINE_FIGURES)).T), pa.array(np.concatenate([*repeated, none]).astype(np.int64)),
                   pa.array(np.concatenate([*digests, none])), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*hashes, none]))), *nested]
        return pa.StructArray.from_arrays(columns, [*totals, "digest", "line", *(f"line_{name}" for name in listed)])

    return read(text)


def without_lines(text: Column | str, places: Column | str) -> Column:
    """A text without the lines at the given places, counted from 0."""
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda _, place: ~F.array_contains(places, place)), "\n")


def _text_hashes(texts: list[bytes]) -> np.ndarray:
    """64-bit hash of each whole text."""
    return np.array([int.from_bytes(blake2b(t, digest_size=8).digest(), "little", signed=True) for t in texts], dtype=np.int64)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns id_col, the figures named in STATISTICS, n_boilerplate (words in lines above the limit of the host),
    base_failed (too few words, or too many repeated), kept, and boilerplate_lines: the places of those lines,
    which `without_lines` removes.  Copies of a text count as one document of their host.
    Rows without a host share one.  A null or empty text has no words and fails.
    """
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), document_lines(text_col).alias("d"))
    rows = materialise(read.select("row", "id", F.xxhash64(F.coalesce("host", F.lit("")), F.col("host").isNull()).alias("host"), "d.*"), "document-lines")
    texts = materialise(rows.select("host", "digest", F.array_distinct("line").alias("lines")).dropDuplicates(["host", "digest"]).select("host", "lines"), "distinct-texts")
    limits = texts.groupBy("host").agg(F.greatest(F.lit(LINE_DOCUMENTS), F.ceil(F.count("*") * LINE_SHARE)).alias("limit"))
    counts = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") >= LINE_DOCUMENTS)
    common = materialise(counts.join(limits, "host").where("documents >= limit").select("host", "line"), "common-lines")
    listed = ["line", "line_place", *(f"line_{name}" for name in LINE_FIGURES)]
    held = rows.select("row", "host", F.explode(F.arrays_zip(*listed)).alias("l")).select("row", "host", "l.*")
    cut = [F.sum(f"line_{name}").alias(f"cut_{name}") for name in LINE_FIGURES]
    removed = materialise(held.join(common, ["host", "line"]).groupBy("row").agg(*cut, F.array_sort(F.collect_list("line_place")).alias("boilerplate_lines")), "removed-lines")
    judged = rows.drop(*listed).join(removed, "row", "left").fillna(0, [f"cut_{name}" for name in LINE_FIGURES])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    words, chars, symbols, dup_lines, lines = (F.col(name) - F.col(f"cut_{name}") for name in LINE_FIGURES)
    fluent = (words >= LEAST_WORDS) & chars.between(SHORTEST_MEAN * words, LONGEST_MEAN * words)
    clean = (100 * symbols <= MOST_SYMBOLS_PERCENT * words) & (100 * dup_lines <= MOST_DUP_LINES_PERCENT * lines)
    depleted = 100 * words < LEAST_LEFT_PERCENT * F.col("n_words")
    return judged.select(
        F.col("id").alias(id_col), *STATISTICS, F.col("cut_n_words").alias("n_boilerplate"), failed.alias("base_failed"), (~failed & ~depleted & fluent & clean).alias("kept"),
        F.coalesce("boilerplate_lines", F.array().cast("array<int>")).alias("boilerplate_lines"),
    )
