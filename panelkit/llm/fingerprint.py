"""Fingerprints of documents: a Merkle tree over paragraphs and sections.

Paragraphs are short stretches of a text, cut at sentence ends and line breaks; their
hashes decide where sections end, so an edit changes only the branches that hold it.
The root tests equality; differing branches locate the edits.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph: up to 32 characters of a sentence, with the sign that ends it.
_PARAGRAPH = re.compile(r"[^.\n]{1,32}[.\n]?|[.\n]")
#: One in so many paragraphs ends a section.
SECTION = 8
#: Hexadecimal digits of the root and of a paragraph in a fingerprint.
ROOT, LEAF = 32, 8


def merkle_fingerprint(text: str | None) -> str:
    """Root hash, a colon, and the sections joined by dots, each the hashes of its paragraphs."""
    leaves = [blake2b(p.encode(), digest_size=16).digest() for p in _PARAGRAPH.findall(text or "")]
    sections, start = [], 0
    for i, leaf in enumerate(leaves, 1):
        if leaf[-1] % SECTION == 0 or i == len(leaves):
            sections.append(leaves[start:i])
            start = i
    root = blake2b(b"".join(blake2b(b"".join(s), digest_size=16).digest() for s in sections), digest_size=16)
    return root.hexdigest() + ":" + ".".join("".join(leaf[: LEAF // 2].hex() for leaf in s) for s in sections)


def _branches(fingerprint: str) -> list[str]:
    return fingerprint[ROOT + 1 :].split(".")


def _paragraphs(sections) -> list[str]:
    return [s[i : i + LEAF] for s in sections for i in range(0, len(s), LEAF)]


def compare_fingerprints(a: str, b: str) -> float:
    """Share of the paragraphs of the longer text that both have; 1 only for equal roots."""
    if a[:ROOT] == b[:ROOT]:
        return 1.0
    left, right = Counter(_branches(a)), Counter(_branches(b))
    same = left & right
    shared = sum(len(s) * n for s, n in same.items()) // LEAF
    only_left, only_right = (Counter(_paragraphs((x - same).elements())) for x in (left, right))
    longer = shared + max(only_left.total(), only_right.total())
    return min((shared + (only_left & only_right).total()) / max(1, longer), 1 - 0.5 / (longer + 1))


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Positions of the paragraphs of `a` that `b` lacks, found below the branches that differ."""
    if a[:ROOT] == b[:ROOT]:
        return []
    known, leaves = set(_branches(b)), set(_paragraphs(_branches(b)))
    out, at = [], 0
    for section in _branches(a):
        own = _paragraphs([section])
        if section not in known:
            out += [at + i for i, leaf in enumerate(own) if leaf not in leaves]
        at += len(own)
    return out


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each whole text; a null text counts as empty."""

    @F.arrow_udf("string")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([merkle_fingerprint(t) for t in texts.to_pylist()], pa.string())

    return hashed(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness from 0 to 1 of two fingerprints; null if either is null."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([None if a is None or b is None else compare_fingerprints(a, b) for a, b in pairs], pa.float64())

    return compared(a, b)
