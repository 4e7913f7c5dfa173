"""Byte-level BPE encoding and decoding.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over the
vocabulary finds every token of a piece of text in one pass.  The encoder then takes the longest
token at each position and steps back where two neighbours could not stand side by
side in a BPE result.  Whether two tokens can is a property of the pair alone, so it
is worked out once and remembered; the time is linear in the length of the text and the
ids are exactly those of merging pairs by rank.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.llm.tables import tokenizer_file

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered pairs of tokens, words after a space, and other pieces, per Python worker.
PAIRS, WORDS, PIECES = 400_000, 700_000, 100_000

#: A space inside or at the end of a run of white space; elsewhere a piece can start at a space.
_INNER_SPACE = regex.compile(r"[\s\x1c-\x1f] (?:[\s\x1c-\x1f]|\Z)")


class ByteBPE:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.split = regex.compile(pattern).findall
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.pieces = _Remembered(self._encode_piece, PIECES)
        self.after_space = _Remembered(self._encode_after_space, WORDS)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers."""
        if _INNER_SPACE.search(text):
            return self._encode_split(text)
        first, *rest = text.split(" ")
        return self._encode_split(first) + b"".join(map(self.after_space.__getitem__, rest))

    def _encode_split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _encode_after_space(self, chunk: str) -> bytes:
        first, *rest = self.split(" " + chunk)
        if not rest:
            return self._encode_piece(first)
        start = self.after_space[first[1:]] if len(first) > 1 else self.pieces[first]
        return start + b"".join(map(self.pieces.__getitem__, rest))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        return np.array([whole] if whole is not None else self.backtrack(data), dtype=np.int32).tobytes()

    def backtrack(self, data: bytes) -> list[int]:
        """BPE of a piece that is not itself a token."""
        starting: list[list[tuple[int, int]]] = [[] for _ in range(len(data) + 1)]
        for end, match in self.automaton.iter(data.decode("latin-1")):
            starting[end + 1 - match[0]].append(match)  # shorter matches come first
        ids: list[int] = []
        steps: list[tuple[int, int]] = []
        dead_end = bytearray(len(data) + 1)
        at, choice = 0, len(starting[0])
        while at < len(data):
            while choice:
                choice -= 1
                size, token = starting[at][choice]
                if not dead_end[at + size] and (not ids or self.can_follow(ids[-1], token)):
                    ids.append(token)
                    steps.append((at, choice))
                    at += size
                    choice = len(starting[at])
                    break
            else:
                dead_end[at] = 1  # the tokens before a position are the same in every valid result
                ids.pop()
                at, choice = steps.pop()
        return ids

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives back these two tokens."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= PAIRS:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def merge(self, data: bytes) -> list[int]:
        """BPE by definition: merge the pair of lowest rank, leftmost first, until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == len(self.tokens):
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]


class _Remembered(dict):
    """Results of a function by argument; when full it keeps those it has, the frequent ones."""

    def __init__(self, function, size: int):
        self.function, self.size = function, size

    def __missing__(self, key):
        out = self.function(key)
        if len(key) <= 64 and len(self) < self.size:
            self[key] = out
        return out


@lru_cache(maxsize=2)
def load(rank_file: bytes) -> ByteBPE:
    """Encoder of a rank file: a line per token, with its bytes in Base64 and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return ByteBPE({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(text: Column | str, rank_file: bytes | None = None) -> Column:
    """Token ids (array of int) of each whole text; a null text counts as empty.

    `rank_file` holds the contents of a `.tiktoken` file, by default the 50k byte-level
    vocabulary in $TOKENIZER_DIR.  Special tokens in a text are ordinary text.
    """
    ranks = rank_file or tokenizer_file("byte_bpe_50k.tiktoken")

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        bpe = load(ranks)
        packed = [bpe.encode(t) if t else b"" for t in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))

    return token_ids(text)


def decode(ids: Column | str, rank_file: bytes | None = None) -> Column:
    """The bytes (binary) behind each array of token ids; null counts as no ids."""
    ranks = rank_file or tokenizer_file("byte_bpe_50k.tiktoken")

    @F.arrow_udf("binary")
    def text_bytes(rows: pa.Array) -> pa.Array:
        bpe = load(ranks)
        bounds = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
        flat = rows.flatten().to_numpy(zero_copy_only=False)
        return pa.array([bpe.decode(flat[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.binary())

    return text_bytes(ids)
