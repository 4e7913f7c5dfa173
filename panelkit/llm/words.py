"""Hashing all words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about this many bytes, and hashed in pieces of about so many.
SLICE_BYTES, PIECE_BYTES = 1 << 21, 1 << 18

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_UNDO = pow(_STEP, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers; those of a usual piece are kept."""
    if n <= len(_known_powers.get(base, ())):
        return _known_powers[base][:n]
    out = np.full(max(n, PIECE_BYTES + 1024), base, dtype=np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if n <= PIECE_BYTES + 1024:
        _known_powers[base] = out
    return out[:n]


def slices(texts: Iterable[str | None] | pa.Array) -> Iterator[list[bytes]]:
    """The texts in UTF-8, in lists of about SLICE_BYTES; null counts as empty."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        text = text.as_py() if isinstance(text, pa.Scalar) else text
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def hash_words(texts: list[bytes], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the end of each text among the words, and the words' lengths in bytes.

    Words are runs of anything but ASCII white space; A-Z count as lower case unless told otherwise.
    The joined texts are hashed in pieces cut between words, so memory stays near the size of the texts.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    value = _FOLDED if fold_case else _BYTE
    spaces = np.flatnonzero(_SPACE[data])
    cuts = np.unique(spaces[np.searchsorted(spaces, np.arange(PIECE_BYTES, len(data), PIECE_BYTES))]) + 1
    words, firsts, sizes = [], [], []
    for start, stop in zip([0, *cuts], [*cuts, len(data)]):
        piece = data[start:stop]
        edge = np.flatnonzero(np.diff(_SPACE[piece], prepend=True))
        first, last = edge[0::2], edge[1::2]
        summed = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(value[piece] * _powers(_STEP, len(piece)), out=summed[1:])
        words.append(mix((summed[last] - summed[first]) * _powers(_UNDO, len(piece))[first] + (last - first).astype(np.uint64)))
        firsts.append(first + start)
        sizes.append(last - first)
    return np.concatenate(words), np.searchsorted(np.concatenate(firsts), np.cumsum([len(t) + 1 for t in texts])), np.concatenate(sizes)
