"""Packing of tokenized documents into training sequences of fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that still fits;
then its smallest piece is exchanged for two unpacked ones if they fill the gap that
it leaves more tightly.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelkit.llm.tables import tokenizer_file

#: Tokens packed together; a task holds about four bytes of memory for each.
BLOCK_TOKENS = 6_000_000
#: Sequences with more free places than this share of their length are packed again with the next block.
REPACK_SHARE = 0.002
#: Remembered words per Python worker.
MEMORY = 400_000


#: A word of letters whose lower case is the same in every library, with the signs after it.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿА-я]+)([.,;:!?]*)")


class _WordTokens(dict):
    """Packed token ids by written word; when full it keeps the words met first, the frequent ones."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        alphabet, others = set(ByteLevel.alphabet()), iter(range(256, 512))
        self.signs = {byte: byte if chr(byte) in alphabet else next(others) for byte in range(256)}

    def __missing__(self, written: str) -> bytes:
        word = _WORD.fullmatch(written)
        if word is None:
            out = array("I", self.tokenizer.encode(written, add_special_tokens=False).ids).tobytes()
        elif word[2]:
            out = self[word[1]] + self[word[2]]
        else:
            signs = written.lower().encode().decode("latin-1").translate(self.signs)
            out = array("I", [t.id for t in self.model.tokenize(signs)]).tobytes()
        if len(self) < MEMORY and len(written) <= 64:
            self[written] = out
        return out


_word_tokens = lru_cache(maxsize=2)(_WordTokens)


def word_tokens(texts: list[str | None], vocabulary: bytes) -> list[bytes]:
    """Token ids of each text as packed 32-bit integers, without special tokens.

    For byte-level tokenizers that lower-case, drop white space and part letters from
    punctuation: words between spaces are encoded on their own and remembered.
    """
    known = _word_tokens(vocabulary)
    return [b"".join(map(known.__getitem__, (t or "").replace("\n", " ").split(" "))) for t in texts]


def best_two_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of at most `capacity`, each a list of positions in `sizes`."""
    waiting: dict[int, list[int]] = {}
    for i, size in enumerate(sizes):
        waiting.setdefault(size, []).append(i)
    free = sorted(waiting)

    def take(size: int) -> int:
        item = waiting[size].pop()
        if not waiting[size]:
            del free[bisect_right(free, size) - 1]
        return item

    bins = []
    while free:
        room, packed = capacity, []
        while free and free[0] <= room:
            size = free[bisect_right(free, room) - 1]
            packed.append(take(size))
            room -= size
        smallest = sizes[packed[-1]]
        if room and (pair := _tightest_pair(free, waiting, room + smallest)) and sum(pair) > smallest:
            back = packed.pop()
            packed += [take(size) for size in pair]
            if not waiting[smallest]:
                insort(free, smallest)
            waiting[smallest].append(back)
        bins.append(packed)
    return bins


def _tightest_pair(free: list[int], waiting: dict[int, list[int]], room: int) -> tuple[int, int] | None:
    """Sizes of the two waiting items that together fill `room` best."""
    sizes = np.array(free[: bisect_right(free, room)])
    if not len(sizes):
        return None
    other = np.searchsorted(sizes, room - sizes, side="right") - 1
    alone = (other == np.arange(len(sizes))) & np.array([len(waiting[s]) < 2 for s in sizes.tolist()])
    other = other - alone
    total = np.where(other >= 0, sizes + sizes[other], -1)
    best = int(total.argmax())
    return (int(sizes[best]), int(sizes[other[best]])) if total[best] > 0 else None


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4096,
    end_token: int = 1, vocabulary: bytes | None = None,
) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of `length` tokens.

    Each document is its tokens and the end token; a null text counts as empty.  Only
    longer documents are cut.  Returns one row per piece: id_col, piece, start (tokens of
    the document before it), length, tokens (packed little-endian 32-bit ids), sequence_id
    and offset.  Each task packs the rows it reads, block by block, and leaves at most
    its last sequences unfilled, so nothing is shuffled.  Repeated rows are packed
    as often as they occur.
    """
    vocabulary = vocabulary or tokenizer_file("word_bpe_49k.json")
    end = np.array([end_token], dtype="<u4").tobytes()
    names = ["id", "piece", "start", "length", "tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple[int | None, int, int, bytes]] = []
        waiting, sequence = 0, TaskContext.get().partitionId() << 33

        def sequences(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pieces, waiting, sequence
            sizes = [len(p[3]) // 4 for p in pieces]
            rows, again = [], []
            for packed in best_two_fit(sizes, length):
                if not last and length - sum(sizes[i] for i in packed) > REPACK_SHARE * length:
                    again += [pieces[i] for i in packed]
                    continue
                offset = 0
                for i in packed:
                    doc, number, start, tokens = pieces[i]
                    rows.append((doc, number, start, sizes[i], tokens, sequence, offset))
                    offset += sizes[i]
                sequence += 1
            pieces, waiting = again, sum(len(p[3]) // 4 for p in again)
            for k in range(0, len(rows), 10_000):
                columns = zip(*rows[k : k + 10_000])
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for doc, tokens in zip(ids, word_tokens(batch.column(1).to_pylist(), vocabulary)):
                tokens += end
                for number, at in enumerate(range(0, len(tokens), 4 * length)):
                    pieces.append((doc, number, at // 4, tokens[at : at + 4 * length]))
                waiting += len(tokens) // 4
                if waiting >= BLOCK_TOKENS:
                    yield from sequences(last=False)
        if pieces:
            yield from sequences(last=True)

    schema = "id bigint, piece int, start bigint, length bigint, tokens binary, sequence_id bigint, offset bigint"
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(pack, schema).withColumnRenamed("id", id_col)
