"""What earlier words of a text say about the next one, by logistic mixing of bits.

A word is announced by at most two bits: has it been seen after the last two words, and
if not, after the last one?  Several predictors, each a table of the bits seen after a
hashed context (how common the last words are, how the last tokens were announced, how long the
text has followed a known passage, the last word itself), give a chance for each bit.
Weights chosen by a gate mix them in the logistic domain, and an adaptive map refines the
result.  Among the words seen after a context, frequency decides.

Runs of words are counted over the whole corpus.  Texts are packed into blocks, and the hashed runs of
each block go in packed arrays to the part of the counts that holds them, and their
totals back; no task holds the counts of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.tables import materialise
from panelkit.llm.words import hash_words, mix

#: Bytes of text in a block.
BLOCK_BYTES = 1 << 22
#: Bits that tell the runs of one part of the counts apart; a part holds about a million.
KEY_BITS = 28
#: Slots of each predictor's table, steps of the refining map, learning rate, and bits per step of learning.
SLOTS, LEVELS, RATE, STEP = 1 << 16, 24, 0.02, 1000
_PREDICTORS, _GATES = 5, 32
LEARNED = _PREDICTORS * SLOTS + LEVELS + _GATES * _PREDICTORS


@dataclass
class Runs:
    """Hashed runs of one, two and three tokens that end at each token of some texts."""

    found: np.ndarray  # the different runs, ascending
    at: np.ndarray  # place in `found` of each token's runs: three rows
    place: np.ndarray  # of each token in its text
    text: np.ndarray  # number of each token's text
    words: np.ndarray  # hash of each token

    @classmethod
    def of(cls, texts: list[str | None]) -> Runs:
        words, ends, _ = hash_words([(t or "").encode() for t in texts])
        tokens = np.insert(words, ends, np.uint64(0))
        sizes = np.diff(ends, prepend=0) + 1
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        runs = [mix(tokens + np.uint64(1))]
        for back in (1, 2):
            before = np.where(place >= back, np.roll(tokens, back), np.uint64(back))
            runs.append(mix(runs[-1] * np.uint64(0x9E3779B97F4A7C15) + before))
        found, at = np.unique(np.concatenate(runs), return_inverse=True)
        return cls(found, at.reshape(3, -1), place, np.repeat(np.arange(len(texts)), sizes), tokens)

    def counts(self, total: np.ndarray, training: np.ndarray) -> np.ndarray:
        """Occurrences of each token's runs in the training texts other than its own."""
        _, same, own = np.unique(self.at * len(training) + self.text, return_inverse=True, return_counts=True)
        return np.maximum(total[self.at] - own[same].reshape(3, -1) * training[self.text], 0)


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Texts in compressed blocks of about BLOCK_BYTES: block (a number) and texts, written once so that blocks stay the same."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        part, size = [], 0
        for batch in batches:
            # A row counts 16 bytes more than its text, so empty texts fill blocks as well.
            reach = size + np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
            start = 0
            while start < batch.num_rows:
                stop = min(int(np.searchsorted(reach, BLOCK_BYTES)) + 1, batch.num_rows)
                part.append(batch.slice(start, stop - start))
                size, start = int(reach[stop - 1]), stop
                if size >= BLOCK_BYTES:
                    yield packed(number, part)
                    reach, part, size, number = reach - size, [], 0, number + 1
        if part:
            yield packed(number, part)

    def packed(number: int, part: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(part).combine_chunks())
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "texts"])

    return materialise(rows.mapInArrow(pack, "block bigint, texts binary"), "text-blocks")


def unpack(texts: pa.Scalar) -> pa.Table:
    """The rows of a block."""
    return pa.ipc.open_stream(texts.as_buffer()).read_all()


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, byte by byte: their high bytes are mostly zero."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them."""
    return _pack(np.diff(keys, prepend=np.uint32(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint32)


def count_runs(blocks: DataFrame) -> DataFrame:
    """Total training count of every run of words in each block of texts: block, part, counts.

    A block's counts, in the order of their parts, belong to its ascending different runs.  A run adds one
    number per block to its part, however common it is.  Runs of a part are told apart by KEY_BITS bits.
    """
    bits = max(0, math.ceil(math.log2(max(blocks.count(), 1))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block"), batch.column("texts")):
                texts = unpack(packed)
                runs = Runs.of(texts["text"].to_pylist())
                training = texts["training"].to_numpy().astype(np.int64)
                counts = np.bincount(runs.at.ravel(), np.tile(training[runs.text], 3), len(runs.found)).astype(np.uint32)
                key = runs.found >> np.uint64(64 - KEY_BITS - bits)
                parts, starts = np.unique(key >> np.uint64(KEY_BITS), return_index=True)
                keys = (key & np.uint64((1 << KEY_BITS) - 1)).astype(np.uint32)
                cuts = list(zip(starts, [*starts[1:], len(key)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block.as_py()] * len(parts), pa.int64()), pa.array(parts.astype(np.int64)),
                        pa.array([_pack_keys(keys[a:b]) for a, b in cuts], pa.binary()), pa.array([_pack(counts[a:b]) for a, b in cuts], pa.binary()),
                    ],
                    ["block", "part", "keys", "counts"],
                )

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [_unpack_keys(k) for k in asked["keys"].to_pylist()]
        counts = np.concatenate([_unpack(c) for c in asked["counts"].to_pylist()])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.minimum(np.bincount(at, counts), 2**32 - 1).astype(np.uint32)[at]
        answers = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
        return asked.select(["block", "part"]).append_column("counts", pa.array([_pack(a) for a in answers], pa.binary()))

    asked = blocks.mapInArrow(ask, "block bigint, part bigint, keys binary, counts binary")
    return materialise(asked.groupBy("part").applyInArrow(add_up, "block bigint, part bigint, counts binary"), "run-counts")


def block_total(answers: pa.Table) -> np.ndarray:
    """Counts of a block's ascending runs from the rows that `count_runs` returns for it."""
    parts = answers.sort_by("part")["counts"].to_pylist()
    return np.concatenate([_unpack(p) for p in parts]).astype(np.int64)


@dataclass
class Bits:
    """The announcing bits of some tokens: which tokens, contexts of all predictors, gates, values, and the words' shares."""

    token: np.ndarray
    slots: np.ndarray
    gate: np.ndarray
    value: np.ndarray
    share: np.ndarray


def announcing_bits(runs: Runs, counts: np.ndarray) -> list[Bits]:
    """Bits for `seen after the last two words` and, where that is false or unknown, `seen after the last one`."""
    before = np.where(runs.place > 0, np.roll(counts, 1, axis=1), 0)  # of the runs that end before each token
    level = np.where((counts[2] > 0) & (before[1] > 0), 2, np.where((counts[1] > 0) & (before[0] > 0), 1, 0))
    level[runs.place == 0] = 0
    last = [np.where(runs.place >= back, np.roll(level, back), 3) for back in (1, 2, 3)]
    index = np.arange(len(level))
    followed = np.minimum(np.roll(index - np.maximum.accumulate(np.where(level < 2, index, 0)), 1), 31)
    common = np.minimum(np.log2(before[:2] + 1).astype(np.int64), 15)
    word = (np.roll(runs.words, 1) >> np.uint64(49)).astype(np.int64)
    out = []
    for order in (2, 1):
        token = np.flatnonzero((before[order - 1] > 0) & (level <= order))
        contexts = [common[order - 1], last[0] * 16 + last[1] * 4 + last[2], common[1] * 64 + common[0] * 4 + last[0], followed * 16 + common[order - 1], word]
        slots = np.stack([c[token] * 2 + order - 1 for c in contexts])
        share = np.minimum(counts[order][token] / before[order - 1][token], 1)
        out.append(Bits(token, slots, common[order - 1][token] * 2 + order - 1, level[token] == order, share))
    return out


class BitMixer:
    """Tables of bits after hashed contexts, gated weights and a refining map, all learned online.

    What several mixers have learned adds up: tables and map count bits, and weights are averaged over the bits of their gate.
    """

    def __init__(self, learned: np.ndarray | None = None) -> None:
        start = 1 / (1 + np.exp(8 - (np.arange(LEVELS) + 0.5) / LEVELS * 16))
        self.seen = np.full((2, _PREDICTORS, SLOTS), 0.4, dtype=np.float32)
        self.weights = np.full((_GATES, _PREDICTORS), 0.3)
        self.refined = np.stack([np.full(LEVELS, 8.0), 8 * start])
        self.bits = np.zeros(_GATES)
        if learned is not None:
            seen, refined, (weights, bits) = np.split(learned, [_PREDICTORS * SLOTS, _PREDICTORS * SLOTS + LEVELS], axis=1)
            self.seen += seen.reshape(self.seen.shape)
            self.refined += refined
            self.weights = np.where(bits > 0, weights / np.maximum(bits, 1), 0.3).reshape(self.weights.shape)
            self.bits = bits.reshape(self.weights.shape)[:, 0]

    def learned(self) -> np.ndarray:
        """Sums of what was learned since the start, in two rows of LEARNED numbers."""
        fresh = BitMixer()
        bits = np.repeat(self.bits, _PREDICTORS)
        return np.hstack([np.rint(self.seen - fresh.seen).reshape(2, -1), np.rint(self.refined - fresh.refined), [self.weights.ravel() * bits, bits]])

    def _mix(self, slots: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row = np.arange(_PREDICTORS)[:, None]
        inputs = np.log(self.seen[1][row, slots] / self.seen[0][row, slots])
        mixed = np.clip((self.weights[gate].T * inputs).sum(axis=0), -8, 8)
        return inputs, mixed, np.clip((mixed + 8) / 16 * LEVELS, 0, LEVELS - 1).astype(int)

    def learn(self, slots: np.ndarray, gate: np.ndarray, value: np.ndarray) -> None:
        """Predict each step's bits, then adapt weights, map and tables to them."""
        for k in range(0, len(value), STEP):
            s, g, v = slots[:, k : k + STEP], gate[k : k + STEP], value[k : k + STEP].astype(float)
            inputs, mixed, level = self._mix(s, g)
            error = inputs * (v - 1 / (1 + np.exp(-mixed)))
            times = np.maximum(np.bincount(g, minlength=_GATES), 1)
            for p in range(_PREDICTORS):
                self.weights[:, p] += RATE * np.bincount(g, error[p], _GATES) / times**0.5
                np.add.at(self.seen[1, p], s[p], v.astype(np.float32))
                np.add.at(self.seen[0, p], s[p], (1 - v).astype(np.float32))
            self.bits += np.bincount(g, minlength=_GATES)
            self.refined += np.stack([np.bincount(level, minlength=LEVELS), np.bincount(level, v, LEVELS)])

    def chance(self, slots: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Chance that each bit is one."""
        _, mixed, level = self._mix(slots, gate)
        return (1 / (1 + np.exp(-mixed)) + self.refined[1, level] / self.refined[0, level]) / 2


def learn_mixer(blocks: DataFrame, counted: DataFrame) -> BitMixer:
    """Mixing weights and small tables from all training texts: every block learns for itself, and Spark adds up the results."""

    def learn(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = unpack(block["texts"][0])
        training = texts["training"].to_numpy().astype(np.int64)
        mixer = BitMixer()
        if training.any():
            runs = Runs.of(texts["text"].to_pylist())
            found = announcing_bits(runs, runs.counts(block_total(answers), training))
            token = np.concatenate([b.token for b in found])
            order = np.argsort(token, kind="stable")
            order = order[training[runs.text[token[order]]] > 0]
            mixer.learn(*(np.concatenate([getattr(b, c) for b in found], axis=-1)[..., order] for c in ("slots", "gate", "value")))
        learned = mixer.learned()
        place = np.flatnonzero(learned.any(axis=0))
        return pa.table({"place": place, "first": learned[0, place], "second": learned[1, place]})

    sums = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(learn, "place bigint, first double, second double")
    place, *both = (c.to_numpy() for c in sums.groupBy("place").agg(F.sum("first"), F.sum("second")).toArrow().columns)
    learned = np.zeros((2, LEARNED))
    learned[:, place] = both
    return BitMixer(learned)


def score_contexts(texts: pa.Table, answers: pa.Table, mixer: BitMixer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block: its text, its log10 probability from contexts, and whether its word remains to be told."""
    runs = Runs.of(texts["text"].to_pylist())
    score, untold = np.zeros(len(runs.text)), np.ones(len(runs.text), dtype=bool)
    for bits in announcing_bits(runs, runs.counts(block_total(answers), texts["training"].to_numpy().astype(np.int64))):
        one = mixer.chance(bits.slots, bits.gate)
        score[bits.token] += np.log10(np.where(bits.value, one * np.where(bits.value, bits.share, 1), 1 - one))
        untold[bits.token[bits.value]] = False
    return runs.text, score, untold
