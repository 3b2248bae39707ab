"""A byte-level language model of words by logistic context mixing.

A word is coded bit by bit, with a closing space. Six predictors guess each bit
from hashed contexts: the last zero to four bytes, and the whole word so far.
Their guesses are added up in the logistic domain by weights that a gate picks
by how much evidence the longest contexts have. The weights are learned online,
one small batch of bits after another, and a last table corrects the mix by how
often its past predictions came true. The model is frozen afterwards, so the
probabilities of all words add up to at most one.

Bit counts, weights and corrections come from all words of the training corpus.
The words are dealt out to learners, whose weights are averaged by the bits that
each gate has seen. All tables have a fixed number of slots, so the model has the
same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.llm.arrays import POSITION_VALUES, mix, span_hashes, text_bytes
from shipflow.runs import ship_code

ORDERS = 6
SLOT_BITS = 19
#: Words that one learner of the mixing weights gets, about.
WORDS_PER_LEARNER = 100_000
_SLOTS = 1 << SLOT_BITS
_CHUNK = 1 << 16
_LEVELS = 8  # of evidence, by powers of four
_BATCH = 1 << 12
_RATE = 0.02
_STEPS = 32  # of the correcting table
_PRIOR = 0.02
_WORDS_AT_ONCE = 30_000


class Mixer(NamedTuple):
    """Bit counts by context slot, mixing weights by gate, and corrections by bit position and prediction."""

    counts: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray


def _coded_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with closing spaces as one array, each byte's word start, and where words begin, with the end last."""
    data, at = text_bytes(words)
    sizes = np.diff(at) + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    coded = np.full(begin[-1], 32, np.uint8)
    coded[np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes - 1)] = data
    return coded, np.repeat(begin[:-1], sizes), begin


def _contexts(coded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Six context hashes for each byte."""
    place = np.arange(len(coded)) - starts
    recent, out = np.zeros(len(coded), np.uint64), np.empty((ORDERS, len(coded)), np.uint64)
    out[0] = 0
    for back in range(1, ORDERS - 1):
        earlier = np.zeros(len(coded), np.uint64)
        earlier[back:] = coded[:-back]
        recent = recent | np.where(place >= back, earlier + np.uint64(1), np.uint64(0)) << np.uint64(9 * (back - 1))
        out[back] = recent
    out[-1] = span_hashes(coded, starts, np.arange(len(coded)))
    return mix(out + POSITION_VALUES[:ORDERS, None])


def _bits(coded: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the eight bit positions: the position, the bits, and their slots in each predictor's table."""
    for k in range(8):
        node = (coded.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - k)
        slots = ((contexts ^ node * POSITION_VALUES[100]) * POSITION_VALUES[101]) >> np.uint64(64 - SLOT_BITS)
        yield k, coded >> (7 - k) & 1, slots.astype(np.int64)


def count_bits(words: DataFrame) -> np.ndarray:
    """How often each context slot saw a 0 and a 1, over all words (columns word and n)."""
    ship_code(words.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((ORDERS, _SLOTS * 2))
        for batch in batches:
            for start in range(0, batch.num_rows, _WORDS_AT_ONCE):
                part = batch.slice(start, _WORDS_AT_ONCE)
                coded, starts, begin = _coded_bytes(part.column("word"))
                weight = np.repeat(part.column("n").to_numpy().astype(float), np.diff(begin))
                for _, bits, slots in _bits(coded, _contexts(coded, starts)):
                    for order in range(ORDERS):
                        np.add.at(totals[order], slots[order] * 2 + bits, weight)
        flat = totals.astype(np.float32).reshape(-1, _CHUNK)
        yield pa.record_batch([pa.array(range(len(flat)), pa.int32()), pa.array([x.tobytes() for x in flat], pa.binary())], ["chunk", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32).astype(float) for x in parts.column("counts").to_pylist())
        return pa.table({"chunk": parts.column("chunk")[:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    summed = words.select("word", "n").mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInArrow(add, "chunk int, counts binary")
    counts = np.zeros((ORDERS * _SLOTS * 2 // _CHUNK, _CHUNK), np.float32)
    for row in summed.collect():  # as many rows as the fixed tables have chunks
        counts[row["chunk"]] = np.frombuffer(row["counts"], np.float32)
    return counts.reshape(ORDERS, _SLOTS, 2)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -16, 16)))


def _inputs(counts: np.ndarray, slots: np.ndarray, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's guess, with a constant, and the gate. ``seen`` are bits to leave out of the counts once."""
    found = np.stack([counts[order][slots[order]] for order in range(ORDERS)])
    if seen is not None:
        np.maximum(found - np.eye(2, dtype=np.float32)[seen], 0, out=found)
    total = found.sum(2)
    guesses = np.log((found[..., 1] + _PRIOR) / (found[..., 0] + _PRIOR))
    evidence = np.minimum(np.log2(total[[-1, 3]] + 1) / 2, _LEVELS - 1).astype(np.int64)
    return np.concatenate([guesses, np.full((1, guesses.shape[1]), 0.3, guesses.dtype)]), evidence[0] * _LEVELS + evidence[1]


def _step(k: int, mixed: np.ndarray) -> np.ndarray:
    return k * _STEPS + np.clip((mixed + 8) * (_STEPS / 16), 0, _STEPS - 1).astype(np.int64)


def _first_weights() -> tuple[np.ndarray, np.ndarray]:
    """Weights and correction counts before anything is learned."""
    centres = _squash((np.arange(_STEPS) + 0.5) * (16 / _STEPS) - 8)
    return np.full((_LEVELS**2, ORDERS + 1), 1 / ORDERS), np.tile(np.column_stack([1 - centres, centres]), (8, 1)) * 20


def _learn(counts: np.ndarray, words: list[bytes], seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn online from words, each predicted as if it had not been counted: weights, bits seen by gate, correction counts."""
    weights, hits = _first_weights()
    seen = np.zeros(len(weights))
    order = np.random.default_rng(seed).permutation(len(words))
    for a in range(0, len(words), 2_000):
        coded, starts, _ = _coded_bytes(pa.array([words[i] for i in order[a : a + 2_000]], pa.binary()))
        for k, bits, slots in _bits(coded, _contexts(coded, starts)):
            inputs, gate = _inputs(counts, slots, bits)
            for b in range(0, len(coded), _BATCH):
                x, g, y = inputs[:, b : b + _BATCH], gate[b : b + _BATCH], bits[b : b + _BATCH]
                mixed = (weights[g].T * x).sum(0)
                hits += np.bincount(_step(k, mixed) * 2 + y, minlength=hits.size).reshape(hits.shape)
                change = np.column_stack([np.bincount(g, c, len(weights)) for c in (y - _squash(mixed)) * x])
                here = np.bincount(g, minlength=len(weights))
                weights += _RATE * change / np.sqrt(np.maximum(here, 1))[:, None]
                seen += here
    return weights, seen, hits


def fit_mixer(counts: np.ndarray, words: list[bytes], seed: int = 0) -> Mixer:
    """The model with weights and corrections learned from one list of words."""
    weights, _, hits = _learn(counts, words, seed)
    return Mixer(counts, weights, hits[:, 1] / hits.sum(1))


def word_bits(mixer: Mixer, words: pa.Array) -> np.ndarray:
    """Bits that the model needs for each word and its closing space."""
    coded, starts, begin = _coded_bytes(words)
    cost = np.zeros(len(coded))
    for k, bits, slots in _bits(coded, _contexts(coded, starts)):
        inputs, gate = _inputs(mixer.counts, slots)
        mixed = (mixer.weights[gate].T * inputs).sum(0)
        one = np.clip((_squash(mixed) + mixer.corrections[_step(k, mixed)]) / 2, 1e-7, 1 - 1e-7)
        cost -= np.log2(np.where(bits == 1, one, 1 - one))
    return np.add.reduceat(cost, begin[:-1]) if len(words) else np.zeros(0)


def fit(words: DataFrame, words_per_learner: int = WORDS_PER_LEARNER) -> Mixer:
    """Fit the model to a table of distinct words (word, n: occurrences in the training texts).

    Every word with occurrences is counted, and teaches the weights and corrections once.
    """
    known = words.where("n > 0")
    counts = count_bits(known)
    learners = -(-known.count() // words_per_learner)
    shared = known.sparkSession.sparkContext.broadcast(counts)
    first, prior = _first_weights()

    def learn(part: pa.Table) -> pa.Table:
        weights, seen, hits = _learn(shared.value, part.sort_by("word").column("word").to_pylist())
        sums = np.concatenate([(weights * seen[:, None]).ravel(), seen, (hits - prior).ravel()])
        return pa.table({"place": pa.array(range(len(sums)), pa.int32()), "value": sums})

    dealt = known.select("word", F.pmod(F.xxhash64("word"), F.lit(max(learners, 1))).alias("learner"))
    learned = dealt.groupBy("learner").applyInArrow(lambda part: learn(part.select(["word"])), "place int, value double")
    sums = np.zeros(first.size + len(first) + prior.size)
    for row in learned.groupBy("place").agg(F.sum("value").alias("value")).collect():  # as many rows as the fixed tables have places
        sums[row["place"]] = row["value"]
    total, seen, hits = np.split(sums, [first.size, first.size + len(first)])
    weights = np.where(seen[:, None] > 0, total.reshape(first.shape) / np.maximum(seen, 1)[:, None], first)
    hits = hits.reshape(prior.shape) + prior
    return Mixer(counts, weights, hits[:, 1] / hits.sum(1))
