"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of six words picked by a fixed mask from a short stretch, so
a replaced word under a gap of the mask does not matter. Seeds of the benchmark
go into a filter of fixed size that every task holds; document stretches that
pass it are joined with the benchmark's seeds. A hit counts once the words
around it agree with the item, position by position, but for a fifth of them.

Items of fewer than 13 words have masks of their own length, so that every
allowed choice of replaced words leaves a seed. Items of fewer than seven words
must be there word for word. In scripts without spaces each character is a word.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.llm.arrays import POSITION_VALUES, mix, slices, words
from shipflow.llm.tables import as_before, kept, text_or_empty, with_own
from shipflow.runs import ship_code

#: Word positions that each mask looks at; the others may differ.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 3, 5, 7, 8), (0, 1, 4, 6, 9, 10), (0, 6, 7, 8, 9, 10))
#: Words in a row that have to agree, and the share of them that must be equal. A shorter item must agree as a whole.
OVERLAP_WORDS = 13
AGREEMENT = 0.8
EXACT_WORDS = 7  # items of fewer words must agree in all of them
EVIDENCE_WORDS = 8  # equal words that it takes to drop a document
#: Characters of scripts without spaces, and the punctuation used with them.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])|[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]"
_SLICE_BYTES = 1 << 20  # text worked on at once; the seeds of its words take some 100 times as much
_MARGIN = 32  # words kept on each side of a hit
_FILTER_BITS = 24


def equal_words_needed(size: int) -> int:
    """How many words of a stretch of ``size`` must be equal."""
    return size if size < EXACT_WORDS else math.ceil(AGREEMENT * size - 1e-9)


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for an item of ``size`` words: wherever the allowed number of words is replaced, one mask avoids them all."""
    replaced = size - equal_words_needed(size)
    groups = np.array_split(np.arange(size), replaced + 3)
    return [tuple(int(i) for k, group in enumerate(groups) if k not in left_out for i in group) for left_out in itertools.combinations(range(len(groups)), replaced)]


def separate_words() -> Column:
    """The text in lower case, with spaces around each character of a script without spaces."""
    text = F.lower(text_or_empty())
    # Most texts are told by their length in bytes or by a short range, without the long pattern.
    maybe = (F.octet_length(text) > F.length(text)) & text.rlike(r"[\u0e00-\u1fff\u2e80-\x{10ffff}]")
    return F.when(maybe, F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)


def _seeds(hashes: np.ndarray, rows: np.ndarray, sizes: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All seeds of all rows, the words that they begin at, in order of the words, and the item size that they are for.

    ``sizes`` are the sizes of short items to look for; the size of seeds for longer items is given as 13.
    """
    masks = [(OVERLAP_WORDS, mask, mask[-1] + 1, 50 + k) for k, mask in enumerate(MASKS)]
    masks += [(size, mask, size, 100 + 12 * size + k) for size in sizes for k, mask in enumerate(short_masks(size))]
    ends = np.repeat(rows[1:], np.diff(rows))
    seeds, places, kinds = [], [], []
    for size, mask, span, salt in masks:
        place = np.flatnonzero(np.arange(len(hashes)) + span <= ends)
        seeds.append(mix(sum(hashes[place + offset] * POSITION_VALUES[offset] for offset in mask) + POSITION_VALUES[salt]))
        places.append(place)
        kinds.append(np.full(len(place), size, np.int8))
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    return np.concatenate(seeds)[order], place[order], np.concatenate(kinds)[order]


def _lists(flat: np.ndarray, at: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat))


def seed_items(benchmark: DataFrame) -> DataFrame:
    """Each item's item_id, words, seeds and the places of the seeds."""
    ship_code(benchmark.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in slices(batch.column("text")):
                found = words(data, at)
                seeds, places, kinds = _seeds(found.hashes, found.rows, range(1, OVERLAP_WORDS))
                sizes = np.repeat(np.diff(found.rows), np.diff(np.searchsorted(places, found.rows)))
                own = kinds == np.minimum(sizes, OVERLAP_WORDS)
                seeds, places = seeds[own], places[own]
                cuts = np.searchsorted(places, found.rows)
                own = places - np.repeat(found.rows[:-1], np.diff(cuts))
                ids = batch.column("item_id").slice(row, len(at) - 1)
                yield pa.record_batch([ids, _lists(found.hashes.view(np.int64), found.rows), _lists(seeds.view(np.int64), cuts), _lists(own.astype(np.int32), cuts)], ["item_id", "words", "seeds", "places"])

    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), separate_words().alias("text"))
    return items.mapInArrow(run, "item_id bigint, words array<bigint>, seeds array<bigint>, places array<int>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter with two bits per seed; at most 2^18 rows of 64 bits reach the Spark driver."""
    low = F.col("seed").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    bit = F.explode(F.array(low, F.shiftrightunsigned("seed", 64 - _FILTER_BITS)))
    word = seeds.select(bit.alias("bit")).select(F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("mask"))
    bits = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    for row in word.groupBy("word").agg(F.bit_or("mask").alias("mask")).collect():
        bits[row["word"]] = row["mask"]
    return bits


def _stretches(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """Parts of documents around seeds that pass the filter: doc_id, digest, words, seeds and their places."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    names = ["doc_id", "digest", "words", "seeds", "places"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for row, data, at in slices(batch.column("text"), _SLICE_BYTES):
                found = words(data, at)
                seeds, places, _ = _seeds(found.hashes, found.rows, sizes)
                hit = np.flatnonzero(known[seeds >> np.uint64(64 - _FILTER_BITS)])
                hit = hit[known[seeds[hit] & np.uint64((1 << _FILTER_BITS) - 1)]]
                if not len(hit):
                    continue
                seeds, places = seeds[hit], places[hit]
                doc = np.searchsorted(found.rows, places, "right") - 1
                new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) > 0) | (np.diff(places) > _MARGIN)]))
                cuts = np.append(new, len(seeds))
                first = np.maximum(places[new] - _MARGIN, found.rows[doc[new]])
                last = np.minimum(places[cuts[1:] - 1] + MASKS[-1][-1] + 1 + _MARGIN, found.rows[doc[new] + 1])
                near = np.concatenate([found.hashes[a:b] for a, b in zip(first, last)])
                own = places - np.repeat(first, np.diff(cuts))
                rows = pa.array(row + doc[new])
                size = np.concatenate([[0], np.cumsum(last - first)])
                yield pa.record_batch(
                    [batch.column("doc_id").take(rows), batch.column("digest").take(rows), _lists(near.view(np.int64), size), _lists(seeds.view(np.int64), cuts), _lists(own.astype(np.int32), cuts)], names
                )
            pa.default_memory_pool().release_unused()  # workers live on, and later steps need the memory

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest"), separate_words().alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, digest binary, words array<bigint>, seeds array<bigint>, places array<int>")


def text_digest():
    """Digest that tells texts apart."""
    return F.unhex(F.md5(text_or_empty().cast("binary")))


def overlap(own: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """Longest overlap that agrees well enough when the item begins ``shift`` words into the stretch: words, equal words."""
    a, b = max(shift, 0), min(shift + len(item), len(own))
    equal = own[a:b] == item[a - shift : b - shift]
    size = min(OVERLAP_WORDS, len(item))
    if len(equal) < size:
        return 0, 0
    sums = np.concatenate([[0], np.cumsum(equal)])
    good = np.flatnonzero(sums[size:] - sums[:-size] >= equal_words_needed(size))
    if not len(good):
        return 0, 0
    covered = np.zeros(len(equal) + 1, int)
    np.add.at(covered, good, 1)
    np.add.at(covered, good + size, -1)
    covered = np.cumsum(covered[:-1]) > 0
    return int(covered.sum()), int((covered & equal).sum())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose passages overlap.

    Returns doc_id, digest, item_id, overlap_words and equal_words, for the
    best alignment of each pair. Case and punctuation do not matter. An item
    of one or two words is found in every document that has them. Null texts
    have no words, and nulls in ids are carried along.
    """
    ship_code(docs.sparkSession)
    items = kept(seed_items(benchmark), "items")
    place = F.explode(F.arrays_zip("seeds", "places")).alias("s")
    item_seeds = items.select("item_id", "words", place).select("item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    short = items.select(F.size("words").alias("size")).where(F.col("size").between(1, OVERLAP_WORDS - 1)).distinct().collect()
    near = kept(_stretches(docs, _seed_filter(item_seeds.select("seed")), sorted(r["size"] for r in short)).withColumn("stretch", F.monotonically_increasing_id()), "stretches")
    seeds = near.select("stretch", place).select("stretch", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    lined_up = seeds.join(item_seeds, "seed").select("stretch", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, item = batch.column("words"), batch.column("item_words")
            found = [overlap(own[i].values.to_numpy(), item[i].values.to_numpy(), shift) for i, shift in enumerate(batch.column("shift").to_pylist())]
            sizes = pa.array([a for a, _ in found], pa.int32()), pa.array([b for _, b in found], pa.int32())
            yield pa.record_batch([batch.column("doc_id"), batch.column("digest"), batch.column("item_id"), *sizes], ["doc_id", "digest", "item_id", "overlap_words", "equal_words"])

    pairs = lined_up.join(near.select("stretch", "doc_id", "digest", "words"), "stretch")
    pairs = pairs.join(items.select(F.col("item_id").alias("_item"), F.col("words").alias("item_words")), F.col("item_id").eqNullSafe(F.col("_item")))
    checked = pairs.select("doc_id", "digest", "item_id", "shift", "words", "item_words").mapInArrow(verify, "doc_id bigint, digest binary, item_id bigint, overlap_words int, equal_words int")
    best = F.max(F.struct("overlap_words", "equal_words")).alias("best")
    return checked.where("overlap_words > 0").groupBy("doc_id", "digest", "item_id").agg(best).select("doc_id", "digest", "item_id", "best.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with their columns as they were.

    An overlap of fewer than ``EVIDENCE_WORDS`` equal words is no evidence of a
    leak: an item such as "yes" stands in many clean documents.
    """
    leaks = find_leaks(docs, benchmark).where(F.col("equal_words") >= EVIDENCE_WORDS).select("digest").distinct()
    rows = with_own(docs, own_digest=text_digest())
    return as_before(rows.join(leaks, F.col("own_digest") == F.col("digest"), "left_anti"), docs)
