"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over the bytes of its lower-cased texts: how
often each byte followed each context of up to four bytes. The frozen tree gives
a byte's probability after its longest known context, and escapes to shorter
ones for bytes not seen there. The language whose tree codes a text in the
fewest bits is the prediction.

All labelled text is counted. A tree keeps the strings that make up at least a
certain share of its language, so the trees of all languages together have a
bounded size, whatever the corpus, and a rare language has as large a tree as a
common one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.llm.arrays import slices
from shipflow.llm.tables import kept, text_or_empty
from shipflow.runs import ship_code

UNDETERMINED = "und"
#: Length of the longest strings: a context and the byte after it.
STRING_BYTES = 5
#: Strings of each length that the trees of all languages keep together, at most.
MAX_STRINGS = 1_000_000
#: Bits per byte without any knowledge of a language.
PLAIN_BITS = 8.0
_SLICE_BYTES = 1 << 20  # text worked on at once
_PAD = " " * (STRING_BYTES - 1)  # a text's first bytes follow spaces


def padded_text() -> Column:
    """The text as the trees read it: lower case, with the opening context in front."""
    return F.concat(F.lit(_PAD), F.lower(text_or_empty()))


def _strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each byte of the padded texts but the padding, the number that it and the bytes before it spell."""
    codes = np.zeros(len(data), np.int64)
    for back in range(STRING_BYTES):
        codes[back:] |= data[: len(data) - back].astype(np.int64) << (8 * back)
    own = np.ones(len(data), bool)
    for i in range(len(_PAD)):
        own[at[:-1] + i] = False
    return codes[own]


def count_strings(docs: DataFrame) -> DataFrame:
    """How often each string of the full length occurs in each language: lang, code, n.

    ``docs`` has text and lang; rows with a null lang are ignored. Spark adds up
    each task's counts before the shuffle.
    """
    ship_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                for _, data, at in slices(batch.column("text").filter(pa.array(langs == lang)), _SLICE_BYTES):
                    codes, n = np.unique(_strings(data, at), return_counts=True)
                    for a in range(0, len(codes), 100_000):
                        part = slice(a, a + 100_000)
                        yield pa.record_batch([pa.array([lang] * len(codes[part]), pa.string()), pa.array(codes[part]), pa.array(n[part], pa.int64())], ["lang", "code", "n"])
            pa.default_memory_pool().release_unused()  # workers live on, and later steps need the memory

    known = docs.where("lang is not null").select("lang", padded_text().alias("text"))
    return known.mapInArrow(run, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def frequent_strings(counts: DataFrame, max_strings: int = MAX_STRINGS) -> DataFrame:
    """The strings of every length that are frequent in their language: lang, size, code, n.

    A string stays if it makes up at least the share (languages / ``max_strings``)
    of its language's strings. At most ``max_strings`` of one length can.
    """
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("langs", F.lit(totals.count()))
    sizes = F.explode(F.array(*[F.struct(F.lit(k).alias("size"), F.col("code").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("code")) for k in range(1, STRING_BYTES + 1)]))
    every = counts.select("lang", sizes.alias("s"), "n").groupBy("lang", "s.size", "s.code").agg(F.sum("n").alias("n"))
    return every.join(totals, "lang").where(F.col("n") * max_strings >= F.col("total") * F.col("langs")).select("lang", "size", "code", "n")


class Level(NamedTuple):
    """A tree's strings of one length with the bits of their last byte, and their contexts with the bits of an escape."""

    codes: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each wanted value's place among the sorted known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def code_bits(tree: list[Level], codes: np.ndarray) -> np.ndarray:
    """Bits that the tree needs for the last byte of each string, after the bytes before it."""
    bits, left = np.zeros(len(codes)), np.arange(len(codes))
    for size in range(len(tree), 0, -1):
        level, wanted = tree[size - 1], codes[left] & ((1 << 8 * size) - 1)
        place, known = _find(level.codes, wanted)
        bits[left[known]] += level.bits[place[known]]
        left, wanted = left[~known], wanted[~known]
        place, known = _find(level.contexts, wanted >> 8)
        bits[left[known]] += level.escapes[place[known]]
    bits[left] += PLAIN_BITS
    return bits


def build_tree(size: np.ndarray, code: np.ndarray, n: np.ndarray) -> list[Level]:
    """One language's tree from its strings: their lengths, codes and counts.

    A context seen ``total`` times with ``distinct`` different bytes gives a byte
    its count out of total + distinct, and the rest to the escape. The escape
    shares it out among the bytes not seen there, as the shorter context would.
    """
    tree: list[Level] = []
    for k in range(1, STRING_BYTES + 1):
        own = np.flatnonzero(size == k)
        own = own[np.argsort(code[own])]
        codes, counts = code[own], n[own].astype(float)
        contexts, of = np.unique(codes >> 8, return_inverse=True)
        total, distinct = np.bincount(of, counts, len(contexts)), np.bincount(of, minlength=len(contexts))
        unseen = 1 - np.bincount(of, np.exp2(-code_bits(tree, codes)), len(contexts))
        escapes = np.log2(np.maximum(unseen, 1e-12)) - np.log2(distinct / (total + distinct))
        tree.append(Level(codes, -np.log2(counts / (total + distinct)[of]).astype(np.float32), contexts, escapes.astype(np.float32)))
    return tree


class ContextTrees:
    """The context tree of each language."""

    def __init__(self, langs: list[str], trees: list[list[Level]]):
        self.langs, self.trees = langs, trees

    @classmethod
    def fit(cls, docs: DataFrame) -> ContextTrees:
        """Learn from text and lang of all rows whose lang is not null."""
        found = frequent_strings(kept(count_strings(docs), "strings"))
        strings = found.select(F.col("lang"), F.col("size").cast("tinyint").alias("size"), "code", "n").toArrow()
        lang = pa.chunked_array(strings.column("lang").chunks, pa.string()).combine_chunks().dictionary_encode()
        lang = lang.combine_chunks() if isinstance(lang, pa.ChunkedArray) else lang
        names, of = lang.dictionary.to_pylist(), lang.indices.to_numpy()
        size, code, n = (strings.column(c).to_numpy() for c in ("size", "code", "n"))
        order = sorted(range(len(names)), key=names.__getitem__)
        return cls([names[i] for i in order], [build_tree(size[of == i], code[of == i], n[of == i]) for i in order])

    def code_lengths(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits of each padded text under each language's tree, shape (texts, languages)."""
        codes = _strings(data, at)
        distinct = np.sort(codes)
        distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])] if len(codes) else codes
        place = np.searchsorted(distinct, codes)
        ends = at - len(_PAD) * np.arange(len(at))
        out = np.zeros((len(at) - 1, len(self.langs)))
        some = np.diff(ends) > 0
        for k, tree in enumerate(self.trees if some.any() else []):
            out[some, k] = np.add.reduceat(code_bits(tree, distinct)[place], ends[:-1][some])
        return out


def has_letters() -> Column:
    """Whether the text has a letter of any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, trees: ContextTrees, keep: list[str] | None = None, most_bits: float = float("inf")) -> DataFrame:
    """The documents with lang_pred and score, which replace columns of those names; ``keep`` lists the other columns to return.

    The score is the probability of the predicted language if all were equally
    likely beforehand. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if the trees know no language, and a text that
    even the best tree codes in more than ``most_bits`` per byte. Of languages
    that code a text equally well, the first in alphabetical order is taken.
    Repeated rows get the same answer each; texts of any length are read whole.
    """
    ship_code(docs.sparkSession)
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("lang_pred", "score")]
    rest = docs.select(*keep)
    if not trees.langs:
        return rest.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((trees.langs, trees.trees))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ContextTrees(*shared.value)
        names = np.array(model.langs, object)
        for batch in batches:
            for row, data, at in slices(batch.column("_padded"), _SLICE_BYTES):
                part = batch.slice(row, len(at) - 1)
                lengths = model.code_lengths(data, at)
                fits = lengths.min(1) <= most_bits * np.maximum(np.diff(at) - len(_PAD), 1)
                letters = part.column("_letters").to_numpy(zero_copy_only=False) & fits
                best = np.where(letters, names[lengths.argmin(1)], UNDETERMINED)
                score = 1 / np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
                yield pa.record_batch([*part.columns[: len(keep)], pa.array(best, pa.string()), pa.array(np.where(letters, score, 0.0))], [*keep, "lang_pred", "score"])
            pa.default_memory_pool().release_unused()

    schema = T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(*keep, padded_text().alias("_padded"), has_letters().alias("_letters")).mapInArrow(run, schema)
