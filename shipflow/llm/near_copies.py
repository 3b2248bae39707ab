"""Near copies: documents whose sets of word five-grams have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands, and texts that agree on a band meet in a
shuffle on its hash. Texts that meet, directly or through others, form a
candidate group. Inside a group texts are compared on their full n-gram sets.
A large group is cut by set size into levels, such that similar texts lie in one
level or in neighbouring ones, and each level into blocks of a bounded number of
texts and bytes. A pair of blocks that may hold similar texts is one unit of
work, so no task holds a whole group and no table lists all pairs: a unit
returns the number of links of each text and one link per text to join it up.

Equal texts are compared once, as one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.llm.arrays import BYTE_VALUES, POSITION_VALUES, mix, ngrams, slices, words
from shipflow.llm.components import components
from shipflow.llm.exact_copies import one_row_each
from shipflow.llm.tables import kept, likely_in, text_or_empty
from shipflow.runs import ship_code

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: A block has about this many texts and bytes at most; a longer text has a block to itself or shares it with few.
BLOCK_TEXTS, BLOCK_BYTES = 512, 4 << 20
_SLICE_BYTES = 1 << 20  # text worked on at once; its arrays take some 100 times as much
_COLUMNS = 4096


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that still finds a pair at ``similarity`` with ``recall``."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity**rows))))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no choice of bands reaches the recall with so few hashes")
    return best


def band_hashes(grams: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band hashes of each row's n-grams, shape (rows of text, bands); every row must have an n-gram."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(at) - 1, bands), np.uint64)
    keys = mix(np.arange(2 * bands * rows, dtype=np.uint64) + POSITION_VALUES[200]).astype(np.uint32).reshape(2, bands, rows)
    for band in range(bands):
        total = np.full(len(at) - 1, band + 1, np.uint64)
        for row in range(rows):
            least = np.minimum.reduceat(short * (keys[0, band, row] | np.uint32(1)) + keys[1, band, row], at[:-1])
            total = mix(total + least * BYTE_VALUES[row])
        out[:, band] = total
    return out


def _sign(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Text digests with their numbers of distinct n-grams and bytes, and band hashes; one row per document that has a word."""
    bands, rows = choose_bands(similarity, recall)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in slices(batch.column("text"), _SLICE_BYTES):
                found = words(data, at)
                grams, ends = ngrams(found.hashes, found.rows, SHINGLE_WORDS)
                some = np.diff(ends) > 0
                if some.any():
                    hashes = band_hashes(grams, np.append(ends[:-1][some], len(grams)), bands, rows)
                    digest = batch.column("digest").slice(row, len(some)).filter(pa.array(some))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(hashes) + 1) * bands, pa.int32()), pa.array(hashes.reshape(-1).view(np.int64)))
                    distinct = [len(np.unique(grams[a:b])) for a, b in zip(ends[:-1][some], ends[1:][some])]
                    yield pa.record_batch([digest, pa.array(distinct, pa.int64()), pa.array(np.diff(at)[some], pa.int64()), lists], ["digest", "grams", "bytes", "bands"])
            pa.default_memory_pool().release_unused()

    return docs.select("digest", F.lower("text").alias("text")).mapInArrow(run, "digest binary, grams bigint, bytes bigint, bands array<bigint>")


def _units(groups: DataFrame, similarity: float, most_texts: int, most_bytes: int) -> DataFrame:
    """Which blocks each text of a candidate group is compared with: digest, root, block, low, high.

    ``groups`` has digest, root, grams and bytes. A unit is named by its two
    blocks, low and high. Sets whose sizes differ by more than a factor of
    1 / ``similarity`` cannot be similar, so a text meets the blocks of its own
    level and the two beside it. A group that fits one block has one unit.
    """
    step = max(-np.log(similarity), 0.01) * (1 + 1e-9)
    groups = groups.withColumn("level", F.floor(F.log(F.col("grams").cast("double")) / step))
    levels = groups.groupBy("root", "level").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / most_texts, size / most_bytes))

    # A group has some hundred levels at most, as their sizes grow geometrically.
    by_level = F.map_from_entries(F.collect_list(F.struct("level", blocks(F.col("n"), F.col("bytes")))))
    plans = levels.groupBy("root").agg(by_level.alias("blocks"), blocks(F.sum("n"), F.sum("bytes")).alias("all"))
    own = groups.join(plans, "root").withColumn("level", F.when(F.col("all") > 1, F.col("level")).otherwise(0))
    own = own.withColumn("blocks", F.when(F.col("all") > 1, F.col("blocks")).otherwise(F.create_map(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))))

    def named(level: Column, number: Column) -> Column:
        return F.shiftleft(level, 32) + number

    def blocks_of(level: Column) -> Column:
        return F.when(F.col("blocks")[level] > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks")[level] - 1), lambda i: named(level, i)))

    beside = [F.coalesce(blocks_of(F.col("level") + i), F.array().cast("array<bigint>")) for i in (-1, 0, 1)]
    block = named(F.col("level"), F.pmod(F.xxhash64("digest"), F.col("blocks")[F.col("level")]))
    met = own.select("digest", "root", block.alias("block"), F.explode(F.concat(*beside)).alias("other"))
    return met.select("digest", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _compare(first: list[np.ndarray], second: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which texts of the one list are similar to which of the other, given their sorted n-gram sets."""
    sizes = [np.array([len(s) for s in sets]) for sets in (first, second)]
    flat = np.concatenate([*first, *second])
    owner = np.repeat(np.arange(len(first) + len(second)), np.concatenate(sizes))
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = np.cumsum(shared)[column[shared[column]]] - 1, owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(first), len(second)), np.float32)
    for a in range(0, int(shared.sum()), _COLUMNS):
        lo, hi = np.searchsorted(column, [a, a + _COLUMNS])
        held = np.zeros((len(first) + len(second), _COLUMNS), np.float32)
        held[owner[lo:hi], column[lo:hi] - a] = 1
        common += held[: len(first)] @ held[len(first) :].T
    return common >= similarity * (sizes[0][:, None] + sizes[1] - common) - 1e-3


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's component, for a symmetric matrix of links."""
    roots, members = np.arange(len(linked)), len(linked)
    while True:
        least = np.where(linked, roots, members).min(1, initial=members)
        after = np.minimum(roots, least)
        after = after[after]
        if (after == roots).all():
            return roots
        roots = after


def _links_in_unit(unit: pa.Table, similarity: float) -> pa.Table:
    """Links between the two blocks of a unit, or within its only block."""
    unit = unit.sort_by("digest")
    sets: list[np.ndarray] = []
    for _, data, at in slices(unit.column("text").combine_chunks(), _SLICE_BYTES):
        found = words(data, at)
        grams, ends = ngrams(found.hashes, found.rows, SHINGLE_WORDS)
        sets += [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    block = unit.column("block").to_numpy()
    low, high = unit.column("low")[0].as_py(), unit.column("high")[0].as_py()
    linked = np.zeros((len(sets), len(sets)), bool)
    if low == high:
        linked[:] = _compare(sets, sets, similarity)
        np.fill_diagonal(linked, False)
    elif (block == low).any() and (block == high).any():
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = _compare([sets[i] for i in first], [sets[i] for i in second], similarity)
        linked[np.ix_(first, second)], linked[np.ix_(second, first)] = found, found.T
    digest = unit.column("digest").combine_chunks()
    links = pa.table({"digest": digest, "links": pa.array(linked.sum(1), pa.int64()), "root": digest.take(pa.array(_roots(linked)))})
    pa.default_memory_pool().release_unused()  # workers live on, and later steps need the memory
    return links


def link_near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Groups of near copies among the documents' texts.

    Returns one row per document: doc_id, digest (of the lower-cased text),
    class_digest (the same for all texts of a group of near copies), class_id
    (the smallest doc_id in the group), n_links (other texts with at least the
    similarity; equal texts count as one) and copies (documents with the same
    text). Case and punctuation do not matter for similarity. A text with fewer
    than five words has one n-gram of all its words; a text without words, or a
    null one, is linked only to equal texts. class_id is null if no document of
    the group has an id.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower(text_or_empty()).alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))
    ids = kept(docs.select("doc_id", "digest"), "digests")
    texts = ids.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))

    signed = _sign(docs, similarity, recall).groupBy("digest").agg(*[F.first(c).alias(c) for c in ("grams", "bytes", "bands")])
    signed = kept(signed, "signatures")
    banded = signed.select("digest", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("digest").alias("head"), F.count("*").alias("n")).where("n > 1").select("band", "head")
    met = banded.join(heads, "band").select(F.col("digest").alias("a"), F.col("head").alias("b"))
    groups = kept(_with_roots(components(met)).join(signed.drop("bands"), "digest"), "groups")

    # One document per text carries it to the comparison; texts that met no other are never shuffled.
    wanted = texts.join(groups.select("digest"), "digest").select("digest", F.col("first_id").alias("doc_id"))
    once = likely_in(docs, wanted, "digest", "doc_id").select("digest", "text").dropDuplicates(["digest"])
    units = once.join(_units(groups, similarity, BLOCK_TEXTS, BLOCK_BYTES), "digest")
    found = units.groupBy("root", "low", "high").applyInArrow(lambda t: _links_in_unit(t, similarity), "digest binary, links bigint, root binary")
    found = kept(found, "found")

    classes = _with_roots(components(found.select(F.col("digest").alias("a"), F.col("root").alias("b"))))
    links = found.groupBy("digest").agg(F.sum("links").alias("n_links"))
    named = texts.join(classes, "digest", "left").join(links, "digest", "left").withColumn("class_digest", F.coalesce("root", "digest"))
    named = kept(named.select("digest", "class_digest", "first_id", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    least = named.groupBy("class_digest").agg(F.min("first_id").alias("class_id"))
    named = named.join(least, "class_digest").drop("first_id")
    return ids.join(named, "digest").select("doc_id", "digest", "class_digest", "class_id", "n_links", "copies")


def _with_roots(found: DataFrame) -> DataFrame:
    """Components with a row for each root too: digest, root."""
    rows = found.select(F.col("node").alias("digest"), "root")
    return rows.unionByName(rows.select(F.col("root").alias("digest"), "root").distinct())


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near copies, with its columns as they were.

    The text with the smallest digest stays. Of the documents that have it, in
    whatever case, the one with the smallest doc_id stays; null ids come last,
    and rows that repeat both id and text leave one row.
    """
    heads = link_near_copies(docs, similarity).where("digest = class_digest").groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    first = heads.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "n")).alias("first"))
    first = kept(first.select("digest", F.col("first.doc_id").alias("doc_id"), F.col("first.n").alias("repeats")), "near-firsts")
    return one_row_each(docs, F.unhex(F.md5(F.lower(text_or_empty()).cast("binary"))), first)
