"""Documents linked by shared three-word shingles, found with circulant MinHash.

One permutation scrambles the shingles and a second one orders them. Shifting
the second by one place after another gives all coordinates of a signature, so
two permutations do the work of many. Signatures are cut into bands, and
documents that agree on a band are candidates. What makes a link is the exact
Jaccard similarity of the full shingle sets.

Candidates of a band are first compared with one of them, the most typical,
which settles large groups of copies in one step per document. Only texts that this leaves
apart are compared further. Distances to the typical text then rule out most
pairs, as two texts cannot be closer than their distances differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.llm.arrays import mix, ngrams, slices, words
from shipflow.llm.components import components
from shipflow.llm.near_copies import choose_bands
from shipflow.llm.tables import kept, text_or_empty
from shipflow.runs import ship_code

SHINGLE_WORDS = 3
PERCENT = 85
RECALL = 0.99999
MOST_HASHES = 160
#: Texts are compared in blocks of about so many, and of about so many shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 20
#: Words are separated by ASCII white space alone.
WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_CHUNK = 1 << 16


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers without visible order."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates for each run of shingles, none of them empty; ``at`` has the starts and the end."""
    scrambled = mix(shingles).astype(np.uint32)
    out = np.empty((len(at) - 1, size), np.uint32)
    first = 0
    while first < len(at) - 1:  # in chunks that stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(at, at[first] + _CHUNK, "right")) - 1)
        part, starts = scrambled[at[first] : at[last]], at[first:last] - at[first]
        for shift in range(size):
            out[first:last, shift] = np.minimum.reduceat(_permute(part - np.uint32(shift)), starts)
        first = last
    return out


def _shingle_sets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in ascending order, and where each row's begin, with the end last."""
    found = words(_LOWER[data], at, WORD_BYTES)
    shingles, ends = ngrams(found.hashes, found.rows, SHINGLE_WORDS)
    row = np.repeat(np.arange(len(at) - 1), np.diff(ends))
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(at)))


def _sign(docs: DataFrame, percent: int, recall: float) -> DataFrame:
    """Per document: the size and a digest of its shingle set, and its bands; both null without words."""
    bands, rows = choose_bands(percent / 100, recall, MOST_HASHES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in slices(batch.column("text")):
                shingles, ends = _shingle_sets(data, at)
                sizes = np.diff(ends)
                some = np.flatnonzero(sizes)
                starts = np.append(ends[some], len(shingles))
                digest = np.zeros((len(sizes), 2), np.uint64)
                hashes = np.zeros((len(sizes), bands), np.uint64)
                if len(some):
                    digest[some, 0] = np.add.reduceat(shingles, starts[:-1])
                    digest[some, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), starts[:-1])
                    coordinates = signatures(shingles, starts, bands * rows).reshape(-1, bands, rows)
                    total = np.arange(bands, dtype=np.uint64)[None, :]
                    for i in range(rows):
                        total = mix(total + coordinates[:, :, i])
                    hashes[some] = total
                counts = np.where(sizes > 0, bands, 0)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(hashes[some].reshape(-1).view(np.int64)))
                texts = pa.array([d.tobytes() if n else None for d, n in zip(digest, sizes)], pa.binary())
                own = [batch.column(c).slice(row, len(sizes)) for c in ("doc_id", "key")]
                yield pa.record_batch([*own, pa.array(sizes, pa.int64()), texts, lists], ["doc_id", "key", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, key binary, n_shingles bigint, digest binary, bands array<bigint>")


class _Sets:
    """The shingle sets of a table of texts."""

    def __init__(self, texts: pa.ChunkedArray):
        parts = [_shingle_sets(data, at) for _, data, at in slices(texts)]
        self.flat = np.concatenate([flat for flat, _ in parts])
        self.sizes = np.concatenate([np.diff(at) for _, at in parts])
        self.at = np.append(0, np.cumsum(self.sizes))

    def __getitem__(self, i: int) -> np.ndarray:
        return self.flat[self.at[i] : self.at[i + 1]]

    def common(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many shingles the set shares with each of the others, which are ascending and not empty sets."""
        own, sizes = self[i], self.sizes[others]
        starts = np.append(0, np.cumsum(sizes))
        flat = self.flat[np.repeat(self.at[others] - starts[:-1], sizes) + np.arange(starts[-1])]
        place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        return np.add.reduceat((own[place] == flat).astype(np.int64), starts[:-1])


def _compare_with_head(unit: pa.Table, percent: int) -> pa.Table:
    """The distance of each text of the unit to its head, and whether they are linked."""
    unit = unit.sort_by([("is_head", "descending")])
    sets = _Sets(unit.column("text"))
    others = np.arange(1, len(unit))
    common = sets.common(0, others)
    union = sets.sizes[0] + sets.sizes[1:] - common
    columns = [unit.column("head")[1:], unit.column("digest")[1:], pa.array(1 - common / union), pa.array(100 * common >= percent * union)]
    return pa.table(columns, ["head", "digest", "distance", "linked"])


def _join_groups(unit: pa.Table, percent: int) -> pa.Table:
    """Links between texts of different components, enough to join those that belong together.

    Texts marked ``left`` are compared with those marked ``right``.
    """
    sets = _Sets(unit.column("text"))
    _, component = np.unique(unit.column("root").combine_chunks().dictionary_encode().indices.to_numpy(), return_inverse=True)
    left, right, distance = (unit.column(c).to_numpy() for c in ("left", "right", "distance"))
    a, b = [], []
    for i in np.flatnonzero(left):
        near = np.abs(distance - distance[i]) <= 1 - percent / 100 + 1e-9
        alike = (100 * sets.sizes >= percent * sets.sizes[i]) & (100 * sets.sizes[i] >= percent * sets.sizes)
        others = np.flatnonzero(right & (component != component[i]) & near & alike)
        if len(others):
            common = sets.common(i, others)
            for j in others[100 * common >= percent * (sets.sizes[i] + sets.sizes[others] - common)]:
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    a.append(i)
                    b.append(j)
    digest = unit.column("digest")
    return pa.table([digest.take(pa.array(a, pa.int64())), digest.take(pa.array(b, pa.int64()))], ["a", "b"])


def _blocks() -> Column:
    """Into how many blocks a group of texts is cut, so that none holds too many or too long ones."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.lit(1)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(blocks)).cast("int")


def link_by_shingles(docs: DataFrame, percent: int = PERCENT, recall: float = RECALL) -> DataFrame:
    """Groups of documents that are linked, directly or through others, by shared shingles.

    Two documents are linked if they share at least ``percent`` of the distinct
    three-word shingles that either has. Returns one row per document: doc_id,
    n_shingles and component_id, the smallest doc_id of its group.

    Only A-Z is lower-cased, and punctuation belongs to words. A document of one
    or two words has them as its only shingle. One without words, or with a null
    text, has none and is a group of its own. Rows that repeat a doc_id are
    documents of their own. A group whose documents all lack an id has a null
    component_id. Other columns do not matter.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")).withColumn("key", F.unhex(F.md5(F.col("text").cast("binary"))))
    signed = kept(_sign(docs, percent, recall), "signed")
    links = _find_links(docs, signed, percent)
    groups = components(links).select(F.col("node").alias("digest"), "root")

    # One row per set of shingles, however many documents have it.
    sets = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    sets = kept(sets.join(groups, "digest", "left").withColumn("root", F.coalesce("root", "digest")), "sets")
    least = sets.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = sets.join(least, "root").select("digest", "component_id")
    with_words = signed.where("digest is not null").join(named, "digest").select("doc_id", "n_shingles", "component_id")
    return with_words.unionByName(signed.where("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _find_links(docs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Links between shingle sets, enough to join all that belong together: a, b."""
    some = F.struct("doc_id", "key")
    sets = signed.where("digest is not null").groupBy("digest").agg(F.min(some).alias("one"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    banded = sets.select("digest", "one", "n_shingles", F.explode("bands").alias("band"))
    busy = banded.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    met = kept(banded.join(busy, "band"), "met")

    # The text that meets most others is the most typical one of its bands.
    crowd = met.groupBy("digest").agg(F.sum("met").alias("crowd"))
    heads = met.join(crowd, "digest").groupBy("band").agg(F.max(F.struct("crowd", "digest")).alias("head")).select("band", F.col("head.digest").alias("head"))
    pairs = kept(met.join(heads, "band").where("digest <> head").select("head", "digest", "n_shingles").distinct(), "pairs")
    texts = kept(_texts(docs, met), "texts")

    cut = pairs.groupBy("head").agg(_blocks().alias("blocks"))
    others = pairs.join(cut, "head").select("head", _block("blocks").alias("block"), "digest", F.lit(False).alias("is_head"))
    own = cut.select("head", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("head").alias("digest"), F.lit(True).alias("is_head"))
    units = others.unionByName(own).join(texts, "digest").groupBy("head", "block")
    measured = kept(units.applyInArrow(lambda t: _compare_with_head(t, percent), "head binary, digest binary, distance double, linked boolean"), "measured")
    links = measured.where("linked").select(F.col("head").alias("a"), F.col("digest").alias("b"))
    return links.unionByName(_rest(measured, links, texts, percent))


def _texts(docs: DataFrame, met: DataFrame) -> DataFrame:
    """One text for each shingle set that met another: digest, n_shingles, text."""
    wanted = met.groupBy("digest").agg(F.first("one").alias("one"), F.first("n_shingles").alias("n_shingles"))
    wanted = wanted.select("digest", "n_shingles", F.col("one.doc_id").alias("id"), F.col("one.key").alias("key"))
    found = docs.withColumnRenamed("key", "own_key").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")))
    return found.select("digest", "n_shingles", "text").dropDuplicates(["digest"])


def _rest(measured: DataFrame, links: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that comparing with heads did not show: between texts that met the same head and are not yet joined."""
    groups = components(links).select(F.col("node").alias("digest"), "root")
    groups = groups.unionByName(groups.select(F.col("root").alias("digest"), "root").distinct())
    joined = measured.select("head", "digest", "distance").join(groups, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    joined = kept(joined.join(groups.select(F.col("digest").alias("head"), F.col("root").alias("head_root")), "head", "left").withColumn("apart", ~F.col("root").eqNullSafe(F.coalesce("head_root", "head"))), "apart")

    # Texts joined to their head take part if one that is apart could be near enough to them.
    reach = joined.where("apart").groupBy("head").agg(F.min("distance").alias("nearest"))
    left = joined.join(reach, "head").where(F.col("apart") | (F.col("distance") >= F.col("nearest") - (1 - percent / 100) - 1e-9))
    left = left.join(texts.select("digest", "n_shingles"), "digest").select("head", "digest", "distance", "root", "apart", "n_shingles")
    sizes = left.groupBy("head").agg(_blocks().alias("blocks"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    outer = left.where("apart").groupBy("head").agg(_blocks().alias("outer_blocks"))
    left = left.join(sizes, "head").join(outer, "head")

    # Every block of texts that are apart meets every block of the group.
    rows = ["head", "digest", "distance", "root"]
    rights = left.select(*rows, F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("low"), _block("blocks").alias("high"), F.lit(False).alias("left"))
    lefts = left.where("apart").select(*rows, _block("outer_blocks").alias("low"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("high"), F.lit(True).alias("left"))
    units = rights.unionByName(lefts).groupBy("head", "low", "high", "digest", "distance", "root").agg(F.bool_or("left").alias("left"), F.bool_or(~F.col("left")).alias("right"))
    units = units.join(texts.select("digest", "text"), "digest").groupBy("head", "low", "high")
    return kept(units.applyInArrow(lambda t: _join_groups(t, percent), "a binary, b binary"), "joined")
