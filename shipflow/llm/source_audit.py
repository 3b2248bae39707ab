"""How far the sources of a corpus diverge in their words: from each other, and from their language as a whole.

Each language keeps the terms that enough of its documents use. A minimal
acyclic transducer holds them; all text runs through it again and comes out as
ordinals and counts, which is all that the comparison needs. Terms with the same
divergence rank by ordinal. Whole numbers are used throughout, so the figures
do not depend on how the work was split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.llm.arrays import slices, spans, words
from shipflow.llm.tables import kept, text_or_empty
from shipflow.llm.vocabulary import build_vocabulary, number_terms, passes
from shipflow.operators.common import top_k_within
from shipflow.runs import ship_code

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Terms are made of ASCII letters and all characters beyond ASCII.
TERM_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_HELD_ROWS = 1 << 19
_BLOCK_TERMS = 1024
_BLOCK_CELLS = 1 << 20


class _Terms(NamedTuple):
    """Distinct terms of a slice of rows: where one of each stands, and for each term in order its row and number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    number: np.ndarray


def _terms(column: pa.Array) -> Iterator[tuple[int, _Terms]]:
    for first, data, at in slices(column):
        data = _LOWER[data]
        found = words(data, at, TERM_BYTES)
        _, one, number = np.unique(found.hashes, return_index=True, return_inverse=True)
        row = np.repeat(np.arange(len(at) - 1), np.diff(found.rows))
        yield first, _Terms(data, found.starts[one], found.ends[one], row, number)


def _codes(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    coded = column.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def _summed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the last column over rows that are otherwise equal, as far as they fit in memory."""
    held, size = [], 0
    for batch in rows:
        held.append(batch)
        size += len(batch)
        if size >= _HELD_ROWS:
            held = [_sum(held)]
            size = len(held[0])
            if size >= _HELD_ROWS // 2:
                yield from held[0].to_batches()
                held, size = [], 0
    if held:
        yield from _sum(held).to_batches()


def _sum(batches: list[pa.RecordBatch | pa.Table]) -> pa.Table:
    table = pa.concat_tables([b if isinstance(b, pa.Table) else pa.Table.from_batches([b]) for b in batches])
    *keys, count = table.column_names
    return table.group_by(keys).aggregate([(count, "sum")]).rename_columns([*keys, count])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each language's terms occur."""
    for batch in batches:
        names, lang = _codes(batch.column("lang"))
        for first, found in _terms(batch.column("text")):
            size = max(len(found.starts), 1)
            pairs = np.sort(found.row * size + found.number)
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            keys, documents = np.unique(lang[first + pairs // size].astype(np.int64) * size + pairs % size, return_counts=True)
            term = spans(found.data, found.starts[keys % size], found.ends[keys % size]).cast(pa.string())
            yield pa.record_batch([names.take(pa.array(keys // size)), term, pa.array(documents, pa.int64())], ["lang", "term", "documents"])


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms that at least ``min_documents`` documents of a language use: lang, term."""
    counted = docs.select("lang", "text").mapInArrow(lambda batches: _summed(_document_counts(batches)), "lang string, term string, documents bigint")
    return counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).select("lang", "term")


def recount(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of the vocabulary's terms per group of documents: group, ordinal, count.

    ``docs`` has columns lang, group (a number) and text.
    """
    counted = docs.sparkSession.createDataFrame([], "group bigint, ordinal bigint, count bigint")
    for transducers in passes(vocabulary):

        def run(batches: Iterator[pa.RecordBatch], transducers=transducers) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs, lang = _codes(batch.column("lang"))
                groups, group = _codes(batch.column("group"))
                for first, found in _terms(batch.column("text")):
                    size = max(len(found.starts), 1)
                    pairs, counts = np.unique(group[first + found.row].astype(np.int64) * size + found.number, return_counts=True)
                    term = pairs % size
                    lang_of = np.zeros(len(groups), np.int64)
                    lang_of[group] = lang
                    for code, name in enumerate(langs.to_pylist()):
                        own = np.flatnonzero(lang_of[pairs // size] == code)
                        for start, transducer in transducers.get(name, ()) if len(own) else ():
                            ordinal = transducer.ordinals(found.data, found.starts[term[own]], found.ends[term[own]])
                            hit = ordinal >= 0
                            columns = [groups.take(pa.array(pairs[own[hit]] // size)), pa.array(ordinal[hit] + start), pa.array(counts[own[hit]], pa.int64())]
                            yield pa.record_batch(columns, ["group", "ordinal", "count"])

        part = docs.select("lang", "group", "text").mapInArrow(lambda batches, run=run: _summed(run(batches)), counted.schema)
        counted = counted.unionByName(kept(part.groupBy("group", "ordinal").agg(F.sum("count").alias("count")), "recounted"))
    return counted


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's occurrences, in billionths and never 0."""
    part = (count + 2).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("bigint") + _whole(part, (total + 2 * terms).cast("decimal(20,0)"))


def _whole(a: Column, b: Column) -> Column:
    """The whole part of a quotient, without rounding."""
    return F.call_function("div", a, b)


def divergence(p: Column, q: Column) -> Column:
    """The triangular discrimination of two shares, rounded down."""
    return _whole((p - q) * (p - q), p + q)


def _pair_sums(block: pa.Table) -> pa.Table:
    """The divergence of each two sources, added up over a block of terms; terms that a source lacks have its least share."""
    block = block.sort_by("place")  # the rows with the least shares, which have the place -1, come first
    sources, source = _codes(block.column("source").combine_chunks())
    ordinal, share_ = (block.column(c).to_numpy() for c in ("place", "p"))
    base = np.zeros(len(sources), np.int64)
    width = int(block.column("width")[0].as_py())
    heads = ordinal < 0
    base[source[heads]] = share_[heads]
    sums = np.zeros((len(sources), len(sources)), np.int64)
    step = max(1, _BLOCK_CELLS // len(sources))
    for start in range(0, width, step):
        cells = np.repeat(base[:, None], min(step, width - start), 1)
        here = (ordinal >= start) & (ordinal < start + step)
        cells[source[here], ordinal[here] - start] = share_[here]
        for i, own in enumerate(cells):
            sums[i] += ((cells - own) ** 2 // (cells + own)).sum(1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([block.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(a)), "item": sources.take(pa.array(b)), "value": pa.array(sums[a, b])})


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the words of each language's sources.

    Returns lang, source, part, item, value and rank. In the part ``pair`` the
    items are the other sources of the language, most different first. In the
    part ``term`` they are the terms that the source uses more than its language
    does, with the ``top`` largest divergences. Equal values rank by the item's
    UTF-8 bytes.

    A null text, language or source counts as an empty one. A source without
    terms takes part with counts of 0; where a language keeps no terms, all its
    values are 0. Repeated rows and ids are documents of their own. Only A-Z is
    lower-cased. An empty table gives no rows; other columns do not matter.
    """
    ship_code(docs.sparkSession)
    blank = F.lit("")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), blank).alias(c) for c in ("lang", "source")], text_or_empty().alias("text"))
    docs = docs.withColumn("group", F.xxhash64("lang", "source"))
    terms = kept(number_terms(kept_terms(docs, min_documents)), "terms")
    names = kept(docs.select("lang", "source", "group").distinct(), "groups")
    counts = recount(docs, build_vocabulary(terms)).join(names, "group").drop("group")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = names.drop("group").join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = kept(groups.fillna(0, ["total", "terms"]), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("terms")))
    shares = kept(shares.select("lang", "source", "ordinal", "count", "p"), "shares")
    return _pairs(groups, shares).unionByName(_telling_terms(groups, counts, shares, terms, top))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of each two sources of a language, summed over blocks of its terms."""
    width, block = F.lit(_BLOCK_TERMS), F.floor(F.col("ordinal") / _BLOCK_TERMS).cast("bigint")
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.ceil(F.col("terms") / width), F.lit(1)).cast("bigint") - 1))
    least = F.when(F.col("terms") > 0, share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms"))).otherwise(1)
    heads = groups.select("lang", "source", "terms", blocks.alias("block"), F.lit(-1).cast("bigint").alias("place"), least.alias("p"))
    heads = heads.withColumn("width", F.least(width, F.col("terms") - F.col("block") * width)).drop("terms")
    cells = shares.select("lang", "source", block.alias("block"), (F.col("ordinal") % width).alias("place"), "p", F.lit(0).cast("bigint").alias("width"))
    sums = heads.unionByName(cells).groupBy("lang", "block").applyInArrow(_pair_sums, "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def _telling_terms(groups: DataFrame, counts: DataFrame, shares: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """The terms that set a source apart from its language."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("count")).join(whole, "lang")
    usual = usual.select("lang", "ordinal", share(F.col("count"), F.col("total"), F.col("terms")).alias("q"))
    more = shares.join(usual, ["lang", "ordinal"]).where("p > q").withColumn("value", divergence(F.col("p"), F.col("q")))
    best = top_k_within(more, ["lang", "source"], [F.desc("value"), F.asc("ordinal")], top, "rank", "ordinal")
    named = best.join(terms, ["lang", "ordinal"])
    return named.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
