"""Removal of passages of 200 bytes or more that occur more than once in a corpus.

Equal strings of 200 bytes contain an equal anchor: the 32-byte piece with the
smallest hash. So texts are cut into overlapping contexts, one for each anchor,
and strings can only repeat among contexts of equal anchors. Those meet in one
task, where a Burrows-Wheeler transform of the contexts is searched breadth
first: extending intervals backwards by one byte at a time gives the common
prefixes of neighbouring suffixes in increasing order, and the search stops at
200 bytes. What is then still undivided occurs more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.llm.arrays import POSITION_VALUES, mix, slices, span_hashes, text_bytes
from shipflow.llm.tables import kept, text_or_empty
from shipflow.runs import ship_code

LEAST_BYTES = 200
ANCHOR_BYTES = 32
#: Bytes of contexts that one task searches at once, about.
SEARCH_BYTES = 2 << 20
_BATCH_BYTES = 150_000
#: Contexts of one anchor that are searched together; beyond that they are cut finer.
MAX_CONTEXTS = 20_000


def anchors(data: np.ndarray, at: np.ndarray, size: int = LEAST_BYTES) -> tuple[np.ndarray, ...]:
    """Contexts of texts: the first and last string of ``size`` bytes that share an anchor, its place and its hash.

    Strings are named by their first byte. Every string that fits in a text is in exactly one context.
    """
    none = np.zeros(0, np.int64)
    if len(data) < size:
        return none, none, none, none.astype(np.uint64)
    grams = np.append(data, np.zeros(ANCHOR_BYTES, np.uint8)).astype(np.uint64)
    step = 1
    while step < ANCHOR_BYTES:
        grams = grams[:-step] * POSITION_VALUES[2 * step] + grams[step:] * POSITION_VALUES[2 * step + 1]
        grams ^= grams >> np.uint64(29)
        step *= 2
    grams = mix(grams[: len(data)])
    window = size - ANCHOR_BYTES + 1
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.append(keys, np.full(-len(keys) % window, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, window)
    up = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(data) - size + 1
    least = (np.minimum(down[:count], up[window - 1 : window - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.arange(count) + size <= np.repeat(at[1:], np.diff(at))[:count]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none, none.astype(np.uint64)
    least = least[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(starts) != 1)]))
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], least[new], grams[least[new]]


def _contexts(docs: DataFrame, size: int) -> DataFrame:
    """Every context of every text: anchor, content (hash), digest of the text, first string, number of strings, bytes before the anchor."""
    names = ["anchor", "content", "digest", "first", "strings", "lead"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in slices(batch.column("text")):
                found = anchors(data, at, size)
                for a in range(0, len(found[0]), 20_000):
                    f, z, place, anchor = (x[a : a + 20_000] for x in found)
                    doc = np.searchsorted(at, f, "right") - 1
                    content = span_hashes(data, f, z + size).view(np.int64)
                    digest = batch.column("digest").take(pa.array(row + doc))
                    sizes = pa.array((z - f + 1).astype(np.int32)), pa.array((place - f).astype(np.int32))
                    yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(content), digest, pa.array(f - at[doc]), *sizes], names)

    return docs.select("digest", "text").mapInArrow(run, "anchor bigint, content bigint, digest binary, first bigint, strings int, lead int")


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the cyclic suffixes of ``text`` (values below 512), sorted by their first ``depth`` symbols at least."""
    key, width = text.astype(np.int64), 1
    for i in range(1, 7):
        key = (key << 9) | np.roll(text, -i)
    width = 7
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if width >= depth:
            return order
        key = rank * len(text) + np.roll(rank, -width)
        width *= 2


def same_prefix_groups(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Number the sorted suffixes so that neighbours have the same number if they share ``size`` symbols.

    Row r of the sorted suffixes comes from place ``back[r]`` of the transform.
    Two neighbouring rows with the same first symbol part at depth d + 1 if a
    row between their places parted from its neighbour at depth d.
    """
    transform = text[order - 1]
    back = np.argsort(transform, kind="stable").astype(np.int32)
    symbols = transform[back]
    parted = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    new = np.flatnonzero(parted)
    open_rows = np.flatnonzero(~parted)
    before, after = back[open_rows - 1] + 1, back[open_rows] + 1
    for _ in range(1, size):
        if not len(new) or not len(open_rows):
            break
        marks = np.zeros(len(text) + 1, np.int32)
        marks[new + 1] = 1
        np.cumsum(marks, out=marks)
        hit = marks.take(after) > marks.take(before)
        new = open_rows[hit]
        parted[new] = True
        open_rows, before, after = open_rows[~hit], before[~hit], after[~hit]
    return np.cumsum(parted) - 1


def repeated_strings(contexts: pa.Array, times: np.ndarray, size: int = LEAST_BYTES) -> np.ndarray:
    """For each byte of the joined contexts, whether a string that begins there occurs more than once.

    ``times`` says how often each context occurs in the corpus.
    """
    data, at = text_bytes(contexts)
    sizes = np.diff(at)
    shift = np.repeat(np.arange(len(sizes)), sizes)
    text = np.full(len(data) + len(sizes), 256, np.int16)  # each context ends in a symbol that no text has
    place = np.arange(len(data)) + shift
    text[place] = data
    groups = np.empty(len(text), np.int64)
    order = suffix_order(text, size)
    groups[order] = same_prefix_groups(text, order, size)
    groups = groups[place]
    weight = np.where(np.arange(len(data)) + size <= np.repeat(at[1:], sizes), np.repeat(times, sizes), 0)
    return (np.bincount(groups, weight)[groups] > 1) & (weight > 0)


def _search_task(task: pa.Table, size: int) -> pa.Table:
    """Runs of repeated strings in the contexts of a task: unit, content, and begin and end of each run."""
    task = task.sort_by("unit").combine_chunks()
    units = task.column("unit").to_numpy()
    lengths = np.cumsum(pa.compute.binary_length(task.column("context")).to_numpy())
    cuts, found = np.append(np.flatnonzero(np.diff(units)) + 1, len(units)), []
    start = 0
    while start < len(units):  # whole units, as many as the processor's cache holds
        fit = np.searchsorted(lengths, (lengths[start - 1] if start else 0) + _BATCH_BYTES)
        end = cuts[np.searchsorted(cuts, max(fit, start + 1))] if fit < len(units) else len(units)
        found.append(_search_batch(task.slice(start, end - start), size))
        start = end
    return pa.concat_tables(found)


def _search_batch(batch: pa.Table, size: int) -> pa.Table:
    repeated = repeated_strings(batch.column("context").combine_chunks(), batch.column("times").to_numpy(), size)
    _, at = text_bytes(batch.column("context"))
    # The last bytes of a context begin no string, so no run crosses into the next one.
    change = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    own = np.searchsorted(at, begin, "right") - 1
    keys = batch.select(["unit", "content"]).take(pa.array(own))
    return keys.append_column("begin", pa.array((begin - at[own]).astype(np.int32))).append_column("end", pa.array((end - at[own]).astype(np.int32)))


def _search(contexts: DataFrame, size: int, most: int, width: int) -> DataFrame:
    """Runs of repeated strings in each context: unit, content, begin, end.

    Contexts (unit, content, times, lead, context) can only have strings in
    common within a unit. A unit of more than ``most`` contexts is cut finer:
    its strings are dealt by their distance from the anchor into cells of
    ``width`` strings, and each cell by the bytes that all its strings would
    share. Cells of one string hold equal strings only, so this ends.
    """
    units = contexts.groupBy("unit").agg(F.count("*").alias("contexts"), F.sum("times").alias("all_times")).where("all_times > 1")
    contexts = kept(contexts.join(units.select("unit", "contexts"), "unit"), "units")
    # A context that occurs several times, alone in its unit, repeats as a whole.
    alone = contexts.where("contexts = 1").select("unit", "content", F.lit(0).alias("begin"), (F.length("context") - size + 1).alias("end"))
    small, large = contexts.where(F.col("contexts").between(2, most)), contexts.where(F.col("contexts") > most)
    total = small.agg(F.sum(F.length("context"))).first()[0] or 0
    task = F.pmod(F.xxhash64("unit"), F.lit(int(total // SEARCH_BYTES) + 1))
    runs = small.select("unit", "content", "times", "context").groupBy(task.alias("task")).applyInArrow(lambda t: _search_task(t, size), "unit bigint, content bigint, begin int, end int").unionByName(alone)
    if large.isEmpty():
        return runs
    strings = F.length("context") - size + 1
    cell = F.explode(F.sequence(F.floor((F.col("lead") - strings + 1) / width), F.floor(F.col("lead") / width)))
    cells = large.select("*", strings.alias("strings"), cell.alias("cell"))
    cells = cells.withColumn("skip", F.greatest(F.lit(0), F.col("lead") - (F.col("cell") + 1) * width + 1).cast("int"))
    cells = cells.withColumn("last", F.least(F.col("strings") - 1, F.col("lead") - F.col("cell") * width).cast("int"))
    piece = F.expr(f"substring(context, skip + 1, last - skip + {size})")
    common = F.expr(f"substring(context, cast(lead - cell * {width} + 1 as int), {size - width + 1})")
    cells = kept(cells.select("unit", "content", "times", "skip", (F.col("lead") - F.col("skip")).alias("lead"), piece.alias("context"), F.xxhash64("unit", "cell", common).alias("finer")), "cells")
    cells = cells.withColumn("piece", F.xxhash64("context"))
    merged = cells.groupBy(F.col("finer").alias("unit"), F.col("piece").alias("content")).agg(F.sum("times").alias("times"), F.first("lead").alias("lead"), F.first("context").alias("context"))
    found = _search(merged, size, most, max(width // 6, 1)).select(F.col("unit").alias("finer"), F.col("content").alias("piece"), "begin", "end")
    back = cells.select("unit", "content", "skip", "finer", "piece").join(found, ["finer", "piece"])
    return runs.unionByName(back.select("unit", "content", (F.col("begin") + F.col("skip")).alias("begin"), (F.col("end") + F.col("skip")).alias("end")))


def find_repeats(docs: DataFrame, size: int = LEAST_BYTES, max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Repeated parts of texts: digest (of the text) and runs, an array of first and end byte that may overlap.

    ``docs`` has digest and text. Copies of a text are occurrences of their own.
    """
    ship_code(docs.sparkSession)
    found = kept(_contexts(docs, size), "contexts")
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # Written before it is grouped, so that Spark may split the join of an anchor that many texts share.
    shared = kept(found.join(again, "anchor"), "shared-contexts")
    shared = kept(shared.groupBy("anchor", "content", "digest", "first", "strings", "lead").agg(F.count("*").alias("times")), "shared")
    place = F.min(F.struct("digest", "first", "strings", "lead")).alias("place")
    distinct = shared.groupBy("anchor", "content").agg(F.sum("times").alias("times"), place).select("anchor", "content", "times", "place.*")
    # One text's contexts are cut out of one copy of it.
    cuts = distinct.groupBy("digest").agg(F.collect_list(F.struct("anchor", "content", "times", "first", "strings", "lead")).alias("cuts"))
    texts = docs.join(cuts.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
    cut = texts.join(cuts, "digest").select(F.col("text").cast("binary").alias("text"), F.explode("cuts").alias("c"))
    context = F.expr(f"substring(text, cast(c.first + 1 as int), c.strings + {size - 1})").alias("context")
    contexts = cut.select(F.col("c.anchor").alias("unit"), "c.content", "c.times", "c.lead", context)
    runs = _search(contexts, size, max_contexts, size // 4).withColumnRenamed("unit", "anchor")
    parts = shared.join(runs, ["anchor", "content"])
    run = F.struct((F.col("first") + F.col("begin")).alias("first"), (F.col("first") + F.col("end") + size - 1).alias("end"))
    return parts.groupBy("digest").agg(F.collect_list(run).alias("runs"))


def remove_repeats(docs: DataFrame, size: int = LEAST_BYTES, max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Cut out every byte that lies in a string of ``size`` bytes that also begins anywhere else in the corpus.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (of
    removed bytes in a row) and rest (the remaining bytes, joined). All
    occurrences go, the first one too. A null text counts as empty; texts
    shorter than ``size`` stay whole. Rows are neither dropped nor merged.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))
    runs = find_repeats(docs.select("digest", "text"), size, max_contexts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in slices(batch.column("text")):
                runs = batch.column("runs").slice(row, len(at) - 1)
                doc = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
                first, end = (x.to_numpy() for x in runs.flatten().flatten())
                marks = np.zeros(len(data) + 1, np.int64)
                np.add.at(marks, at[doc] + first, 1)
                np.add.at(marks, at[doc] + end, -1)
                gone = np.cumsum(marks[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = at[:-1][np.diff(at) > 0]
                begins[heads] = gone[heads]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[at]) for x in (gone, begins))
                left = np.concatenate([[0], np.cumsum(~gone)])[at]
                rest = pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
                ids = batch.column("doc_id").slice(row, len(runs))
                yield pa.record_batch([ids, pa.array(np.diff(at)), pa.array(removed), pa.array(spans), rest], ["doc_id", "n_bytes", "n_removed", "n_spans", "rest"])

    marked = docs.join(runs, "digest", "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, rest binary")
