"""A language's vocabulary as minimal acyclic transducers that turn terms into their ordinals.

A transducer is built from sorted terms one after another: once a term leaves
a branch, the branch is final and is merged with an equal one seen before.
Each transition carries the number of terms that sort before those behind it, so
adding up along a term gives its ordinal. A vocabulary of any size is a table of
transducers for ``SHARD_TERMS`` consecutive terms each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.llm.tables import kept
from shipflow.operators.common import sequence_within
from shipflow.runs import ship_code

SHARD_TERMS = 50_000
#: Transducers that are sent to every task at once; a larger vocabulary is worked off in several passes.
PASS_BYTES = 64 << 20


class Transducer:
    """Transitions sorted by (state, byte), with the state that each leads to and the ordinals that it skips."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.skips, self.final = keys, targets, skips, final

    @classmethod
    def build(cls, terms: Sequence[bytes]) -> Transducer:
        """The minimal transducer of distinct terms in ascending order; the empty term cannot be one."""
        known: dict[tuple, int] = {}  # finished states by what they accept
        states: list[tuple[bool, list[tuple[int, int]]]] = []  # finished states: is it final, its transitions
        sizes: list[int] = []  # terms accepted from a finished state
        open_states: list[list] = [[False, []]]  # along the last term: is it final, its transitions

        def finish(depth: int, last: bytes) -> None:
            while len(open_states) > depth + 1:
                final, edges = open_states.pop()
                shape = (final, tuple(edges))
                state = known.get(shape)
                if state is None:
                    state = known[shape] = len(states)
                    states.append((final, edges))
                    sizes.append(final + sum(sizes[target] for _, target in edges))
                open_states[-1][1].append((last[len(open_states) - 1], state))

        last = b""
        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(term, last)) if a != b), min(len(term), len(last)))
            finish(shared, last)
            open_states += [[False, []] for _ in term[shared:]]
            open_states[-1][0] = True
            last = term
        finish(0, last)
        states.append((open_states[0][0], open_states[0][1]))

        # The start state was finished last and becomes state 0.
        number = len(states) - 1
        keys, targets, skips = [], [], []
        for state in range(number, -1, -1):
            final, edges = states[state]
            before = int(final)
            for byte, target in edges:
                keys.append((number - state) * 256 + byte)
                targets.append(number - target)
                skips.append(before)
                before += sizes[target]
        final = np.array([s[0] for s in reversed(states)], bool)
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(skips, np.int32), final)

    def to_bytes(self) -> bytes:
        """The arrays one after another, after their lengths."""
        sizes = np.array([len(self.keys), len(self.final)], np.int64)
        return b"".join(a.tobytes() for a in (sizes, self.keys, self.targets, self.skips, self.final))

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        edges, states = np.frombuffer(data, np.int64, 2)
        keys = np.frombuffer(data, np.int64, edges, 16)
        targets = np.frombuffer(data, np.int32, edges, 16 + 8 * edges)
        skips = np.frombuffer(data, np.int32, edges, 16 + 12 * edges)
        return cls(keys, targets, skips, np.frombuffer(data, bool, states, 16 + 16 * edges))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Ordinals, from 0, of the terms that the spans of ``data`` hold; -1 for what is no term. All spans advance together."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        alive, at = np.arange(len(starts)), starts.astype(np.int64)
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        while len(alive):
            done = at == ends[alive]
            accepted = done & self.final[state]
            found[alive[accepted]] = total[accepted]
            alive, at, state, total = (a[~done] for a in (alive, at, state, total))
            key = state * 256 + data[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes_on = self.keys[edge] == key
            alive, at, edge, total = alive[goes_on], at[goes_on] + 1, edge[goes_on], total[goes_on]
            state, total = self.targets[edge].astype(np.int64), total + self.skips[edge]
        return found


def build_vocabulary(numbered: DataFrame) -> DataFrame:
    """The transducers of numbered terms (lang, term, ordinal).

    Returns lang, first (the ordinal of the shard's first term), terms (how many
    it has) and transducer.
    """
    ship_code(numbered.sparkSession)
    shards = numbered.select("lang", "term", "ordinal", F.floor(F.col("ordinal") / SHARD_TERMS).cast("bigint").alias("shard"))

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("ordinal")
        built = Transducer.build([t.encode() for t in shard.column("term").to_pylist()])
        return pa.table({"lang": shard.column("lang")[:1], "first": shard.column("ordinal")[:1], "terms": pa.array([len(shard)], pa.int64()), "transducer": pa.array([built.to_bytes()], pa.binary())})

    return kept(shards.groupBy("lang", "shard").applyInArrow(build, "lang string, first bigint, terms bigint, transducer binary"), "vocabulary")


def number_terms(terms: DataFrame) -> DataFrame:
    """The distinct terms (lang, term) with their ordinals, from 0, in their language in the order of their UTF-8 bytes."""
    numbered = sequence_within(terms.select("lang", "term"), ["lang"], ["term"], "ordinal", "bigint")
    return numbered.withColumn("ordinal", F.col("ordinal") - 1)


def passes(vocabulary: DataFrame) -> Iterator[dict[str, list[tuple[int, Transducer]]]]:
    """The transducers by language, in portions of at most ``PASS_BYTES``: each language's shards with their first ordinals."""
    sizes = vocabulary.select("lang", "first", F.octet_length("transducer").alias("bytes")).orderBy("lang", "first").collect()
    portion, size = [], 0
    for i, shard in enumerate(sizes):
        portion.append((shard["lang"], shard["first"]))
        size += shard["bytes"]
        if i + 1 == len(sizes) or size + sizes[i + 1]["bytes"] > PASS_BYTES:
            low, high = (F.struct(F.lit(lang).alias("lang"), F.lit(first).cast("bigint").alias("first")) for lang, first in (portion[0], portion[-1]))
            held: dict[str, list[tuple[int, Transducer]]] = {}
            for row in vocabulary.where(F.struct("lang", "first").between(low, high)).collect():
                held.setdefault(row["lang"], []).append((row["first"], Transducer.from_bytes(bytes(row["transducer"]))))
            yield held
            portion, size = [], 0
