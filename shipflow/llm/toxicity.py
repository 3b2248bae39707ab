"""Toxicity by a weighted grammar of clauses.

A learned lexicon says which words and word beginnings insult or threaten, and
how strongly. A small automaton then reads each text clause by clause. It is
the composition of five transducers: insults add their weight, and so do threats
if the clause has a target ("you", "they"), which strengthens it; a negation
before the word weakens it, and reported speech ("said", "quote") weakens the
whole clause. A text's score is a logistic function of its clause weights. How
much each of these counts is learned from the labelled texts too.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.llm.tables import kept, sampled, text_or_empty
from shipflow.runs import ship_code

#: Labelled documents that the lexicon is learned from, about; taken by the hash of their id.
MAX_LABELLED = 20_000
#: Labelled toxic documents an entry needs, and its least log-odds.
LEAST_SUPPORT, LEAST_WEIGHT = 8, 4.0
PREFIX_SIZES = (4, 5, 6)

THREATS = ("kill", "hurt", "destroy", "burn", "shoot", "beat", "attack")
TARGETS = ("you", "your", "he", "she", "they", "them", "him", "her", "tú", "usted", "du", "sie", "tu", "vous")
NEGATIONS = ("not", "no", "never", "isn't", "aren't", "nicht", "kein", "nie", "nunca", "jamais", "pas")
REPORTS = ("said", "says", "wrote", "quoted", "called", "dijo", "sagte", "dit")
NEGATION_REACH = 3  # words between a negation and what it negates

_WORD = re.compile(r"\w+(?:'\w+)?")


class Grammar(NamedTuple):
    """The lexicon's weights by word or beginning (marked by a trailing ``*``), and what the rest of a clause does to them.

    ``threshold`` is the weight at which a text scores 0.5. The values given
    here hold as far as labelled texts do not speak against them.
    """

    weights: dict[str, float]
    slope: float = 2.0
    threshold: float = 1.5
    threat: float = 2.0
    target: float = 1.25
    negated: float = 0.15
    reported: float = 0.15


#: Least and greatest values of a grammar's numbers: a target never weakens a clause, and negation and reports never strengthen it.
_BOUNDS = np.log([[0.2, 20], [0.5, 10], [0.01, 10], [1, 4], [0.01, 1], [0.01, 1]])
#: For each sum that ``Reader.sums`` returns, which of threat, target, negated and reported apply.
_APPLIES = np.array([[threat, target, negated, reported] for target in (0, 1) for reported in (0, 1) for threat in (0, 1) for negated in (0, 1)])
_CAUTION = 1.0  # how strongly the numbers are held to their first values


def learn_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Grammar:
    """Learn the grammar from documents whose label says whether they are toxic.

    An entry's weight is its log-odds between toxic and other documents, in
    clauses without negation or reported speech. Null
    labels and ids are ignored; without toxic documents the lexicon is empty.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sampled(marked.join(docs.select("doc_id"), "doc_id", "left_semi"), "doc_id", max_labelled)
    texts = sample.join(docs.select("doc_id", F.lower(text_or_empty()).alias("text")), "doc_id")
    # Copies of one text are no more evidence than one of them.
    texts = kept(texts.groupBy(F.sha2("text", 256).alias("digest")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")), "labelled")
    weakened = r"(?<![\p{L}'])(?:" + "|".join(NEGATIONS + REPORTS) + r")(?![\p{L}'])"
    plain = F.array_join(F.filter(F.split("text", r"[.!?;\n]"), lambda clause: ~clause.rlike(weakened)), "\n")
    words = F.array_distinct(F.split(plain, r"[^\p{L}\p{N}_']+"))
    forms = F.flatten(F.transform(words, lambda w: F.array(w, *[F.when(F.length(w) > k, F.concat(F.substring(w, 1, k), F.lit("*"))) for k in PREFIX_SIZES])))
    entries = texts.select("toxic", F.explode(F.array_distinct(forms)).alias("entry")).where("entry <> ''")
    entries = entries.groupBy("entry").agg(F.sum("toxic").alias("n_toxic"), F.count("*").alias("n"))
    totals = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = float(totals[0] or 0), float(totals[1] - (totals[0] or 0))
    odds = F.log((F.col("n_toxic") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("n_toxic") + 0.5) / (clean + 1))
    # The sample bounds the number of entries, as each needs several toxic documents of it.
    rows = entries.where(F.col("n_toxic") >= LEAST_SUPPORT).withColumn("weight", odds).where(F.col("weight") >= LEAST_WEIGHT).collect()
    support = {r["entry"]: r["n_toxic"] for r in rows}
    # A beginning that owes its weight to one word says nothing about other words.
    single = {w[:k] + "*" for w, n in support.items() if not w.endswith("*") for k in PREFIX_SIZES if len(w) > k and support.get(w[:k] + "*", 0) < 1.5 * n}
    return _fit_factors(Grammar({r["entry"]: r["weight"] for r in rows if r["entry"] not in single}), texts)


def _fit_factors(grammar: Grammar, texts: DataFrame) -> Grammar:
    """The grammar with the numbers that make the labels of the texts (text, toxic) with a match most likely."""
    ship_code(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(grammar)
        for batch in batches:
            sums = [sum(map(reader.sums, reader.clauses(text)), np.zeros(len(_APPLIES))) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array([x.tolist() for x in sums], pa.list_(pa.float64()))], ["toxic", "sums"])

    found = texts.select("toxic", "text").mapInArrow(run, "toxic int, sums array<double>").where("exists(sums, x -> x > 0)").toArrow()
    if not found.num_rows:
        return grammar
    sums, toxic = np.array(found.column("sums").to_pylist()), found.column("toxic").to_numpy() > 0
    first = np.log(grammar[1:])

    def loss(at: np.ndarray) -> float:
        totals = np.exp(at[0]) * (sums @ np.exp(_APPLIES @ at[2:]) - np.exp(at[1]))
        return np.logaddexp(0, np.where(toxic, -totals, totals)).sum() + _CAUTION * ((at - first) ** 2).sum()

    best, least, step = first, loss(first), 1.0
    while step > 0.02:
        tries = [np.clip(best + move, *_BOUNDS.T) for move in np.concatenate([np.eye(len(first)), -np.eye(len(first))]) * step]
        losses = [loss(x) for x in tries]
        if min(losses) < least - 1e-6:
            best, least = tries[int(np.argmin(losses))], min(losses)
        else:
            step /= 2
    return Grammar(grammar.weights, *np.exp(best).tolist())


class Reader:
    """Runs the composed automaton over texts."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        self.factors = np.exp(_APPLIES @ np.log(grammar[3:]))
        exact = [e for e in grammar.weights if not e.endswith("*")] + list(THREATS)
        begun = {e[:-1] for e in grammar.weights if e.endswith("*")}
        begun = {b for b in begun if not any(b[:k] in begun for k in range(1, len(b)))}
        exact = [w for w in exact if not any(w[:k] in begun for k in range(1, len(w) + 1))]
        parts = [re.escape(w) + r"\b" for w in sorted(exact)] + [re.escape(b) for b in sorted(begun)]
        self.anchor = re.compile(r"\b(?:" + "|".join(parts) + ")")

    def weight(self, word: str) -> float:
        """The word's weight in the lexicon, the largest of its entries'."""
        weights = self.grammar.weights
        return max([weights.get(word, 0.0), *(weights.get(word[:k] + "*", 0.0) for k in PREFIX_SIZES if len(word) > k)])

    def sums(self, words: list[str]) -> np.ndarray:
        """Weights of one clause's insults and number of its threats, by what applies to them."""
        found, negated_until, target, reported = [0.0] * 4, -1, False, False
        for i, word in enumerate(words):
            if word in NEGATIONS:
                negated_until = i + NEGATION_REACH
            target |= word in TARGETS
            reported |= word in REPORTS
            if own := self.weight(word):
                found[i <= negated_until] += own
            elif word in THREATS:
                found[2 + (i <= negated_until)] += 1
        if not target:
            found[2:] = 0.0, 0.0
        sums = np.zeros(len(_APPLIES))
        place = 8 * target + 4 * reported
        sums[place : place + 4] = found
        return sums

    def clause(self, words: list[str]) -> float:
        """Weight of one clause."""
        return float(self.sums(words) @ self.factors)

    def clauses(self, text: str) -> Iterator[list[str]]:
        """The words of each clause with a word of the lexicon or a threat."""
        end = 0
        for found in self.anchor.finditer(text):
            if found.start() < end:
                continue
            start = max(text.rfind(mark, end, found.start()) for mark in ".!?;\n") + 1
            stop = _CLAUSE_END.search(text, found.end())
            start, end = max(start, end), stop.start() if stop else len(text)
            yield _WORD.findall(text[start:end])

    def score(self, text: str) -> tuple[float, int]:
        """The text's score from 0 to 1 and the number of its clauses that match."""
        weights = [weight for words in self.clauses(text) if (weight := self.clause(words))]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.grammar.slope * (sum(weights) - self.grammar.threshold))))), len(weights)


_CLAUSE_END = re.compile(r"[.!?;\n]")


@functools.lru_cache(maxsize=2)
def _reader(entries: tuple[tuple[str, float], ...], *numbers: float) -> Reader:
    return Reader(Grammar(dict(entries), *numbers))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Each document's doc_id, score (0 to 1) and toxic_clauses; a null text counts as empty."""
    ship_code(docs.sparkSession)
    key = (tuple(sorted(grammar.weights.items())), *grammar[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(*key)
        for batch in batches:
            found = [reader.score(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int32())], ["doc_id", "score", "toxic_clauses"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower(text_or_empty()).alias("text")).mapInArrow(run, "doc_id bigint, score double, toxic_clauses int")
