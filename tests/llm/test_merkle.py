"""Manifests against a plain tree in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shipflow.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def top(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0]


def expected(rows, arity: int):
    langs = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, leaf(r))):
        langs.setdefault(row.lang, []).append(leaf(row))
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: top(langs[lang], arity) for lang in order}
    return sorted((str(r.doc_id), leaf(r), subroots[r.lang], top([subroots[lang] for lang in order], arity)) for r in rows)


@pytest.mark.parametrize("arity", [2, 8])
def test_digests_equal_a_plain_tree_and_every_path_leads_to_the_root(spark, odd, arity):
    sized = [(i, f"text {i}", lang, None, i) for lang, n in {"one": 1, "eight": 8, "nine": 9, "many": 130, "é": 2}.items() for i in range(n)]
    docs = odd.unionByName(spark.createDataFrame(sized, "doc_id bigint, text string, lang string, source string, n_chars bigint"), allowMissingColumns=True)
    proved = merkle.prove_records(docs, arity=arity).withColumn("folded", merkle.fold_path(F.col("received"), F.col("path"))).collect()
    assert expected(docs.collect(), arity) == sorted((str(r.doc_id), r.leaf, r.subroot, r.root) for r in proved)
    assert all(r.folded == r.root for r in proved)


def test_a_changed_record_does_not_lead_to_the_root(spark, odd):
    received = merkle.record_digest(("doc_id", "source", "lang", "n_chars", F.lower("text")))
    proved = merkle.prove_records(odd, received).withColumn("folded", merkle.fold_path(F.col("received"), F.col("path"))).collect()
    assert any(r.leaf != r.received for r in proved)
    assert all((r.leaf == r.received) == (r.folded == r.root) for r in proved)


def test_no_documents_have_no_manifest(none):
    assert merkle.prove_records(none).count() == 0


def test_null_and_empty_values_differ(spark):
    rows = spark.createDataFrame([(None, ""), ("", None), ("1", "2:"), ("1:2", ":")], "a string, b string")
    assert rows.select(merkle.record_digest(("a", "b")).alias("d")).distinct().count() == 4
