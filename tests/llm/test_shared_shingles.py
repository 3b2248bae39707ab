"""Groups by shared shingles against all pairs compared one by one."""

from __future__ import annotations

import re

import pytest

from shipflow.llm import queries, shared_shingles
from shipflow.llm.tables import read_table

from llm.conftest import prose


def shingles(text: str) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def expected(rows) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    distinct = sorted(set(sets) - {frozenset()}, key=len)
    root = {s: s for s in distinct}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if 100 * len(a) < 85 * len(b):
                break
            common = len(a & b)
            if 100 * common >= 85 * (len(a) + len(b) - common):
                root[find(a)] = find(b)
    least = {}
    for (i, _), s in zip(rows, sets):
        if s and i is not None:
            least[find(s)] = min(i, least.get(find(s), i))
    return sorted(((i, len(s), least.get(find(s)) if s else i) for (i, _), s in zip(rows, sets)), key=str)


@pytest.mark.parametrize("block", [4, 256])
def test_equals_all_pairs_on_odd_rows_and_chains_of_edits(spark, odd_rows, none, monkeypatch, block):
    monkeypatch.setattr(shared_shingles, "BLOCK_TEXTS", block)
    base = prose(11, 120).split()

    def edited(*places: int) -> str:
        return " ".join("zz" if i in places else w for i, w in enumerate(base))

    near = [(100 + i, edited(i, (i * 7) % 120)) for i in range(60)]
    far = [(200 + i, edited(*range(i, 120, 29))) for i in range(29)]
    chain = [(300 + i, edited(*range(0, 3 * i, 3))) for i in range(25)]
    rows = [(i, t) for i, t, *_ in odd_rows] + near + far + chain
    got = shared_shingles.link_by_shingles(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)
    assert shared_shingles.link_by_shingles(none).count() == 0


def test_a_folder_equals_all_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    got = queries.link_corpus_by_shingles(spark, folder).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
