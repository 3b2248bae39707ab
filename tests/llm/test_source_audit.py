"""Word comparison of sources against plain loops, and its transducers against sorted lists."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from shipflow.llm import queries, source_audit, vocabulary
from shipflow.llm.tables import read_table

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text: str) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, min_documents: int, top: int) -> set[tuple]:
    used, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        found = terms_of(text)
        used[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang, documents in used.items():
        kept = [t for t, n in documents.items() if n >= min_documents]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(groups.values(), collections.Counter())

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)

        def ranked(source, part, values, most=None):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            out.update((lang, source, part, item, value, i) for i, (item, value) in enumerate(order[:most], 1))

        for s in groups:
            ranked(s, "pair", [(o, sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept)) for o in groups if o != s])
            ranked(s, "term", [(t, (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]], top)
    return out


def test_equals_plain_loops_on_odd_rows(spark, odd, none, monkeypatch):
    monkeypatch.setattr(vocabulary, "SHARD_TERMS", 7)
    monkeypatch.setattr(vocabulary, "PASS_BYTES", 2000)
    rng = random.Random(5)
    words = ["Straße", "漢字", "a", "ab", "abc", "bc", "É", "é", "x-y", "don't", *[chr(97 + i) * 3 for i in range(20)]]
    rows = [(rng.choice(["aa", "bb", None, ""]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randint(0, 12)))) for _ in range(150)]
    rows += [("zz", "only", "rare words"), ("zz", "other", None)]
    docs = odd.select("lang", "source", "text", "score").unionByName(spark.createDataFrame(rows, "lang string, source string, text string"), allowMissingColumns=True)
    got = source_audit.audit_sources(docs, min_documents=3, top=4).collect()
    assert {tuple(r) for r in got} == expected([(r.lang, r.source, r.text) for r in docs.collect()], 3, 4)
    assert len(got) == len(set(got))
    assert source_audit.audit_sources(none).count() == 0


def test_a_folder_equals_plain_loops(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = read_table(spark, folder, "documents").select("lang", "source", "text").collect()
    assert {tuple(r) for r in queries.audit_corpus_sources(spark, folder).collect()} == expected(rows, 10, 10)


def test_transducers_number_terms_and_share_endings():
    rng = random.Random(3)
    terms = sorted({bytes(rng.choices(b"ab\xc3\xa9", k=rng.randint(1, 9))) for _ in range(3000)})
    built = vocabulary.Transducer.from_bytes(vocabulary.Transducer.build(terms).to_bytes())
    other = [t + b"x" for t in terms] + [t[:-1] for t in terms if t[:-1] and t[:-1] not in set(terms)]
    data = np.frombuffer(b"".join(terms + other), np.uint8)
    ends = np.cumsum([len(t) for t in terms + other])
    got = built.ordinals(data, ends - [len(t) for t in terms + other], ends)
    assert got.tolist() == [*range(len(terms)), *[-1] * len(other)]
    # Two stems with the same five endings: start, two stems, one state for the endings, one for the end.
    small = vocabulary.Transducer.build([s + e for s in (b"a", b"b") for e in (b"1", b"2", b"3", b"4", b"5")])
    assert len(small.final) == 3 and len(small.keys) == 7
