"""Exact copies, near copies, benchmark passages and repeated passages, against brute force."""

from __future__ import annotations

import collections
import hashlib
import itertools
import re

from pyspark.sql import functions as F

from shipflow.llm import components, decontamination, exact_copies, near_copies, repeated_passages, tables

from llm.conftest import SCHEMA, prose


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_of_equal_texts_the_largest_id_stays(spark, odd, odd_rows):
    got = exact_copies.DigestIndex.new(spark, 4).admit(odd).collect()
    groups = collections.defaultdict(list)
    for row in odd_rows:
        groups[fold(row[1])].append(row[0])
    want = []
    for text, ids in groups.items():
        stays = max((i for i in ids if i is not None), default=None)
        want += [(i, hashlib.sha256(text.encode()).hexdigest(), stays, len(ids), i == stays) for i in ids]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.digest.hex(), r.keep_id, r.group_size, r.kept)) for r in got)


def test_a_later_batch_meets_the_index(spark):
    index = exact_copies.DigestIndex.new(spark, 4)
    first = spark.createDataFrame([(1, "One"), (2, "one"), (3, "two")], "doc_id bigint, text string")
    later = spark.createDataFrame([(9, "ONE"), (8, "three")], "doc_id bigint, text string")
    answers = [{(r.doc_id, r.keep_id, r.kept) for r in index.admit(batch).collect()} for batch in (first, first, later)]
    assert answers[0] == answers[1] == {(1, 2, False), (2, 2, True), (3, 3, True)}
    assert answers[2] == {(9, 2, False), (8, 8, True)}


def test_dropping_exact_copies_keeps_columns_and_one_row_per_text(spark, odd, odd_rows, none):
    left = exact_copies.drop_copies(odd, exact_copies.DigestIndex.new(spark, 4))
    assert left.columns == odd.columns
    assert sorted(fold(r.text) for r in left.collect()) == sorted({fold(r[1]) for r in odd_rows})
    assert exact_copies.drop_copies(none, exact_copies.DigestIndex.new(spark, 4)).count() == 0


def test_components_of_a_path_a_ring_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30)] + [(40, i) for i in range(41, 60)] + [(70, 70)]
    got = dict(components.components(spark.createDataFrame(links, "a int, b int")).collect())
    assert got == {**{i: 0 for i in range(1, 21)}, 31: 30, 32: 30, **{i: 40 for i in range(41, 60)}}


def shingles(text):
    words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force_across_blocks(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    base = prose(11, 120).split()
    edited = [(100 + i, " ".join(base[:i] + ["zz"] + base[i + 1 :])) for i in range(0, 120, 9)]
    grown = [(200 + i, " ".join(base[:i])) for i in range(20, 120, 4)]  # similar to the next ones only
    rows = [(i, t) for i, t, *_ in odd_rows] + edited + grown + [(300, " ".join(base[:60]) + " " + prose(12, 60))]
    got = near_copies.link_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = sorted({(t or "").lower() for _, t in rows})
    sets = {t: shingles(t) for t in texts}
    linked = {t: [u for u in texts if u != t and sets[t] and sets[u] and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])] for t in texts}

    def group(text):
        seen, todo = {text}, [text]
        while todo:
            todo += (new := [u for u in linked[todo.pop()] if u not in seen])
            seen.update(new)
        return seen

    want = []
    for i, text in rows:
        own = group((text or "").lower())
        least = min((j for j, t in rows if j is not None and (t or "").lower() in own), default=None)
        want.append((i, least, len(linked[(text or "").lower()])))
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.class_id, r.n_links)) for r in got)
    assert max(n for *_, n in want) > 4


def test_rows_are_thinned_out_by_key_without_a_shuffle(spark):
    rows = spark.range(40_000).select(F.expr("nullif(id, 7)").alias("doc_id"), F.expr("unhex(md5(string(id)))").alias("digest"), F.repeat(F.lit("x"), 50).alias("text"))
    wanted = rows.where("doc_id is null or doc_id % 40 = 0").select("digest", "doc_id")
    left = tables.likely_in(rows, wanted, "digest", "doc_id")
    assert left.columns == rows.columns
    assert wanted.exceptAll(left.select("digest", "doc_id")).count() == 0
    assert left.count() < 1_100
    assert tables.likely_in(rows, wanted.limit(0), "digest", "doc_id").count() == 0


def test_near_copies_shuffle_no_text_that_met_no_other(spark, monkeypatch):
    thinned = []
    monkeypatch.setattr(near_copies, "likely_in", lambda *a: thinned.append(tables.likely_in(*a)) or thinned[-1])
    base = prose(24, 60)
    rows = [(i, prose(1000 + i, 30)) for i in range(50)] + [(60, base), (61, base + " end"), (62, base)]
    got = near_copies.link_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in got.where("n_links > 0").collect()} == {60, 61, 62}
    assert sorted(r.doc_id for r in thinned[0].collect()) == [60, 61]


def test_dropping_near_copies_leaves_one_of_a_group(spark, odd, none):
    base = prose(21, 100)
    docs = spark.createDataFrame([(i, f"{base} end{i}", None, None, 1, "", "", 1) for i in range(6)], SCHEMA)
    left = near_copies.drop_near_copies(docs.unionByName(odd))
    assert left.columns == odd.columns
    assert sum((r.text or "").startswith(base) for r in left.collect()) == 1
    assert near_copies.drop_near_copies(none).count() == 0


def test_near_copies_that_differ_only_in_the_case_of_accented_letters_leave_one(spark):
    text = "Élan über Ñandú " + prose(22, 40)
    rows = [(3, text), (2, text.upper()), (2, text.upper()), (4, text), (None, text), (None, "é"), (None, "É"), (9, prose(23, 40))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = near_copies.drop_near_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in left) == [(0, "é"), (2, text.lower()), (9, prose(23, 40))]


def test_more_bands_are_chosen_for_more_recall():
    for recall in (0.9, 0.99, 0.999):
        bands, rows = near_copies.choose_bands(0.8, recall)
        assert 1 - (1 - 0.8**rows) ** bands >= recall and bands * rows <= 128


def test_benchmark_passages_are_found_with_replaced_words(spark, odd, none):
    item = prose(31, 40).split()
    changed = [w if i % 7 else "new" for i, w in enumerate(item)]
    broken = [w if i % 2 else "new" for i, w in enumerate(item)]
    texts = [" ".join(item).upper(), prose(32, 50) + " " + " ".join(changed) + " " + prose(33, 9), " ".join(broken), " ".join(item[:9]), " ".join(item[10:25])]
    docs = spark.createDataFrame([(i + 50, t, None, None, 1, "", "", 1) for i, t in enumerate(texts)], SCHEMA).unionByName(odd)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.equal_words for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(50, 1), (51, 1), (54, 1)} and found[50, 1] == 40
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - 3
    assert decontamination.find_leaks(none, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_every_allowed_choice_of_replaced_words_leaves_a_seed():
    for size in range(1, 14):
        masks = decontamination.short_masks(size) if size < 13 else [tuple(i + a for i in m) for m in decontamination.MASKS for a in range(13 - m[-1])]
        for replaced in itertools.combinations(range(size), size - decontamination.equal_words_needed(size)):
            assert any(not set(mask) & set(replaced) for mask in masks), (size, replaced)


def test_short_and_unspaced_benchmark_items_are_found(spark):
    seven, chinese = "one two three four five six seven".split(), "今天天气很好我们一起去公园散步吧"
    texts = ["So: what is the capital of France? Paris.", "What is the capital of Spain?", f"他说，{chinese}。然后走了"]
    texts += ["before " + " ".join(seven[:i] + ["new"] + seven[i + 1 :]) + " after" for i in range(7)]
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, chinese), (3, " ".join(seven))], "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (2, 2), *((i, 3) for i in range(3, 10))}


def without_repeats(rows, size):
    texts = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for (doc_id, _), text in zip(rows, texts):
        gone = set()
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone.update(range(i, i + size))
        spans = sum(i - 1 not in gone for i in gone)
        yield doc_id, len(text), len(gone), spans, bytes(b for i, b in enumerate(text) if i not in gone)


def test_repeated_passages_equal_brute_force_for_any_unit_size(spark, odd_rows, none):
    passage = prose(41, 60)
    rows = [(i, t) for i, t, *_ in odd_rows if len(t or "") < 5_000]
    rows += [(60 + i, prose(50 + i, 30) + passage + prose(70 + i, 30)) for i in range(8)]
    rows += [(80, passage + " " + passage), (81, "a" * 450), (82, passage[:199]), (83, "é" * 150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = sorted(map(str, without_repeats(rows, 200)))
    for most in (20_000, 2):
        got = repeated_passages.remove_repeats(docs, 200, most).collect()
        assert sorted(str((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest))) for r in got) == want
    assert repeated_passages.remove_repeats(none).count() == 0
