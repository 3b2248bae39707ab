"""Tokenising, language models, language identification, toxicity, licences and token files."""

from __future__ import annotations

import base64
import math
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shipflow.llm import bpe, context_mixing, language_id, licenses, token_files, toxicity

from llm.conftest import prose


def test_ids_are_those_of_the_rank_file_and_decode_to_the_text(odd, odd_rows, none):
    with open(bpe.rank_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.encode_and_decode(odd, bpe.build_model(bpe.rank_path())).collect()
    want = [(r[0], plain.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in odd_rows]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, list(r.token_ids), bytes(r.decoded))) for r in got)
    assert bpe.encode_and_decode(none, bpe.build_model(bpe.rank_path())).count() == 0


def test_languages_of_unseen_texts_are_told_apart(spark, odd, none):
    rows = [(i, prose(i, 30, lang), lang) for i in range(40) for lang in ("aa", "bb")]
    trees = language_id.ContextTrees.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    new = spark.createDataFrame([(i, prose(100 + i, 8, lang), lang) for i in range(20) for lang in ("aa", "bb")], "doc_id bigint, text string, lang string")
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in language_id.identify(new, trees).collect())
    found = language_id.identify(odd, trees)
    assert set(found.columns) == {*odd.columns, "lang_pred"}
    assert {(r.lang_pred == "und") for r in found.collect() if not any(c.isalpha() for c in r.text or "")} == {True}
    assert language_id.identify(odd, language_id.ContextTrees.fit(none)).where("lang_pred <> 'und'").count() == 0
    assert language_id.identify(none, trees).count() == 0


def test_a_rare_language_keeps_its_tree_beside_a_large_one(spark):
    letters = np.frombuffer(b" abcdefghijklmnopqrstuvwxyz", np.uint8)[np.random.default_rng(3).integers(0, 27, (40, 100_000))]
    rows = [(row.tobytes().decode(), "large") for row in letters] + [("ñandú ñoño", "rare")]
    trees = language_id.ContextTrees.fit(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(1, "ñoño ñandú")], "doc_id bigint, text string")
    assert trees.langs == ["large", "rare"] and language_id.identify(new, trees).first().lang_pred == "rare"


def plain_bits(counts: dict[bytes, int], context: bytes, byte: int) -> float:
    """Bits of a byte after a context by partial matching, one context at a time."""

    def chance(context: bytes | None, byte: int) -> float:
        if context is None:
            return 1 / 256
        shorter = context[1:] if context else None
        seen = {b: counts[context + bytes([b])] for b in range(256) if context + bytes([b]) in counts}
        if not seen:
            return chance(shorter, byte)
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        return len(seen) / total * chance(shorter, byte) / (1 - sum(chance(shorter, b) for b in seen))

    return -math.log2(chance(context, byte))


def test_code_lengths_are_those_of_plain_partial_matching(spark):
    learned = ["der die das ñu", "das der du", "漢字 du", ""]
    trees = language_id.ContextTrees.fit(spark.createDataFrame([(t, "aa") for t in learned] + [("xyz", "bb"), ("zzz", None)], "text string, lang string"))
    counts: dict[bytes, int] = {}
    for text in learned:
        data = b"    " + text.encode()
        for end in range(5, len(data) + 1):
            for size in range(1, 6):
                counts[data[end - size : end]] = counts.get(data[end - size : end], 0) + 1
    texts = ["das die", "", "ñandú 漢", "der du das"]
    padded = [b"    " + t.encode() for t in texts]
    at = np.cumsum([0, *map(len, padded)])
    got = trees.code_lengths(np.frombuffer(b"".join(padded), np.uint8), at)[:, trees.langs.index("aa")]
    assert got == pytest.approx([sum(plain_bits(counts, d[i - 4 : i], d[i]) for i in range(4, len(d))) for d in padded], rel=1e-5)


def test_a_tree_gives_probabilities_that_add_up_to_one(spark):
    trees = language_id.ContextTrees.fit(spark.createDataFrame([(prose(i, 50), "aa") for i in range(9)], "text string, lang string"))
    for context in (b"    ", b"ab c", b"zzzz", "é".encode() * 2):
        codes = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert np.exp2(-language_id.code_bits(trees.trees[0], codes)).sum() == pytest.approx(1, abs=1e-4)


def test_trees_stay_bounded_and_every_language_has_a_share(spark):
    rows = [(prose(i, 300), "aa") for i in range(20)] + [("mno mno mno", "bb")]
    counts = language_id.count_strings(spark.createDataFrame(rows, "text string, lang string"))
    kept = language_id.frequent_strings(counts, 500).groupBy("lang", "size").count().collect()
    assert {(r.lang, r["size"]) for r in kept} >= {(lang, k) for lang in ("aa", "bb") for k in range(1, 4)}
    assert all(r["count"] <= 250 for r in kept)


def test_every_coded_bit_has_two_probabilities_that_add_up_to_one():
    counts = np.zeros((context_mixing.ORDERS, 1 << context_mixing.SLOT_BITS, 2), np.float32)
    mixer = context_mixing.fit_mixer(counts, [b"abc", b"abd"] * 50)
    one_byte = pa.array([bytes([b]) for b in range(256)], pa.binary())
    two = [context_mixing.word_bits(mixer, pa.array([b""], pa.binary())), context_mixing.word_bits(mixer, one_byte)]
    assert np.exp2(-two[0]).sum() + np.exp2(-two[1]).sum() <= 1.001


def test_mixing_weights_are_learned_from_every_word(spark):
    words = spark.createDataFrame([(prose(i, 1).encode() + str(i).encode(), i % 5) for i in range(500)], "word binary, n bigint")
    mixer = context_mixing.fit(words, 100)
    known = words.where("n > 0").selectExpr("word", "pmod(xxhash64(word), 4) as learner").collect()
    learned = [context_mixing._learn(mixer.counts, sorted(bytes(r.word) for r in known if r.learner == k)) for k in range(4)]
    seen = sum(gate for _, gate, _ in learned)
    assert seen.sum() == 8 * sum(len(r.word) + 1 for r in known)
    average = sum(weights * gate[:, None] for weights, gate, _ in learned)[seen > 0] / seen[seen > 0, None]
    assert mixer.weights[seen > 0] == pytest.approx(average)


def test_clauses_weigh_targets_negation_and_reports():
    reader = toxicity.Reader(toxicity.Grammar({"fool": 4.0, "rott*": 4.0}))
    plain, aimed, negated, reported = (reader.clause(s.split()) for s in ("a fool here", "you fool", "not a fool", "he said fool"))
    assert negated < plain < aimed and reported < aimed and reader.clause(["rotten"]) == plain
    assert reader.score("nice day. a fool here. fine") == reader.score("a fool here") and reader.score("")[0] < 0.5 < reader.score("fool")[0]


def test_toxic_words_are_learned_from_labels(spark, odd, none):
    rows = [(i, prose(i, 30) + (" vilething " if i % 4 == 0 else " ") + prose(i + 500, 5)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    grammar = toxicity.learn_grammar(docs, labels)
    assert "vilething" in grammar.weights
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score_toxicity(docs, grammar).collect())
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, grammar).collect())
    assert toxicity.score_toxicity(none, toxicity.learn_grammar(none, labels)).count() == 0


def test_a_threat_needs_a_target():
    reader = toxicity.Reader(toxicity.Grammar({}))
    assert reader.score("the attack began at dawn. they left")[0] < 0.5 < reader.score("i will hurt you")[0]


def test_negation_and_reports_turn_a_verdict(spark):
    # Labelled texts made up for the test.
    says = ["a vilething", "this is not a vilething", "the paper quoted vilething", "nothing"]
    rows = [(i, f"{prose(i, 20)}. {says[i % 4]}. {prose(i + 500, 20)}") for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, labels)).collect()
    assert [r.doc_id for r in scored if (r.score >= 0.5) != (r.doc_id % 4 == 0)] == []


def test_pages_with_the_same_header_are_evidence_each(spark):
    rows = [(i, "The same long header stands on top of every page of this source. " + prose(i, 30) + (" vilething" if i % 4 == 0 else "")) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id bigint, toxic int")
    assert "vilething" in toxicity.learn_grammar(spark.createDataFrame(rows, "doc_id bigint, text string"), labels).weights


def test_licences_need_all_their_sentences_in_order(spark, odd, none):
    s = licenses.SENTENCES
    texts = [
        f"Intro.\n{s['mit_release']}\nMore text", f"{s['mit_grant']} Something else. {s['mit_notice']}", f"{s['mit_notice']} {s['mit_grant']}",
        s["gpl_free"] + " " + s["gpl3_terms"].replace(" as ", "\nas "), "A licence is a fine thing.", s["apache_licensed"].upper() + " " + s["reserved"],
    ]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 3: ["GPL-3.0"], 5: ["Apache-2.0", "All rights reserved"]}
    assert licenses.find_licenses(odd).count() == licenses.find_licenses(none).count() == 0


def test_licences_are_found_on_lines_and_wrapped_over_lines_of_one_text(spark):
    s = licenses.SENTENCES
    wrapped = s["gpl_free"] + " " + s["gpl3_terms"].replace(" as ", "\nas ")
    texts = [f"Intro\n{s['mit_release']}\n\n{wrapped}", "Intro\nReleased under\nthe MIT License.\nMore"]
    found = {r.doc_id: (r.licenses, r.sentences) for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found == {0: (["MIT", "GPL-3.0"], ["mit_release", "gpl_free", "gpl3_terms"]), 1: (["MIT"], ["mit_release"])}


def test_every_known_licence_is_found_by_each_of_its_rules(spark):
    rules = [(name, rule) for name, options in licenses.RULES.items() for rule in options]
    texts = [(i, "Intro\n * " + "\n * ".join(licenses.SENTENCES[s] for s in rule)) for i, (_, rule) in enumerate(rules)]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert [name for i, (name, _) in enumerate(rules) if name not in found.get(i, [])] == []
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC", "CC0-1.0", "Unlicense"} <= set(licenses.RULES)


@pytest.mark.parametrize("block", [2, 6, 64, 1 << 20])
def test_documents_are_found_across_blocks(spark, scratch, block):
    files = {"a": [5, 5, 0, 7, 0, 0, 1, 2, 3], "b": [0], "c": [], "d": [1, 2, 3, 4, 5, 6, 7, 8, 9, 0], "e": list(range(1, 40)) + [0]}
    want = []
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(os.path.join(scratch, name))
        start, n = 0, 0
        for i, token in enumerate([*tokens, *([0] if tokens and tokens[-1] else [])]):
            if token == 0:
                want.append((name, n, start, i - start))
                start, n = i + 1, n + 1
    got = token_files.find_documents(token_files.list_files(spark, scratch), 0, block_bytes=block).collect()
    assert sorted(want) == sorted((r.file.rpartition("/")[2], r.document, r.first_token, r.n_tokens) for r in got)


def test_licence_notices_are_found_wherever_their_lines_are_wrapped(spark):
    texts, want = [], {}
    for licence, options in licenses.RULES.items():
        for rule in options:
            notice = "\n".join(licenses.SENTENCES[name] for name in rule)
            for place in [i for i, c in enumerate(notice) if c == " "]:
                want[len(texts)] = licence
                texts.append("Intro.\n" + notice[:place] + "\n// " + notice[place + 1 :])
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert [texts[i] for i, licence in want.items() if licence not in found.get(i, [])] == []
