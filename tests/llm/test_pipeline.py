"""Stages of the cleaning pipeline."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from llm.conftest import prose


def test_documents_stay_if_no_language_is_named_or_one_fits(spark):
    rows = [(i, prose(i, 200), "aa") for i in range(30)] + [(50, "?! 12", "aa"), (51, None, None), (52, "это другой язык, его здесь никто не знает", None), (53, prose(99, 20), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    left = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {*range(30), 53}
    unnamed = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unnamed, "").collect()} == {*range(30), 52, 53}


def test_stages_keep_clean_documents_with_all_their_columns(spark, odd, none, scratch):
    """Columns named like internal ones come back as they were; a benchmark item of one word drops nothing."""
    clash = odd.withColumns({c: F.lit(7.5) for c in ("lang_pred", "row", "digest", "own_digest", "_own_digest", "_text_digest", "repeats", "_id")})
    passage = prose(77, 30)
    leaked = clash.limit(1).withColumns({"doc_id": F.lit(900).cast("bigint"), "text": F.lit(f"{prose(5, 40)} {passage}")})
    docs = clash.unionByName(leaked)
    spark.createDataFrame([(1, passage), (2, "ab"), (3, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, scratch).count() == 0, name
        left = stage(spark, docs, scratch)
        assert left.schema == docs.schema, name
        rows = left.collect()
        assert {r.lang_pred for r in rows} == {7.5} and {r.digest for r in rows} == {7.5}, name
        assert (900 in {r.doc_id for r in rows}) == (name != "decontamination"), name
        assert {2, 6, 8} <= {r.doc_id for r in rows} if name == "decontamination" else {6, 8} <= {r.doc_id for r in rows}, name


def test_the_whole_pipeline(spark, scratch):
    rows = [(i, prose(i, 60), "aa") for i in range(30)]
    rows += [(40, rows[3][1].upper(), "aa"), (41, rows[4][1] + " zz", None), (42, "?!", None), (43, None, None), (44, f"{prose(50, 40)} {prose(51, 30)}", "aa")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(51, 30))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    left = {r.doc_id for r in got}
    assert left - {3, 4, 40, 41} == set(range(30)) - {3, 4}
    assert len(left & {3, 40}) == 1 and len(left & {4, 41}) == 1
    assert all(r.decodes and r.n_tokens == len(r.token_ids) for r in got)
