"""The corpus pipeline on the smallest stored documents and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_whole_rows(spark, small_dir, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        docs = kept
    texts = [r.text for r in docs.collect()]
    assert len(set(texts)) == len(texts)
    assert not {None, "", "..."} & set(texts)


def test_every_remaining_document_is_packed(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() > 100
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").isEmpty()


def test_language_stage_decides_by_the_text(make_docs, small_dir, spark):
    # Made-up words stand for the languages; "xx" is none that the corpus is built for.
    words = {"en": "kalimentu ra so", "de": "zwyxq grrt vlk", "xx": "ñandú éire çö"}
    rows = [(i, " ".join(w.split()[i * k % 3] for k in range(1, 12)), lang) for i in range(60) for lang, w in [list(words.items())[i % 3]]]
    unlabelled = [(100, "kalimentu so ra so", None), (101, "çö éire ñandú çö", None), (102, "...", "en"), (103, None, "en")]
    stage = corpus_pipeline.STAGES[0][1]
    kept = {r.doc_id for r in stage(spark, make_docs(rows + unlabelled), small_dir).collect()}
    assert kept == {i for i, _, lang in rows if lang != "xx"} | {100}
    kept = stage(spark, make_docs([(i, text, None) for i, text, _ in rows + unlabelled]), small_dir)
    assert kept.count() == len(rows) + 2
