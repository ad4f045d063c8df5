"""The corpus pipeline on the smallest tables, and its stages on odd rows."""

import os

import corpus_pipeline


def test_run_packs_what_the_stages_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= spark.read.parquet(f"{folder}/documents.parquet").count()


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text, "en", "a", 5), (2, text, "en", "a", 5), (1, text, "en", "a", 5), (3, None, None, None, None), (None, text, "en", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]


def test_different_texts_with_one_id_both_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(20)) for c in "vw"]
    rows = [(1, texts[0], "en", "a", 5), (1, texts[1], "en", "a", 5), (1, texts[1].upper(), "en", "a", 5), (2, texts[0], "en", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == [(1, t) for t in texts]
