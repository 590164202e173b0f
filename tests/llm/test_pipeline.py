"""Stages of the corpus pipeline on documents with missing and repeated ids. All texts are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (8, texts[4]),
            (None, texts[4]), (3, texts[5]), (1, texts[5] + " more"), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    expected = rows[:5] + [rows[9], rows[10], rows[11]]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_languages_are_worked_out_once(spark, tmp_path, capsys):
    rows = [(i, "ein kleiner Hund" if i % 2 else "a small dog", "de" if i % 2 else "en") for i in range(20)] + [(20, "123", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), str(tmp_path))
    assert sorted(map(tuple, found.collect())) == rows[:20]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
