"""Special cases of language identification, mixing and leak search. All texts are made up for the tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from delayflow.llm import languages, leaks, mixing
from delayflow.llm.textarrays import word_hashes


def test_texts_without_letters_have_no_language(spark):
    learned = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("猫と犬がいる", "ja")] * 3,
                                    "text string, lang string")
    found = languages.predict(languages.learn_profiles(learned, "text", "lang"))
    texts = {"😀 🎉": "und", "１２３ ４": "und", "！？「」": "und", "": "und", None: "und", "犬と猫": "ja", "😀 the dog": "en"}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row.text: row.lang for row in rows.select("text", found("text")["lang"].alias("lang")).collect()} == texts


def test_branches_of_weight_zero_are_left_out(spark):
    rows = [(i, "one two three", lang, source) for i, (lang, source) in enumerate([("en", "a"), ("en", "b"), ("de", "a")] * 20)]
    docs = spark.createDataFrame([*rows, (99, None, "de", "a")], "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, "doc_id", "text", levels, {"lang": {"de": 0, "": 1}, "source": {"b": 3.0}}, budget=0.5).collect()
    assert len(mixed) == 61 and all(row.n_copies == 0 for row in mixed if row.lang == "de")
    assert sum(row.n_copies for row in mixed) in (30, 29) and sum(row.n_copies for row in mixed if row.source == "b") >= 22


def test_items_of_one_word(spark):
    rows = [(1, "Paris"), (2, "paris!"), (3, "Paris is a city of many streets"), (4, "no no"), (5, "no"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, "Paris"), (8, "No, no")], "item_id long, text string")
    found = leaks.with_leaks(docs, "text", items, "item_id", "text").collect()
    assert {row.doc_id: [leak.item for leak in row.leaks] for row in found} == {1: [7], 2: [7], 3: [], 4: [8], 5: [], 6: []}


def test_leak_directions_come_from_all_documents(spark, monkeypatch):
    """The latent space is summed up over every document with a text, however many there are."""
    seen, whole = [], leaks._sum_matrices

    def watched(texts, *rest):
        seen.append(texts.count())
        return whole(texts, *rest)

    monkeypatch.setattr(leaks, "_sum_matrices", watched)
    docs = spark.range(5000).select(F.concat_ws(" ", F.lit("which river runs past town"), "id").alias("text"))
    leaks.fit(docs, "text", [(1, "which river runs past town 17")])
    assert seen and set(seen) == {5000}


def test_passages_are_summed_up_by_pairs_of_terms(spark, monkeypatch):
    """The sum over passages is that of their whole TF-IDF rows, also when pairs are multiplied in several parts."""
    monkeypatch.setattr(leaks, "MOST_PAIRS", 5)
    texts = ["red sun over red hills", "blue hills", None, "sun and moon", " ".join(["sun red"] * 20 + ["moon hills"] * 30)]
    terms = np.unique(word_hashes(pa.array(["red sun hills moon"])).hashes)
    weights, base = np.array([1.0, 2.0, 0.5, 3.0]), np.arange(8, dtype=np.float32).reshape(4, 2)
    first, _, term = leaks.passages(word_hashes(pa.array(texts)), terms)
    times = np.array([np.bincount(term[first == begin], minlength=4) for begin in np.unique(first)])
    rows = times * weights / np.sqrt(times @ weights ** 2)[:, None]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").where("text is not null")
    assert np.allclose(leaks._sum_matrices(docs, terms, weights, base), rows.T @ (rows @ base), rtol=1e-5)
