"""The text operators against brute force, and on odd rows. All texts here are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from delayflow.llm import languages, leaks, licences, mixing, neardup, quality, repeats, ring, urls

SCHEMA = "doc_id long, text string, lang string, source string, shard string, n_words string, text_crc32 string"


def words(rng, n, vocabulary=400):
    return [f"w{int(rng.paretovariate(0.6)) % vocabulary}x" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Prose of invented words, copies, near copies, shared passages, and rows that are null, empty or repeated."""
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(3, 300))) for _ in range(60)]
    texts += [texts[1], texts[1], "", None, None, "!!! ???", "\n\n", "a", "ß" * 150 + "é" * 150, "ab" * 400]
    base = words(rng, 200, 5000)
    for i in range(12):
        changed = list(base)
        changed[i * 9] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [texts[2] + "\n" + " ".join(base[20:70]), " ".join(words(rng, 4000, 50))]
    rows = [(i, t, ["en", "de"][i % 2], f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [(None, "a row without an id", None, None, None, None, None), rows[5], rows[5]]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {(row["doc_id"],): row for row in df.collect()}


def test_repeats_match_brute_force(docs, corpus):
    length, texts = 40, [(r[0], (r[1] or "").encode()) for r in corpus]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        expected[doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.strip_repeats(docs, "doc_id", "text", length).drop("spans").collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found) == expected


@pytest.mark.parametrize("period", repeats.COVERS)
def test_covers_reach_every_distance(period):
    members = repeats.COVERS[period]
    assert {(a - b) % period for a in members for b in members} == set(range(period))


def shingle_set(text):
    w = re.findall(r"(?:[0-9a-z]|[^\x00-\x7f])+", text.lower())
    return set(zip(*[w[i:] for i in range(5)])) if len(w) >= 5 else {tuple(w)} if w else {text}


def test_duplicate_classes_match_brute_force(docs, corpus):
    rows = [(r[0], shingle_set(r[1]), r[1]) for r in corpus if r[1] is not None and r[0] is not None]
    root = {i: i for i, _, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a, _ in rows:
        for j, b, _ in rows:
            if len(a & b) >= 0.8 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    found = neardup.duplicate_classes(docs, "doc_id", "text").collect()
    assert len(found) == len(corpus)
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert {i: classes[i] for i in root} == {i: find(i) for i in root}
    nulls = [r[0] for r in corpus if r[1] is None]
    assert all(classes[i] == i for i in nulls)


def test_quality_counts_match_brute_force(docs, corpus):
    found = by_id(quality.judge(docs, "doc_id", "text", "source"))
    for doc_id, text, *_ in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) if grams[tuple(w[i:i + 3])] > 1 for k in range(3)}
        row = found[doc_id,]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
        assert row["base_failed"] == (len(w) < 50 or len(again) * 2 > len(w))


def test_lines_shared_across_a_host_deplete_documents(spark):
    rows = [(i, "\n".join([f"notice {k} of this site says the same words" for k in range(10)] + [f"own{'x' * i} text"]),
             "a") for i in range(30)]
    rows += [(99, " ".join(f"word{chr(97 + i % 26)}{i}" for i in range(80)), "a")]
    found = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                "doc_id", "text", "source", most_documents=20))
    assert not any(found[i,]["kept"] for i in range(30)) and found[99,]["kept"]
    assert found[3,]["n_shared_words"] == 90


def test_shared_lines_go_on_hosts_of_any_size(spark):
    own = "\n".join(" ".join(f"w{chr(97 + k)}{chr(97 + j)}" for k in range(20)) for j in range(4))
    rows = [(i, f"Page {i} of this site\n{own.replace('w', 'x' * i + 'y')}\n\nAll pages\nlast{'z' * i}", "small")
            for i in range(8)]
    rows += [(100 + i, "the same page\ncopied", "copies") for i in range(7)]
    rows += [(1000 + i, ("rare notice\n" if i < 7 else "") + "q" * (i + 1), "large") for i in range(2000)]
    found = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                "doc_id", "text", "source"))
    assert found[3,]["kept_text"] == own.replace("w", "xxxy") + "\n\nlastzzz" and found[3,]["kept"]
    assert found[100,]["kept_text"] == "" and found[100,]["n_shared_words"] == 4
    assert found[1002,]["kept_text"] == "qqq" and found[1010,]["kept_text"] == "q" * 11


def test_shards_are_even_and_gapless(docs, corpus):
    found = ring.assign_shards(docs, "doc_id", 7).collect()
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(7)}
    assert sum(map(len, slots.values())) == len(corpus)
    assert all(slot == list(range(len(slot))) for slot in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_one_more_shard_moves_few_documents(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (ring.assign_shards(rows, "doc_id", n).select("doc_id", F.col("shard").alias(f"s{n}"))
                     for n in (16, 17))
    assert before.join(after, "doc_id").where("s16 <> s17").count() < 20_000 * 0.35  # dealing anew moves 94 %


def test_mixing_meets_weights_and_hands_on_shortages(spark):
    rows = [(i, "one two three four five six seven eight nine ten", "a" if i < 800 else "b", f"s{i % 2}")
            for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, "doc_id", "text", levels, {"lang": {"a": 0.3, "b": 0.7}}, budget=0.8, epochs=2)
    got = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.sum("n_copies").alias("n")).collect()}
    assert got["b"] == 400  # all that two epochs hold; what is missing to 560 goes to the sibling
    assert got["a"] == pytest.approx(400, abs=2)


def test_language_of_held_out_documents(spark):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = languages.document_languages(spark, data).where("held_out")
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    share = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_language_of_odd_texts(docs, corpus):
    predict = languages.predict(languages.learn_profiles(docs, "text", "lang"))
    found = by_id(docs.select("doc_id", predict("text").alias("found")))
    for doc_id, text, *_ in corpus:
        assert (found[doc_id,]["found"]["lang"] == "und") == (not any(c.isalpha() for c in text or ""))


def test_url_globs_match_regular_expressions():
    import pyarrow as pa
    rules = ["a*b", "**/x?y**", "*.org/**", "é?", "**", "abc", "?", "*" + "q" * 70 + "*"]
    texts = ["", "ab", "a/b", "axxb", "n/xéy", "n/x/y", "w.org/", "w/.org/", "éü", "abc", "abcd", "ü", "z" + "q" * 71, None]
    found = urls.matches(rules, pa.array(texts, pa.string()))
    for rule, column in zip(rules, found.T):
        pattern = "".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|.", rule))
        assert column.tolist() == [bool(re.fullmatch(pattern, t or "", re.S)) for t in texts], rule


def test_url_rules(spark):
    cases = {"https://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
             "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
             "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
             "http://x.com?/fr/": ("x.com", "", None, "allow"), "http://evil.net/x.org/": ("evil.net", "/x.org/", None, "allow"),
             "x.com/de/": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "http://x.net/a/login": ("x.net", "/a/login", None, "block")}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
             urls.filter_urls(pages, "url", urls.SITE_RULES, urls.PAGE_RULES).collect()}
    assert found == cases


def test_licence_notices(spark):
    texts = ["Text. Released under the MIT License. More", "Licensed under the Apache Licence, Version 2.0 and so on",
             "permission to license a version of this work", None, "",
             "x " * 5000 + "This work is licensed under the GNU General Public License, version 3."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licences.scan_licences(rows, "doc_id", "text"))
    assert [found[i,]["licences"] for i in range(6)] == [["MIT"], ["Apache-2.0"], [], [], [], ["GPL-3.0"]]


def test_licences_that_share_their_opening(spark):
    three = licences.NOTICES["BSD-3-Clause"][1]
    texts = {"Words. All rights reserved.": "LicenseRef-All-Rights-Reserved", licences.BSD_CLAUSES: "BSD-2-Clause",
             three: "BSD-3-Clause", licences.BSD + ".": "LicenseRef-BSD", licences.NOTICES["MIT"][2]: "MIT",
             **{form: name for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Apache-2.0")
                for form in licences.NOTICES[name]}}
    rows = spark.createDataFrame([(i, f"Some text. {t} More text.") for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(licences.scan_licences(rows, "doc_id", "text"))
    assert [found[i,]["licences"] for i in range(len(texts))] == [[name] for name in texts.values()]
    assert all(row["notices"][0]["coverage"] == 1 for row in found.values())


def test_patience_alignment_keeps_order():
    pairs = licences.align("a b c d e f".split(), "x a c b d d e y f".split())
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:])) and len(pairs) == 5


def test_leaks_whole_and_paraphrased(spark):
    rng = random.Random(5)
    items = [(i, " ".join(f"q{i}a{k}" if k % 3 else "the" for k in range(30))) for i in range(12)]
    noise = [" ".join(words(rng, 300)) for _ in range(40)]
    changed = items[4][1].split()
    changed[4], changed[10] = "other", "another"
    texts = [noise[0] + " " + items[3][1] + " " + noise[1], noise[2] + " " + " ".join(changed), None, "", *noise]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([*items, (None, "a b"), (77, None), (78, "")], "item_id long, text string")
    found = {r["doc_id"]: [x["item"] for x in r["leaks"]] for r in
             leaks.with_leaks(docs, "text", bench, "item_id", "text").collect()}
    assert {i: x for i, x in found.items() if x} == {0: [3], 1: [4]} and len(found) == len(texts)


def test_leaks_of_items_with_repeated_and_missing_ids(spark):
    items = [(i, " ".join(f"{name}{k}" for k in range(30))) for i, name in ((0, "qa"), (0, "qb"), (None, "qc"), (None, "qd"))]
    docs = spark.createDataFrame([(i, f"some words {t} and more") for i, (_, t) in enumerate(items)] +
                                 [(9, "no item here")] * 50, "doc_id long, text string")
    bench = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = leaks.with_leaks(docs, "text", bench, "item_id", "text")
    assert {r["doc_id"]: [x["item"] for x in r["leaks"]] for r in found.collect()} == \
        {0: [0], 1: [0], 2: [None], 3: [None], 9: []}


def test_mixing_and_leaks_take_odd_rows(spark, docs, corpus):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, "doc_id", "text", levels, mixing.WEIGHTS)
    assert mixed.columns == [*docs.columns, "n_copies"] and mixed.count() == len(corpus)
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.with_leaks(docs, "text", none, "item_id", "text").where("size(leaks) > 0").count() == 0
