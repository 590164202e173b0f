"""Ranked search against scores of all documents."""

import math
import os
import re
from collections import Counter

import pytest

from delayflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(items, docs):
    """The best ten of all documents for each item; both are lists of (id, text)."""
    bags = [(i, Counter(found), len(found)) for i, t in docs if (found := terms(t))]
    total, length = len(bags), sum(n for _, _, n in bags)
    held = Counter(term for _, bag, _ in bags for term in bag)
    out = []
    for item, text in items:
        weights = {t: c * math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                   for t, c in Counter(terms(text)).items()}
        scores = []
        for doc, bag, n in bags:
            norm = 100 - 75 + 75 * n * total // length
            score = sum(w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * norm)) for t, w in weights.items() if t in bag)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, best[3], -best[0]) for rank, best in enumerate(sorted(scores)[:10], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{}, {"CELL": 16, "BLOCK": 4, "FIRST": 3, "TOGETHER": 200}])
def test_benchmark_matches_all_scores(spark, monkeypatch, sizes):
    """Also with many small cells and blocks, and with items looked for in several passes."""
    for name, value in sizes.items():
        monkeypatch.setattr(search, name, value)
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = search.benchmark_documents(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == expected(items, docs)


def test_odd_rows(spark, tmp_path):
    """Nulls, texts without terms, equal scores, repeated ids and a long text; clashing column names."""
    rows = [(i, "Some ÄRGER here", "x") for i in (9, 3, None, 5, 5)] + [(1, None, "x"), (2, "-- !", "x"), (None, "", "x"),
            (7, "some " * 50_000 + "rare", "x"), *[(100 + i, f"other text {i}", "x") for i in range(30)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms string")
    asked = [("a", "SOME some ärger"), ("a", "Ärger rare"), (None, "text, other"), ("b", None), ("c", "unheard"), ("d", "?")]
    items = spark.createDataFrame(asked, "item_id string, text string")
    found = search.search(search.build_index(docs, "doc_id", "text", f"{tmp_path}/some"), items, "item_id", "text")
    assert sorted(map(tuple, found.collect()), key=str) == expected(asked, [row[:2] for row in rows])
    none = search.build_index(docs.limit(0), "doc_id", "text", f"{tmp_path}/none")
    assert search.search(none, items, "item_id", "text").collect() == []
    assert search.search(none, items.limit(0), "item_id", "text").collect() == []
