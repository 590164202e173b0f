"""SimHash fingerprints and components against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import xxhash

from delayflow.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """The least place reachable over pairs that differ in 4 bits or fewer."""
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    label = np.arange(len(values))
    while True:
        new = np.where(near, label, len(values)).min(axis=1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_documents_match_all_pairs(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    prints = [plain_fingerprint(d.text) for d in docs]
    expected = [(d.doc_id, f"{p:016x}", docs[c].doc_id) for d, p, c in zip(docs, prints, components(prints))]
    assert sorted(map(tuple, simhash.document_fingerprints(spark, folder).collect())) == expected


def test_every_near_fingerprint_is_linked(spark, monkeypatch):
    """Chains and clusters of made-up fingerprints, with flips in leading and other bits, over several pools."""
    monkeypatch.setattr(simhash, "POOL", 64)
    monkeypatch.setattr(simhash, "TOGETHER", 16)
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        changed = rng.choice(prints[-60:])
        for bit in rng.sample(range(64), rng.randrange(3, 7)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")
    found = simhash.connected_components(simhash.fingerprint_links(rows)).collect()
    places = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(prints)}
    groups = {}
    for row in found:
        groups.setdefault(row.root, set()).add(places[row.node])
    expected = {}
    for place, label in enumerate(components(prints)):
        expected.setdefault(label, set()).add(place)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_odd_rows(spark):
    rows = [(5, None, "x"), (3, "", "x"), (None, " \n", "x"), (None, "one two", "x"), (9, "ONE\ttwo ", "x"),
            (9, "É é", "x"), (9, "É é", "x"), (1, "word " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    found = [tuple(r) for r in simhash.fingerprint_classes(docs, "doc_id", "text").collect()]
    least = {"one two": 9, "ONE\ttwo ": 9, "É é": 9}
    expected = [(i, f"{plain_fingerprint(t):016x}", least.get(t, 1 if t and "word" in t else 3)) for i, t, _ in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert simhash.fingerprint_classes(docs.limit(0), "doc_id", "text").collect() == []
