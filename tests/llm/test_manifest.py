"""The hash tree over documents against one built node by node."""

import hashlib
import os
import zlib

import pytest

from delayflow.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node string, place string"


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf_of(row, text):
    return h(*map(field, (row.doc_id, row.source, row.lang, row.n_chars, text)))


def tree(nodes):
    """The top of a tree and each node's siblings on the way there, as (left, right) of each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, at):
            first = place // 8 * 8
            way.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 8])))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], ways


def expected(rows):
    rows = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text)))
    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf_of(r, r.text) for r in rows if r.lang == lang]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    out = []
    for lang, top in zip(langs, tops):
        for row, way in zip([r for r in rows if r.lang == lang], trees[lang][1]):
            text = row.text
            if text is not None and row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf_of(row, text)
            for left, right in way + top:
                node = h(left, node, right)
            out.append((row.doc_id, leaf_of(row, row.text), trees[lang][0], root,
                        h(*[left + right for left, right in way + top]), node, node == root))
    return sorted(out, key=str)


def found(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, manifest.document_manifest(spark, str(folder)).collect()), key=str)


@pytest.mark.parametrize("digits", [1, 4])
def test_every_document_leads_to_the_root(spark, tmp_path, monkeypatch, digits):
    """With one digit to a block, the same tree takes several rounds of blocks."""
    monkeypatch.setattr(manifest, "DIGITS", digits)
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    assert found(spark, docs, tmp_path) == expected(docs.collect())


def test_odd_rows(spark, tmp_path):
    """Nulls, repeated rows and ids, lone leaves, empty and long texts, and columns named like the operator's own."""
    rows = [(1, "A b", "de", "s", 3, "x", "y"), (1, "A b", "de", "s", 3, "x", "y"), (1, "other", "de", "s", 5, "x", "y"),
            (None, None, None, None, None, None, None), (None, "É", "", "s", 1, "x", "y"), (7, "", "é", "s", 0, "x", "y"),
            (3, "Ab" * 200_000, "z", "s", 400_000, "x", "y"), *[(i, f"T{i}", "zz", None, i, None, "") for i in range(65)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(spark, docs, tmp_path / "some") == expected(docs.collect())
    assert found(spark, docs.limit(0), tmp_path / "none") == []
