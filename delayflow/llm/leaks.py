"""Benchmark decontamination by latent semantic retrieval.

Benchmark items and passages of the corpus are TF-IDF vectors over the items' words. A randomised singular value
decomposition, summed up over the partitions of all documents, gives the latent space; every passage of every document is
then compared with every item by cosine. Candidates are confirmed by the longest common subsequence of words, which a
paraphrase keeps in good part, and weaker ones only if the item's answer, its last words, is there too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayflow.llm.textarrays import Words, slices, word_hashes

PASSAGE_WORDS = 64  # every passage begins half a passage after the one before
COSINE = 0.3
SURE_SHARE, LEAST_SHARE = 0.8, 0.6  # of an item's words, in order; the lesser needs the answer
ANSWER_WORDS = 5
COMMON = 0.05  # words of more documents than this say little and are left to the last check
KEPT_TERMS = 6  # but every item keeps this many
GROUP_ITEMS = 256
MOST_ITEMS = 20_000
MOST_PAIRS = 4_000_000  # of terms, held in memory by a task


class Model(NamedTuple):
    """A latent space for one group of items."""

    terms: np.ndarray  # hashes in ascending order
    weights: np.ndarray
    space: np.ndarray  # one row per term
    items: np.ndarray  # one unit row per item
    words: list[np.ndarray]
    places: list[int]  # of the items in the benchmark


def term_places(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The index of each word among ``terms``, or -1. A small table turns most words away at once."""
    slots = np.zeros(1 << 20, bool)
    slots[(terms & np.uint64(0xFFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(slots[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(terms, hashes[maybe]), len(terms) - 1)
    found = np.full(len(hashes), -1, np.int64)
    found[maybe] = np.where(terms[at] == hashes[maybe], at, -1)
    return found


def passages(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms in passages: first word of the passage, its text, and the term; ordered by passage."""
    found = term_places(terms, words.hashes)
    at = np.flatnonzero(found >= 0)
    text = np.searchsorted(words.offsets, at, side="right") - 1
    half = PASSAGE_WORDS // 2
    step = (at - words.offsets[text]) // half
    both = np.concatenate([step, np.maximum(step - 1, 0)])
    text, term = np.tile(text, 2), np.tile(found[at], 2)
    keep = np.concatenate([np.ones(len(at), bool), step > 0])
    first = (words.offsets[text] + both * half)[keep]
    order = np.argsort(first, kind="stable")
    return first[order], text[keep][order], term[keep][order]


def project(owner: np.ndarray, term: np.ndarray, weights: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Unit vectors of passages; ``owner`` counts passages from 0 in ascending order."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    size = np.diff(first, append=len(owner))
    order, rows = np.argsort(-size, kind="stable"), space * weights[:, None]
    out = np.zeros((len(first), space.shape[1]), rows.dtype)
    for step in range(size.max(initial=0)):  # the next term of all passages that have one
        longer = first[order[:np.count_nonzero(size > step)]]
        out[:len(longer)] += rows[term[longer + step]]
    out /= np.maximum(np.sqrt(np.einsum("ij,ij->i", out, out))[:, None], 1e-9)
    return out[np.argsort(order)]


def _term_pairs(words: Words, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """U, where U + U' is A'A for the TF-IDF rows A of these texts' passages: places in ascending order, and values."""
    first, _, term = passages(words, terms)
    _, owner = np.unique(first, return_inverse=True)
    held, times = np.unique(owner * len(terms) + term, return_counts=True)
    owner, term = np.divmod(held, len(terms))
    size = np.sqrt(np.bincount(owner, times * weights[term] ** 2))
    value = times * weights[term] / size[owner]
    place = np.arange(len(term))
    partners = np.cumsum(np.bincount(owner))[owner] - place  # the term itself and those after it in the passage
    one = np.repeat(place, partners)
    other = one + np.arange(len(one)) - np.repeat(np.cumsum(partners) - partners, partners)
    return _added([(term[one] * len(terms) + term[other], value[one] * value[other] * np.where(one == other, 0.5, 1.0))])


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    places, at = np.unique(np.concatenate([places for places, _ in parts]), return_inverse=True)
    return places, np.bincount(at, np.concatenate([values for _, values in parts]), len(places))


def _add_product(total: np.ndarray, places: np.ndarray, values: np.ndarray, base: np.ndarray, rows: int) -> None:
    """Add (U + U')·base to ``total``, some rows of U at a time."""
    for begin in range(0, len(base), rows):
        low, high = np.searchsorted(places, [begin * len(base), (begin + rows) * len(base)])
        if low < high:
            block = np.zeros((min(rows, len(base) - begin), len(base)), np.float32)
            block.ravel()[places[low:high] - begin * len(base)] = values[low:high]
            total[begin:begin + rows] += block @ base
            total += block.T @ base[begin:begin + rows]


def _sum_matrices(texts: DataFrame, terms: np.ndarray, weights: np.ndarray, base: np.ndarray) -> np.ndarray:
    """A'A·base for the TF-IDF rows A of all passages of ``texts``. Partitions send one matrix each, cut in rows.

    Passages hold few of the terms, so a partition adds up pairs of terms and multiplies them by ``base`` only once, or
    whenever there are ``MOST_PAIRS``.
    """
    rows, width = 512, base.shape[1]

    def part(batches):
        total, pairs, waiting = np.zeros(base.shape, np.float32), [], 0
        for batch in batches:
            for piece in slices(batch, "text", 1 << 18):
                pairs.append(_term_pairs(word_hashes(piece.column("text")), terms, weights))
                waiting += len(pairs[-1][0])
                if waiting > MOST_PAIRS:
                    _add_product(total, *_added(pairs), base, rows)
                    pairs, waiting = [], 0
        if pairs:
            _add_product(total, *_added(pairs), base, rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(0, len(total), rows)),
             pa.array([total[i:i + rows].tobytes() for i in range(0, len(total), rows)], pa.binary())], ["row", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32) for x in parts["part"])
        return pa.table({"row": parts["row"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    summed = texts.select("text").mapInArrow(part, "row long, part binary") \
        .groupBy("row").applyInArrow(add, "row long, part binary").collect()
    found = b"".join(bytes(row["part"]) for row in sorted(summed, key=lambda row: row["row"]))
    return np.frombuffer(found, np.float32).reshape(-1, width) if found else np.zeros(base.shape, np.float32)


def fit(docs: DataFrame, text: str, items: list[tuple]) -> list[Model]:
    """Latent spaces for all items, in groups. Word statistics and directions come from all documents."""
    texts = docs.select(F.col(text).alias("text")).where(F.col(text).isNotNull())
    words = word_hashes(pa.array([item[1] for item in items], pa.large_string()))
    own = [words.hashes[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
    vocabulary = np.unique(words.hashes)
    if not len(vocabulary):
        return []

    def count(batches):
        total, n = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for piece in slices(batch, "text"):
                found = word_hashes(piece.column("text"))
                term = term_places(vocabulary, found.hashes)
                owner = np.repeat(np.arange(len(piece)), np.diff(found.offsets))[term >= 0]
                once = np.unique(owner * len(vocabulary) + term[term >= 0])
                total += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
                n += len(piece)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(n, total))],
                                         ["term", "n"])

    counted = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs = counted.get(-1, 0)
    frequency = np.array([counted.get(i, 0) for i in range(len(vocabulary))])
    models = []
    for begin in range(0, len(items), GROUP_ITEMS):
        group = [i for i in range(begin, min(begin + GROUP_ITEMS, len(items))) if len(own[i])]
        used = [np.searchsorted(vocabulary, np.unique(own[i])) for i in group]
        kept = [t[np.argsort(frequency[t], kind="stable")][:max(KEPT_TERMS, (frequency[t] <= COMMON * n_docs).sum())]
                for t in used]
        if not group:
            continue
        chosen = np.unique(np.concatenate(kept))
        terms, weights = vocabulary[chosen], np.log((n_docs + 1) / (frequency[chosen] + 0.5)) + 0.1
        owner = np.repeat(np.arange(len(group)), [len(t) for t in kept])
        term = np.searchsorted(chosen, np.concatenate(kept))
        exact = np.zeros((len(group), len(chosen)), np.float32)
        exact[owner, term] = weights[term]
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        rank = min(len(chosen), len(group) + len(group) // 4 + 8)
        base = np.random.default_rng(7).standard_normal((len(chosen), rank)).astype(np.float32)
        for _ in range(2):  # items weigh as much as the documents, so that their directions are kept
            summed = _sum_matrices(texts, terms, weights, base)
            mine = exact.T @ (exact @ base)
            product = mine + summed * (np.linalg.norm(mine) / max(np.linalg.norm(summed), 1e-9))
            base, _ = np.linalg.qr(product)
        small = base.T @ product
        turn = np.linalg.svd(small)[0] if small.shape[0] == small.shape[1] else np.eye(base.shape[1])
        space = np.ascontiguousarray(base @ turn, np.float32)
        models.append(Model(terms, weights.astype(np.float32), space, project(owner, term, weights, space),
                            [own[i] for i in group], group))
    return models


def common_words(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, all places of the item at once in one integer."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    state = every
    for word in words.tolist():
        if hit := state & masks.get(word, 0):
            state = ((state + hit) | (state - hit)) & every
    return len(item) - state.bit_count()


def leak_finder(models: list[Model], ids: list, id_type: str):
    """A column function: the items that a text holds, as ``array<struct<item, cosine, share>>``.

    ``ids`` names the items by their places; items that share an id, or have none, are found each for itself.
    """
    def confirmed(item: np.ndarray, words: np.ndarray) -> float:
        """The share of the item found within one stretch that is little longer than the item; 0 if too little."""
        there = set(words.tolist())
        if sum(word in there for word in item.tolist()) < LEAST_SHARE * len(item):
            return 0.0  # a common subsequence has no other words
        step, best = max(1, len(item) // 4), 0.0
        for begin in range(0, max(1, len(words) - len(item) + step), step):
            near = words[begin:begin + len(item) + 2 * step]
            share = common_words(item, near) / len(item)
            answer = item[-ANSWER_WORDS:]
            if share > best and (share >= SURE_SHARE or share >= LEAST_SHARE and
                                 common_words(answer, near) >= SURE_SHARE * len(answer)):
                best = share
        return best

    single: dict[bytes, list[int]] = {}
    for model in models:
        for mine, place in zip(model.words, model.places):
            if len(np.unique(mine)) == 1:
                single.setdefault(mine.tobytes(), []).append(place)
    lengths = sorted({len(whole) // 8 for whole in single})

    @F.arrow_udf(f"array<struct<item: {id_type}, cosine: double, share: double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for piece in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 19):
            words = word_hashes(piece.column("text"))
            found: list[dict] = [{} for _ in range(len(piece))]
            for text in np.flatnonzero(np.isin(np.diff(words.offsets), lengths)).tolist():
                whole = words.hashes[words.offsets[text]:words.offsets[text + 1]].tobytes()
                found[text] = dict.fromkeys(single.get(whole, []), (1.0, 1.0))
            for model in models:
                first, text, term = passages(words, model.terms)
                begin, at, size = np.unique(first, return_index=True, return_counts=True)
                some = size > 1
                if not some.any():
                    continue
                begin, text = begin[some], text[at[some]]
                owner = np.repeat(np.arange(len(begin)), size[some])
                near = project(owner, term[np.repeat(some, size)], model.weights, model.space) @ model.items.T
                for passage, item in zip(*np.nonzero(near >= COSINE)):
                    mine, a = model.words[item], begin[passage]
                    stretch = words.hashes[max(words.offsets[text[passage]], a - len(mine)):
                                           min(words.offsets[text[passage] + 1], a + PASSAGE_WORDS + len(mine))]
                    seen = found[text[passage]].get(model.places[item])
                    if (seen is None or seen[1] < 1) and (share := confirmed(mine, stretch)):
                        found[text[passage]][model.places[item]] = max(
                            (float(near[passage, item]), share), seen or (0.0, 0.0), key=lambda x: x[1])
            out += [[{"item": ids[i], "cosine": c, "share": s} for i, (c, s) in sorted(f.items())] for f in found]
        item_type = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
        return pa.array(out, pa.list_(pa.struct([("item", item_type), ("cosine", pa.float64()),
                                                 ("share", pa.float64())])))

    return leaks


def with_leaks(docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str,
               column: str = "leaks") -> DataFrame:
    """Add ``column``: the benchmark items that each text holds, whole or paraphrased; empty for null texts.

    The benchmark travels with the tasks, so it may hold 20,000 items at most; a larger one is refused. Items with a
    null text are left out; those with a null or repeated id are looked for like all others. An item of a single word is
    held only by texts without other words, as any text may mention it. An input column named like
    ``column`` is replaced.
    """
    items = benchmark.select(item_id, item_text).dropna(subset=[item_text]).distinct()
    found = sorted(map(tuple, items.limit(MOST_ITEMS + 1).collect()),
                   key=lambda item: (True, item[1]) if item[0] is None else (False, *item))
    if len(found) > MOST_ITEMS:
        raise ValueError(f"the benchmark has more than {MOST_ITEMS} items; compare it in parts")
    id_type = benchmark.schema[item_id].dataType.simpleString()
    if id_type not in ("bigint", "int", "string"):
        id_type, found = "string", [(None if i is None else str(i), t) for i, t in found]
    return docs.withColumn(column, leak_finder(fit(docs, text, found), [i for i, _ in found], id_type)(text))


def document_leaks(spark, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds: one row per document and item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return with_leaks(docs, "text", benchmark, "item_id", "text").select("doc_id", F.inline("leaks")) \
        .withColumnRenamed("item", "item_id")
