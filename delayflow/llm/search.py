"""Ranked lexical search over a whole corpus, by an index that leaves out what can't be among the best.

Documents are put in order of similarity and dealt into cells of neighbours. A cell keeps a posting list for each term,
with what the term adds to each document's score before weighting. Each list is cut into blocks of similar documents. A
block's summary holds, for each coordinate, the most that any of its documents has there; terms share
``COORDINATES`` coordinates by their hash. An item's weights times a summary can thus only be too high for the block's
documents. A block is skipped if that falls short of the item's best scores so far, so nothing is ever missed.

A sixteenth of the cells is searched first. The scores found there are what the other cells have to reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delayflow.llm.lineage import stored
from delayflow.llm.textarrays import slices, weighted, word_hashes
from delayflow.session import run_folder

BEST = 10
CELL = 1024  # documents of a cell at most
CELL_POSTINGS = 1 << 20  # postings of a cell, about, if its documents are long
BLOCK = 32  # postings of a block
COORDINATES = 256
STEP = 4096  # gains, which are below a million, are rounded up to such steps in summaries
FIRST = 16  # one cell of so many is searched first
TOGETHER = 1_000_000  # terms of the items that are looked for in one pass, if an item has no more
VECTORS = "n long, likeness int, terms array<long>, counts array<int>"
CELLS = "turn int, docs array<{doc_id}>, terms array<long>, n_docs array<int>, holders array<short>, " \
        "gains array<int>, summaries binary"


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _stretches(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places from each ``begin`` up to its ``end``, one stretch after the other."""
    sizes = end - begin
    return np.arange(sizes.sum()) + np.repeat(begin - _offsets(sizes)[:-1], sizes)


def _vectors(batches):
    """Each text's distinct terms with their counts. ``likeness`` has a bit for each hash bit that most terms have set."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = word_hashes(part.column("text"), ascii_case=True)
            owner, term, count = weighted(words)
            offsets = np.searchsorted(owner, np.arange(len(part) + 1))
            bits = np.unpackbits((term >> np.uint64(40)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3], axis=1)
            votes = np.zeros((len(owner) + 1, 24), np.int32)
            np.cumsum(bits, axis=0, out=votes[1:])
            most = 2 * (votes[offsets[1:]] - votes[offsets[:-1]]) > np.diff(offsets)[:, None]
            likeness = most @ (1 << np.arange(24))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(words.offsets)), pa.array(likeness.astype(np.int32)),
                 _lists(offsets, term.view(np.int64)), _lists(offsets, count.astype(np.int32))],
                ["id", "n", "likeness", "terms", "counts"])


def vectors(texts: DataFrame) -> DataFrame:
    """From ``id`` and ``text``: the terms of each text. Only A-Z have lower-case forms; a null text has no terms."""
    return texts.mapInArrow(_vectors, f"id {texts.schema['id'].dataType.simpleString()}, {VECTORS}")


def _cell(docs: pa.RecordBatch, n_texts: int, n_terms: int, doc_offsets: np.ndarray) -> dict:
    """Posting lists and summaries of a cell's documents."""
    length = docs.column("n").to_numpy()
    holder = np.repeat(np.arange(len(docs)), np.diff(doc_offsets))
    term = docs.column("terms").flatten().to_numpy()
    count = docs.column("counts").flatten().to_numpy().astype(np.int64)
    norm = (25 + 75 * length * n_texts // n_terms)[holder]
    gain = 1_000_000_000 * count // (1000 * count + 8 * norm)
    most = np.zeros((len(docs), COORDINATES), np.uint8)
    np.maximum.at(most, (holder, term % COORDINATES), (gain // STEP + 1).astype(np.uint8))
    order = np.argsort(term, kind="stable")
    term, holder, gain = term[order], holder[order], gain[order]
    lists = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
    sizes = np.diff(lists, append=len(term))
    blocks = _stretches(np.zeros(len(sizes), np.int64), sizes // BLOCK) * BLOCK + np.repeat(lists, sizes // BLOCK)
    summaries = [most.max(axis=0, keepdims=True)]  # the first is that of the whole cell
    for at in range(0, len(blocks), 512):
        some = blocks[at:at + 512]
        summaries.append(most[holder[some[:, None] + np.arange(BLOCK)]].max(axis=1))
    return {"terms": term[lists], "n_docs": sizes.astype(np.int32), "holders": holder.astype(np.int16),
            "gains": gain.astype(np.int32), "summaries": np.concatenate(summaries).tobytes()}


def _cells(n_texts: int, n_terms: int):
    def cells(batches):
        for batch in batches:
            offsets = _offsets(pc.list_value_length(batch.column("terms")).to_numpy())
            cell = np.arange(len(batch)) // CELL + offsets[:-1] // CELL_POSTINGS
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(batch)] if len(batch) else []
            for begin, end in zip(cuts, cuts[1:]):
                docs = batch.slice(begin, end - begin)
                made = _cell(docs, n_texts, n_terms, offsets[begin:end + 1])
                turn = int(made["terms"].sum() % FIRST != 0)
                whole = {name: _lists(np.array([0, len(made[name])]), made[name])
                         for name in ("terms", "n_docs", "holders", "gains")}
                ids = pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs.column("id"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([turn], pa.int32()), ids, *whole.values(),
                     pa.array([made["summaries"]], pa.binary())],
                    ["turn", "docs", *whole, "summaries"])
    return cells


class Index(NamedTuple):
    """Where an index lies, its schema, and how many texts with terms it covers."""

    path: str
    schema: str
    n_texts: int


def build_index(docs: DataFrame, doc_id: str, text: str, folder: str) -> Index:
    """Write the index of all texts to ``folder``. Texts without terms are in no list; ids may be missing or repeated."""
    spark = docs.sparkSession
    vectors(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))).where("n > 0") \
        .write.parquet(f"{folder}/vectors")
    texts = spark.read.parquet(f"{folder}/vectors")
    n_texts, n_terms = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    schema = CELLS.format(doc_id=docs.schema[doc_id].dataType.simpleString())
    order = ["likeness", F.xxhash64("terms"), "id"]
    texts.repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("id", "n", "terms", "counts").mapInArrow(_cells(n_texts, n_terms), schema) \
        .write.partitionBy("turn").parquet(f"{folder}/cells")
    return Index(f"{folder}/cells", schema, n_texts)


class Asked(NamedTuple):
    """Items and their weighted terms; item ``i`` has the terms from ``offsets[i]`` to ``offsets[i + 1]``.

    Documents that score below an item's floor aren't among its best.
    """

    items: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def _documents_with(cells: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How many documents have each of ``terms``."""
    def count(batches):
        for batch in batches:
            held = batch.column("terms").flatten()
            asked = pc.is_in(held, pa.array(terms))
            yield pa.RecordBatch.from_arrays([held.filter(asked), batch.column("n_docs").flatten().filter(asked)],
                                             ["term", "n"])

    found = cells.select("terms", "n_docs").mapInArrow(count, "term long, n int").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, found.collect()))


def _best_of_cell(cell: dict, asked: Asked) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each item the places and scores of the cell's best documents, if they can be among the best of all."""
    terms, holders, gains, ranks = cell["terms"], cell["holders"], cell["gains"], cell["ranks"]
    summaries = np.frombuffer(cell["summaries"], np.uint8).reshape(-1, COORDINATES)
    ends = np.cumsum(cell["n_docs"].astype(np.int64))
    begins, n_blocks = ends - cell["n_docs"], cell["n_docs"] // BLOCK
    last_block = 1 + np.cumsum(n_blocks)
    at = np.minimum(np.searchsorted(terms, asked.terms), len(terms) - 1)
    here = terms[at] == asked.terms
    # Scores are whole numbers far below 2**53, so doubles add them up exactly.
    most = np.where(here, asked.weights, 0) * summaries[0][asked.terms % COORDINATES].astype(float) * STEP
    bounds = np.add.reduceat(most, asked.offsets[:-1])
    for item in np.flatnonzero((bounds > 0) & (bounds >= asked.floors)).tolist():
        own = slice(asked.offsets[item], asked.offsets[item + 1])
        lists, weights = at[own][here[own]], asked.weights[own][here[own]]
        places = _stretches(begins[lists], ends[lists])
        added = np.repeat(weights, ends[lists] - begins[lists]) * gains[places]
        docs, floor = holders[places], asked.floors[item]
        if floor:
            blocks = _stretches(last_block[lists] - n_blocks[lists], last_block[lists])
            coordinates = np.bincount(terms[lists] % COORDINATES, weights, COORDINATES) * STEP
            failed = summaries[blocks] @ coordinates < floor
            first = np.repeat(begins[lists], n_blocks[lists]) + BLOCK * _stretches(0 * lists, n_blocks[lists])
            skipped = np.zeros(len(ranks), bool)
            skipped[holders[first[failed][:, None] + np.arange(BLOCK)]] = True
            docs, added = docs[~skipped[docs]], added[~skipped[docs]]
        scores = np.bincount(docs, added, len(ranks))
        found = np.flatnonzero(scores >= max(floor, 1))
        found = found[np.lexsort((ranks[found], -scores[found]))[:BEST]]
        if len(found):
            yield item, found, scores[found].astype(np.int64)


def _ranked(found: DataFrame) -> DataFrame:
    """The best documents of each ``item`` with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _search(cells: DataFrame, asked: Asked, doc_id: str) -> DataFrame:
    def search(batches):
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch.column(name)[row].values.to_numpy() for name in ("terms", "n_docs", "holders", "gains")}
                docs = batch.column("docs")[row].values
                cell["summaries"] = batch.column("summaries")[row].as_py()
                cell["ranks"] = pc.rank(docs, tiebreaker="first").to_numpy()  # nulls come last
                found = list(_best_of_cell(cell, asked))
                if found:
                    items, places, scores = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(asked.items[list(items)], list(map(len, places)))), docs.take(pa.array(np.concatenate(places))),
                         pa.array(np.concatenate(scores))], ["item", "doc_id", "score"])

    found = cells.select("docs", "terms", "n_docs", "holders", "gains", "summaries") \
        .mapInArrow(search, f"item long, doc_id {doc_id}, score long")
    return _ranked(found)


def _together(items: DataFrame) -> Iterator[list]:
    """The items in groups of ``TOGETHER`` terms at most, or of one item."""
    group, size = [], 0
    for row in items.toLocalIterator():
        if group and size + len(row["terms"]) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(row)
        size += len(row["terms"])
    if group:
        yield group


def search(index: Index, items: DataFrame, item_id: str, text: str) -> DataFrame:
    """The ten best documents for each row of ``items``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only scores above 0 count; of equal scores, the least id comes first and missing ids last. An item without terms, or
    whose terms are in no document, gives no row. Rows of ``items`` are answered one by one, repeated ids included.
    """
    spark = items.sparkSession
    asked = stored(vectors(items.select(F.col(item_id).alias("id"), F.col(text).alias("text")))
                   .where("n > 0").withColumn("item", F.monotonically_increasing_id()))
    folder, cells = run_folder(spark, "search"), spark.read.schema(index.schema).parquet(index.path)
    doc_id = cells.schema["docs"].dataType.elementType.simpleString()
    parts = []
    for group in _together(asked.select("item", "terms", "counts")):
        terms = np.concatenate([np.array(row["terms"]) for row in group])
        counts = np.concatenate([np.array(row["counts"]) for row in group])
        held = _documents_with(cells, np.unique(terms))
        weights = np.array([math.floor(1000 * math.log((2 * index.n_texts + 2) / (2 * held.get(term, 0) + 1)))
                            for term in terms.tolist()], float) * counts
        places = {row["item"]: place for place, row in enumerate(group)}
        items, offsets = np.array(list(places)), _offsets(np.array([len(row["terms"]) for row in group]))[:-1]
        floors = np.zeros(len(group))
        for turn in (0, 1):
            parts.append(f"{folder}/{len(parts)}")
            _search(cells.where(F.col("turn") == turn), Asked(items, np.append(offsets, len(terms)), terms, weights, floors),
                    doc_id).write.parquet(parts[-1])
            if turn == 0:
                for row in spark.read.parquet(parts[-1]).where(F.col("rank") == BEST).select("item", "score").collect():
                    floors[places[row["item"]]] = row["score"]
    answers = f"item long, doc_id {doc_id}, score long"
    found = spark.read.schema(answers).parquet(*parts) if parts else spark.createDataFrame([], answers)
    return _ranked(found).join(asked.select("item", F.col("id").alias("item_id")), "item") \
        .select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = build_index(docs, "doc_id", "text", run_folder(spark, "index"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "item_id", "text")
