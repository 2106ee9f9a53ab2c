"""Exact ranked search by words, with bit-sliced Bloom signatures.

Documents of similar size share a block of signatures. A block is stored by slices: one
bit per document for each position of the signature. Each word sets its bits once for
every step that its number of occurrences reaches. For a query, the slices of its words
tell which documents may hold them, and how often at most; weighted and added up they
give an upper bound of every document's score. A few documents of the highest bounds are
scored first. Whatever could still reach the score of the last wanted one is then scored
exactly, so nothing is lost to false hits or to the bounds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecast.llm.byte_terms import DIGITS, LETTERS, byte_texts, term_table, terms_of
from pipecast.llm.perfect_hash import places
from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

WANTED = 10
#: Documents per query whose scores set the bar for all others.
PROBES = 20
#: Occurrences from which a word sets further bits.
STEPS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)
#: Bits of a signature per word and step, and how many of them each sets.
BITS, HASHES = 10, 4
#: Documents of a block, bits of a block, and numbers that a search holds at a time, at most.
BLOCK_DOCUMENTS, BLOCK_BITS, HELD = 2_048, 1 << 26, 1 << 22
#: Queries and their words that are searched together, on average.
QUERIES, QUERY_TERMS = 256, 1 << 16
#: Up to so many pairs of query and document go to all tasks, some 30 MB; more are shuffled with the documents.
SENT_PAIRS = 1_000_000


def term_index(rows: DataFrame, id_column: str) -> DataFrame:
    """The words of each row's ``text`` that has any: ``row`` (a new key), ``id``, ``n``, ``terms`` and their ``counts``."""
    table = term_table(LETTERS + DIGITS)
    kind = rows.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [Counter(terms_of(text, table)) for text in byte_texts(part["text"])]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                terms = pa.array([t for c in found for t in c], pa.binary())
                counts = pa.array([n for c in found for n in c.values()], pa.int64())
                lists = [pa.ListArray.from_arrays(ends, flat) for flat in (terms, counts)]
                sizes = pa.array([c.total() for c in found], pa.int64())
                yield pa.record_batch([part["row"], part["id"], sizes, *lists], ["row", "id", "n", "terms", "counts"])

    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(run, f"row long, id {kind}, n long, terms array<binary>, counts array<bigint>")
    return staged(found.filter("n > 0"), "term-index")


def _slices(width: int, documents: int, owner: np.ndarray, hashed: np.ndarray, counts: np.ndarray) -> bytes:
    """The slices of a block; ``owner`` is the document of each word."""
    bits = np.zeros((width, -(-documents // 8) * 8), bool)
    for step, least in enumerate(STEPS):
        enough = counts >= least
        owner, hashed, counts = owner[enough], hashed[enough], counts[enough]
        for k in range(HASHES):
            bits[places(hashed, step * HASHES + k, width), owner] = True
    return np.packbits(bits, axis=1, bitorder="little").tobytes()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["width", "rows", "sizes", "slices"]
    for batch in batches:
        lists = batch["hashes"]
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        first = np.cumsum(lengths) - lengths
        hashed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        counts = batch["counts"].flatten().to_numpy(zero_copy_only=False)
        keys = np.searchsorted(STEPS, counts, side="right")
        width = np.add.reduceat(keys, first) if len(first) else keys
        width = BITS << np.ceil(np.log2(width)).astype(np.int64)
        rows, sizes = batch["row"].to_numpy(), batch["n"].to_numpy()
        for wide in np.unique(width):
            alike = np.flatnonzero(width == wide)
            most = max(8, min(BLOCK_DOCUMENTS, BLOCK_BITS // int(wide)))
            for start in range(0, len(alike), most):
                own = alike[start : start + most]
                owner = np.repeat(np.arange(len(own)), lengths[own])
                at = np.arange(len(owner)) + np.repeat(first[own] - (np.cumsum(lengths[own]) - lengths[own]), lengths[own])
                slices = _slices(int(wide), len(own), owner, hashed[at], counts[at])
                yield pa.record_batch([pa.array([int(wide)]), pa.array([rows[own].tolist()]), pa.array([sizes[own].tolist()]), pa.array([slices])], names)


def signatures(index: DataFrame) -> DataFrame:
    """Blocks of signatures: ``width`` slices of the documents ``rows``, which have ``sizes`` words."""
    hashed = index.select("row", "n", F.transform("terms", lambda t: F.xxhash64(t)).alias("hashes"), "counts")
    return staged(hashed.mapInArrow(_signed, "width long, rows array<bigint>, sizes array<bigint>, slices binary"), "signatures")


@dataclass(frozen=True)
class Corpus:
    """Documents with words, and all their words."""

    documents: int
    words: int

    def impact(self, count, size):
        """What ``count`` occurrences are worth in a document of ``size`` words, per weight."""
        length = 25 + 75 * size * self.documents // self.words
        return 1_000_000_000 * count // (1_000 * count + 8 * length)


class Queries:
    """A block of queries: the words of each with their weights, times repeats."""

    def __init__(self, rows: pa.Table):
        self.names, query = np.unique(rows["query"].to_numpy(), return_inverse=True)
        terms, first, term = np.unique(rows["hash"].to_numpy(), return_index=True, return_inverse=True)
        self.hashed = terms.view(np.uint64)
        order = np.argsort(query, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(query[order])) + 1) if len(order) else []
        weight, words = rows["weight"].to_numpy(), rows["term"].to_pylist()
        self.terms = [(term[p], weight[p].astype(float)) for p in parts]
        self.words = {name: [(words[k], int(weight[k])) for k in p] for name, p in zip(self.names.tolist(), parts)}

    def bounds(self, corpus: Corpus, block: dict) -> np.ndarray:
        """Upper bounds of the scores, by query and document of a block."""
        sizes = np.array(block["sizes"])
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        wide = max(1, HELD // (8 * len(self.hashed)))
        return np.concatenate([self._bounds(corpus, sizes[8 * k : 8 * (k + wide)], slices[:, k : k + wide]) for k in range(0, slices.shape[1], wide)], axis=1)

    def _bounds(self, corpus: Corpus, sizes: np.ndarray, slices: np.ndarray) -> np.ndarray:
        worth = np.zeros((len(self.hashed), len(sizes)))
        held, below = np.full((len(self.hashed), slices.shape[1]), 255, np.uint8), 0
        for step, most in enumerate([*(s - 1 for s in STEPS[1:]), None]):
            up_to = corpus.impact(most, sizes) if most else 1_000_000
            # Only words that reach a step can reach the next one.
            some = np.flatnonzero(held.any(axis=1))
            if not len(some):
                break
            held[some] = reduce(np.bitwise_and, (slices[places(self.hashed[some], step * HASHES + k, len(slices))] for k in range(HASHES)), held[some])
            worth[some] += np.unpackbits(held[some], axis=1, count=len(sizes), bitorder="little") * (up_to - below)
            below = up_to
        return np.stack([weights @ worth[terms] for terms, weights in self.terms])


def _highest(shared, corpus: Corpus, probes: int):
    """The documents of the highest bounds for each query, among those of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(shared.value)
        bounds, rows = np.empty((len(queries.names), 0)), np.empty((len(queries.names), 0), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                bounds = np.concatenate([bounds, queries.bounds(corpus, block)], axis=1)
                rows = np.concatenate([rows, np.broadcast_to(block["rows"], (len(rows), len(block["rows"])))], axis=1)
                best = np.argsort(-bounds, axis=1, kind="stable")[:, :probes]
                bounds, rows = np.take_along_axis(bounds, best, 1), np.take_along_axis(rows, best, 1)
        query = np.repeat(queries.names, rows.shape[1])
        yield pa.record_batch([pa.array(query), pa.array(rows.ravel()), pa.array(bounds.ravel())], ["query", "row", "bound"])

    return run


def _reaching(shared, corpus: Corpus, least: dict[int, int]):
    """All documents whose bound reaches the query's least score, 1 if it has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(shared.value)
        bar = np.array([[least.get(name, 1)] for name in queries.names.tolist()])
        for batch in batches:
            for block in batch.to_pylist():
                query, at = np.nonzero(queries.bounds(corpus, block) >= bar)
                yield pa.record_batch([pa.array(queries.names[query]), pa.array(np.array(block["rows"])[at])], ["query", "row"])

    return run


def _scored(candidates: DataFrame, index: DataFrame, shared, corpus: Corpus) -> DataFrame:
    """Exact scores of ``query`` and ``row`` pairs, with the document's ``id``."""
    kind = index.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Queries(shared.value).words
        for batch in batches:
            out = []
            for start in range(0, batch.num_rows, 256):
                for doc in batch.slice(start, 256).to_pylist():
                    worth = {t: corpus.impact(n, doc["n"]) for t, n in zip(doc["terms"], doc["counts"])}
                    for query in doc["queries"]:
                        out.append((query, doc["row"], doc["id"], sum(w * worth.get(t, 0) for t, w in words[query])))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), batch.schema.field("id").type, pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["query", "row", "id", "score"])

    candidates = staged(candidates, "search-candidates")
    asked = candidates.groupBy("row").agg(F.collect_list("query").alias("queries"))
    asked = F.broadcast(asked) if candidates.count() <= SENT_PAIRS else asked
    return index.join(asked, "row").mapInArrow(run, f"query long, row long, id {kind}, score long")


def _weighted_queries(queries: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """``query``, ``hash``, ``term`` and ``weight`` of every query word that occurs in documents; rarer ones weigh more."""
    words = queries.select(F.col("row").alias("query"), F.explode(F.arrays_zip("terms", "counts")).alias("w")).select("query", "w.*")
    found = index.select(F.explode("terms").alias("terms")).join(words.select("terms").distinct(), "terms").groupBy("terms").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    return words.join(found, "terms").select("query", F.xxhash64("terms").alias("hash"), F.col("terms").alias("term"), (F.col("counts") * weight).alias("weight"))


def search(documents: DataFrame, items: DataFrame, wanted: int = WANTED, probes: int = PROBES, together: int = QUERIES) -> DataFrame:
    """The ``wanted`` best documents for the words of each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, highest first, equal
    scores by ``doc_id``; fewer if fewer documents share a word of some weight with the
    item. Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.

    Null and empty texts hold no words and are never found. Repeated rows of documents
    are ranked each on its own, repeated items are asked once. Empty tables give an
    empty result. Queries are searched in blocks of about ``together``.
    """
    index = term_index(documents, "doc_id")
    queries = term_index(items.select("item_id", "text").distinct(), "item_id")
    corpus = Corpus(*index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first())
    n_queries, n_terms = queries.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    words = staged(_weighted_queries(queries, index, corpus.documents), "query-words")
    blocks = max(1, math.ceil(n_queries / together), math.ceil(n_terms / QUERY_TERMS))
    signed = signatures(index)
    found = []
    for k in range(blocks):
        rows = words.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == k).toArrow()
        if rows.num_rows:
            found.append(_best(index, signed, rows, corpus, wanted, max(wanted, probes)))
    schema = f"query long, rank int, row long, id {index.schema['id'].dataType.simpleString()}, score long"
    ranked = reduce(DataFrame.union, found, documents.sparkSession.createDataFrame([], schema))
    names = queries.select(F.col("row").alias("query"), F.col("id").alias("item_id"))
    return ranked.join(names, "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def _ranked(scores: DataFrame, wanted: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return scores.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted)


def _best(index: DataFrame, signed: DataFrame, rows: pa.Table, corpus: Corpus, wanted: int, probes: int) -> DataFrame:
    """The ranked documents of a block of queries."""
    shared = index.sparkSession.sparkContext.broadcast(rows)
    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
    highest = signed.mapInArrow(_highest(shared, corpus, probes), "query long, row long, bound double")
    tried = highest.withColumn("k", F.row_number().over(by_bound)).filter(F.col("k") <= probes).select("query", "row")
    last = _ranked(_scored(tried, index, shared, corpus), wanted).filter(F.col("rank") == wanted)
    least = {row.query: row.score for row in last.select("query", "score").collect()}
    candidates = signed.mapInArrow(_reaching(shared, corpus, least), "query long, row long")
    ranked = staged(_ranked(_scored(candidates, index, shared, corpus), wanted), "ranked-documents")
    shared.destroy()
    return ranked.select("query", "rank", "row", "id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item of a folder of tables."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
