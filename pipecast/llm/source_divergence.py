"""How the sources of each language differ in the words they use.

The first pass counts exactly in how many documents of its language each term stands,
and keeps the frequent ones. These are dealt into shards, each with a minimal perfect
hash that numbers its terms. The hashes go to all tasks, and the second pass counts
every kept term in a dense row of slots per source. Sources are then compared shard by
shard, as shares of their smoothed counts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecast.llm.byte_terms import LETTERS, byte_texts, term_table, terms_of
from pipecast.llm.perfect_hash import PerfectHash, hashes
from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Shares are whole numbers of this unit's parts, and each count is raised by the prior.
UNIT_STEPS, PRIOR = (1_000, 1_000, 1_000), 5
#: Terms of one shard, on average.
SHARD_TERMS = 8_192
SHARD = "lang string, shard int, shards int, level_words array<int>, words array<bigint>, terms array<binary>"
#: Terms and hashes that one pass over the texts takes along, in bytes.
PASS_BYTES = 256 << 20
#: Different terms that a task holds before it passes its counts on, and slots likewise.
HELD_TERMS, HELD_SLOTS = 500_000, 8_000_000


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = term_table(LETTERS)
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, of_lang in counts.items():
            yield pa.record_batch([pa.array([lang] * len(of_lang)), pa.array(list(of_lang), pa.binary()).cast(pa.string()), pa.array(list(of_lang.values()), pa.int64())], ["lang", "term", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), byte_texts(batch["text"])):
            counts[lang].update(set(terms_of(text, table)))
            if len(counts[lang]) > HELD_TERMS or len(counts) > HELD_TERMS:
                yield from flush()
    yield from flush()


def frequent_terms(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang`` and ``term`` of every term in at least ``least`` documents of its language."""
    counts = documents.select("lang", "text").mapInArrow(_document_frequencies, "lang string, term string, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("lang", "term")


def _count_slots(shared):
    """Counts the terms of a pass's shards, by source and slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
        count = {}
        for row in shared.value.to_pylist():
            words = np.array(row["words"], np.int64).view(np.uint64)
            shards[row["lang"]][row["shard"]] = PerfectHash(row["level_words"], words, pa.array(row["terms"], pa.binary()))
            count[row["lang"]] = row["shards"]
        table = term_table(LETTERS)
        heard: dict[tuple, Counter] = defaultdict(Counter)
        slots: dict[tuple, np.ndarray] = {}

        def fold() -> None:
            for (lang, source), of_source in heard.items():
                terms, numbers = list(of_source), np.fromiter(of_source.values(), np.int64, len(of_source))
                hashed = hashes(terms)
                dealt = hashed.view(np.int64) % count[lang]
                order = np.argsort(dealt, kind="stable")
                for shard, own in zip(*_runs(dealt[order], order)):
                    if perfect := shards[lang].get(shard):
                        at = perfect.numbers([terms[k] for k in own], hashed[own])
                        row = slots.setdefault((lang, source, shard), np.zeros(len(perfect.terms), np.int64))
                        row[at[at >= 0]] += numbers[own[at >= 0]]
            heard.clear()

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), row in slots.items():
                used = np.flatnonzero(row)
                same = [pa.repeat(v, len(used)) for v in (lang, source, pa.scalar(shard, pa.int32()))]
                yield pa.record_batch([*same, pa.array(used), pa.array(row[used])], ["lang", "source", "shard", "slot", "n"])
            slots.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), byte_texts(batch["text"])):
                if lang in count:
                    own = heard[lang, source]
                    held -= len(own)
                    own.update(terms_of(text, table))
                    held += len(own)
                if held > HELD_TERMS:
                    fold()
                    held = 0
                    if sum(map(len, slots.values())) > HELD_SLOTS:
                        yield from flush()
        fold()
        yield from flush()

    return run


def _runs(dealt: np.ndarray, order: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The values of a sorted array, and the part of ``order`` that belongs to each."""
    values, first = np.unique(dealt, return_index=True)
    return values.tolist(), np.split(order, first[1:])


def slot_counts(documents: DataFrame, shards: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``lang``, ``source``, ``shard``, ``slot`` and ``n``, the occurrences of each shard's terms.

    Shards that together exceed ``pass_bytes`` are taken in several passes over the texts.
    """
    spark = documents.sparkSession
    size = shards.agg(F.sum(F.aggregate("terms", F.lit(0), lambda s, t: s + F.octet_length(t) + 16).cast("long"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    schema, parts = "lang string, source string, shard int, slot long, n long", []
    for k in range(passes):
        taken = shards.filter(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == k)
        shared = spark.sparkContext.broadcast(taken.toArrow())
        counted = documents.select("lang", "source", "text").mapInArrow(_count_slots(shared), schema)
        parts.append(staged(counted.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "slot-counts"))
        shared.destroy()
    return reduce(DataFrame.union, parts)


def shares(counts: np.ndarray, total, n_terms: int) -> np.ndarray:
    """1 + the whole parts of each smoothed count's share of the total, by long division."""
    whole, rest = np.zeros_like(counts), counts + PRIOR
    total = total + PRIOR * n_terms
    for step in UNIT_STEPS:
        whole, rest = whole * step + rest * step // total, rest * step % total
    return 1 + whole


def _numbered(shard: pa.Table) -> pa.Table:
    """One row for a shard's terms: their perfect hash."""
    perfect = PerfectHash.of(shard["term"].cast(pa.binary()).to_pylist())
    row = shard.select(["lang", "shard", "shards"]).slice(0, 1).to_pylist()[0]
    row |= {"level_words": perfect.level_words, "words": perfect.words.view(np.int64).tolist(), "terms": perfect.terms.to_pylist()}
    kinds = [("lang", pa.string()), ("shard", pa.int32()), ("shards", pa.int32())]
    kinds += [("level_words", pa.list_(pa.int32())), ("words", pa.list_(pa.int64())), ("terms", pa.list_(pa.binary()))]
    return pa.Table.from_pylist([row], pa.schema(kinds))


def _compare(top_terms: int):
    """Compares the sources of a language within one shard of terms."""

    def run(shard: pa.Table, rows: pa.Table) -> pa.Table:
        terms = shard["terms"].to_pylist()[0] if shard.num_rows else []
        slot, source, n = rows["slot"].to_numpy(), np.array(rows["source"].to_pylist(), object), rows["n"].to_numpy()
        lang, n_terms = rows["lang"][0].as_py(), pc.max(rows["n_terms"]).as_py()
        heads = slot < 0  # one row per source with its total
        names, totals = source[heads], n[heads]
        place = {name: k for k, name in enumerate(names)}
        counts = np.zeros((len(names), len(terms)), np.int64)
        counts[[place[s] for s in source[~heads]], slot[~heads]] = n[~heads]
        by_name = sorted(range(len(terms)), key=terms.__getitem__)
        terms, counts = [terms[k] for k in by_name], counts[:, by_name]
        if terms:
            own = shares(counts, totals[:, None], n_terms)
            common = shares(counts.sum(axis=0), totals.sum(), n_terms)
        else:
            own, common = counts, counts.sum(axis=0)
        out = {"source": [], "part": [], "item": [], "value": []}

        def add(source: str, part: str, items: list, values: np.ndarray) -> None:
            for column, cells in zip(out.values(), ([source] * len(items), [part] * len(items), items, values.tolist())):
                column.extend(cells)

        for k, name in enumerate(names):
            others = np.arange(len(names)) != k
            add(name, "pair", names[others].tolist(), np.abs(own - own[k]).sum(axis=1)[others])
            more = np.flatnonzero((counts[k] > 0) & (own[k] > common))
            more = more[np.argsort(common[more] - own[k, more], kind="stable")][:top_terms]
            add(name, "term", [terms[i].decode() for i in more], (own[k] - common)[more])
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        columns = [pa.array(cells, kind) for cells, kind in zip(out.values(), types)]
        return pa.table([pa.repeat(pa.scalar(lang), len(columns[0])), *columns], ["lang", *out])

    return run


def divergence(
    documents: DataFrame, least: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, shard_terms: int = SHARD_TERMS, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    "pair", ``item`` is another source of the language and ``value`` the sum of the
    differences between both sources' shares over all kept terms. In part "term",
    ``item`` is a term with a larger share in the source than in the whole language and
    ``value`` the difference, for the ``top_terms`` highest. Shares are billionths of a
    source's kept terms, each term counted five times more than it occurs. ``rank``
    starts at 1 per source and part, ties by ``item``.

    Null texts, languages and sources count as empty ones. Repeated rows count as often
    as they stand. Sources without kept terms take part; an empty table gives an empty
    result.
    """
    documents = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = staged(documents.select("lang", "source").distinct(), "document-sources")
    kept = staged(frequent_terms(documents, least), "frequent-terms")
    sizes = groups.select("lang").distinct().join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
    sizes = sizes.select("lang", F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"), F.greatest(F.lit(1), F.ceil(F.col("n_terms") / shard_terms)).cast("int").alias("shards"))
    sizes = staged(sizes, "term-counts")
    dealt = kept.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"), "shards", "term")
    shards = staged(dealt.groupBy("lang", "shard").applyInArrow(_numbered, SHARD), "term-shards")
    counts = slot_counts(documents, shards, pass_bytes)
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(sizes, "lang")
    heads = totals.select(
        "lang", "source", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.lit(-1).cast("long").alias("slot"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "n_terms",
    )
    rows = heads.unionByName(counts.withColumn("n_terms", F.lit(0).cast("long")))
    found = (
        shards.select("lang", "shard", "terms").groupBy("lang", "shard").cogroup(rows.groupBy("lang", "shard"))
        .applyInArrow(_compare(top_terms), "lang string, source string, part string, item string, value long")
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compares the sources of all documents of a folder of tables."""
    return divergence(read_table(spark, folder, "documents"))
