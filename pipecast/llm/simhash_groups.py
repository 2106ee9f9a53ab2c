"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A fingerprint has 64 bits, one per majority vote of its shingle hashes. Two
documents are linked if their fingerprints differ in at most four bits.

Such pairs are found without comparing everything. The 64 bits form three
blocks; of at most four differing bits some block holds at most one. In each
block the anchors are the words of a perfect Hamming code on 15 bits, combined
with the block's remaining bits, so every value lies within one bit (the
covering radius) of exactly one anchor, its home. A fingerprint is copied to
every anchor that can be the home of a value one bit away, all of them within
the covering radius plus one. Linked fingerprints thus meet at a home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.components import smallest_reachable
from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Start and width of the blocks in which linked fingerprints differ by one bit at most.
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
#: Home fingerprints of one anchor that one comparison group takes.
GROUP_HOMES = 4_000
#: Fingerprint pairs compared at a time.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts = [0, *(s + 1 for s in spaces)]
    ends = [*spaces[shingle_words - 1 :], len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = hashes[k : k + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return compute


def _nearest_codewords() -> np.ndarray:
    """The Hamming codeword nearest to each 15-bit value: the exclusive or of the
    positions of its set bits names the bit to flip."""
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block and way to flip at most one bit: positions of the fingerprints,
    the anchors they go to, and whether that is their home."""
    nearest = _nearest_codewords()
    code = (1 << CODE_BITS) - 1
    for number, (start, width) in enumerate(BLOCKS):
        value = (prints >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        flips = np.array([0, *(1 << b for b in range(width))])
        near = value[:, None] ^ flips
        near = near & ~code | nearest[near & code]
        home = near[:, :1].copy()
        near.sort(axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        at, _ = np.nonzero(new)
        yield at, near[new] | number << 32, (near == home)[new]


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        for at, anchor, home in anchors(prints.view(np.uint64)):
            yield pa.record_batch(
                [pa.array(docs[at]), pa.array(prints[at]), pa.array(anchor), pa.array(home)],
                ["doc_id", "fp", "anchor", "home"],
            )


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the components of the links (a, b): each node with
    the smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for side in (i, j):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def _links_of_groups(docs, prints, home, starts, max_bits):
    """Links within groups that begin at ``starts``: every home member against all
    members, a bounded number of pairs at a time."""
    sizes = np.diff(np.append(starts, len(docs)))
    first = np.repeat(starts, sizes)[home]
    size = np.repeat(sizes, sizes)[home]
    members = np.flatnonzero(home)
    found = [np.empty(0, np.int64)] * 2
    done = 0
    reach = np.cumsum(size)
    while done < len(members):
        upto = max(done + 1, int(np.searchsorted(reach, (reach[done - 1] if done else 0) + PAIRS_AT_ONCE, "right")))
        n = size[done:upto]
        left = np.repeat(members[done:upto], n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[done:upto], n)
        near = (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits) & (left != right)
        a = np.concatenate([found[0], docs[left[near]]])
        b = np.concatenate([found[1], docs[right[near]]])
        found = spanning_links(a, b)
        done = upto
    return found


def _compare(max_bits: int):
    """Compares the groups of a partition that is sorted by group."""

    def links(docs, prints, home, keys):
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        node, low = _links_of_groups(docs, prints.view(np.uint64), home, starts, max_bits)
        return pa.record_batch([pa.array(node), pa.array(low)], ["node", "low"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            docs, prints, anchor, salt, home = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            keys = np.column_stack([anchor, salt])
            last = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
            if last or held and (held[-1][3][-1] != keys[0]).any():
                held.append((docs[:last], prints[:last], home[:last], keys[:last]))
                yield links(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((docs[last:], prints[last:], home[last:], keys[last:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return compare


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    group_homes: int = GROUP_HOMES,
) -> DataFrame:
    """Fingerprint and group of every document.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links. One row per
    input row: repeated rows stay, null and wordless texts have fingerprint zero
    and link like any other, a row without doc_id joins no group and has no
    component_id. An empty table gives an empty result.
    """
    if max_bits > MAX_BITS:
        raise ValueError("the anchors find fingerprints that differ in at most four bits")
    hashed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    prints = staged(hashed.mapInArrow(_fingerprints(shingle_words), "doc_id long, fp long"), "fingerprints")
    nodes = staged(prints.filter("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")

    visits = nodes.select("doc_id", "fp").mapInArrow(_visits, "doc_id long, fp long, anchor long, home boolean")
    crowded = staged(
        visits.filter("home").groupBy("anchor").count().filter(F.col("count") > group_homes)
        .select("anchor", F.ceil(F.col("count") / group_homes).cast("int").alias("parts")),
        "crowded-anchors",
    )
    own = F.pmod(F.xxhash64("fp"), F.coalesce("parts", F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    # A home member is compared in one part of its anchor, as a visitor it is in all of them.
    groups = (
        visits.join(crowded, "anchor", "left")
        .select("doc_id", "fp", "anchor", F.explode(every).alias("salt"), (F.col("home") & (F.col("salt") == own)).alias("home"))
    )
    links = (
        groups.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
        .mapInArrow(_compare(max_bits), "node long, low long")
    )
    roots = smallest_reachable(links)
    grouped = staged(
        nodes.join(roots, nodes.doc_id == roots.node, "left")
        .select("fp", F.coalesce("low", "doc_id").alias("component_id")),
        "grouped-fingerprints",
    )
    return prints.join(grouped, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder of tables."""
    return simhash_groups(read_table(spark, folder, "documents"))
