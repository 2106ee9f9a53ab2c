"""Packing of documents into training sequences of equal length.

Best fit: the longest piece comes first, and each goes into the fullest sequence
that still has room and holds neither its source nor a copy of it. Open sequences
are ordered by the room left. Each carries a bitmap of its sources and duplicate
clusters, and every range of the order knows the bits that all its sequences have
in common, so the search for the next compatible one skips ranges without any.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.simhash_groups import simhash_groups
from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

#: Characters of a sequence.
CAPACITY = 8_192
#: Documents that are packed together, on average.
SHARD_ROWS = 2_048


class OpenSequences:
    """Sequences by the room left in them, with bitmaps of what they hold."""

    #: Set in every wanted bitmap and in that of an empty range, but in no sequence.
    NOTHING = 1

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.common = [-1] * (2 * self.leaves)
        self.at: list[dict[int, list[int]]] = [{} for _ in range(self.leaves)]

    def _renew(self, room: int) -> None:
        common = -1
        for bits in self.at[room]:
            common &= bits
        node = room + self.leaves
        self.common[node] = common
        while node > 1:
            node >>= 1
            common = self.common[2 * node] & self.common[2 * node + 1]
            if self.common[node] == common:
                break
            self.common[node] = common

    def add(self, room: int, bits: int, sequence: int) -> None:
        self.at[room].setdefault(bits, []).append(sequence)
        self._renew(room)

    def take(self, size: int, bits: int) -> tuple[int, int, int] | None:
        """Removes and returns the fullest sequence with room for ``size`` that
        shares no bit: its room, its bitmap and its number."""
        wanted = bits | self.NOTHING
        node = size + self.leaves
        while True:
            if not self.common[node] & wanted:
                if node < self.leaves:
                    node *= 2
                    continue
                room = node - self.leaves
                for held in self.at[room]:
                    if not held & wanted:
                        found = self.at[room][held]
                        sequence = found.pop()
                        if not found:
                            del self.at[room][held]
                            self._renew(room)
                        return room, held, sequence
            # On to the next range to the right.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1


def place(pieces: list[tuple[int, list]], capacity: int) -> list[tuple[int, int, int]]:
    """Sequence, position and start for each piece, given as its size and what no
    other piece of its sequence may share with it. Nulls never conflict."""
    shared = Counter(key for _, keys in pieces for key in enumerate(keys) if key[1] is not None)
    bit = {key: 2 << k for k, key in enumerate(key for key, n in shared.items() if n > 1)}
    opened = OpenSequences(capacity)
    placed: list[tuple[int, int, int]] = [(0, 0, 0)] * len(pieces)
    length: list[int] = []
    for k in sorted(range(len(pieces)), key=lambda k: -pieces[k][0]):
        size, keys = pieces[k]
        bits = 0
        for key in enumerate(keys):
            bits |= bit.get(key, 0)
        room, held, sequence = opened.take(size, bits) or (capacity, 0, len(length))
        if sequence == len(length):
            length.append(0)
        placed[k] = sequence, length[sequence], capacity - room
        length[sequence] += 1
        if room > size:
            opened.add(room - size, held | bits, sequence)
    return placed


def _pack(capacity: int, conflicts: int):
    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        number, docs, texts, *keys = (shard[c].to_pylist() for c in ["shard", "doc_id", "text", *(f"conflict_{k}" for k in range(conflicts))])
        parts = [(k, at) for k, text in enumerate(texts) for at in range(0, len(text), capacity)]
        sizes = [min(capacity, len(texts[k]) - at) for k, at in parts]
        placed = place([(size, [key[k] for key in keys]) for size, (k, _) in zip(sizes, parts)], capacity)
        return pa.table(
            {
                "sequence_id": pa.array([(number[0] << 32) + s for s, _, _ in placed], pa.int64()),
                "position": pa.array([p for _, p, _ in placed], pa.int32()),
                "sequence_start": pa.array([a for _, _, a in placed], pa.int32()),
                "doc_id": pa.array([docs[k] for k, _ in parts], pa.int64()),
                "doc_start": pa.array([at for _, at in parts], pa.int64()),
                "text": pa.array([texts[k][at : at + capacity] for k, at in parts], pa.string()),
            }
        )

    return pack


def pack_documents(documents: DataFrame, conflicts: list, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pieces of documents, dealt into sequences of at most ``capacity`` characters.

    ``conflicts`` lists columns or expressions; two pieces with an equal value in
    one of them never share a sequence. Texts longer than a sequence are divided,
    nothing is cut off. Returns ``sequence_id``, ``position`` and ``sequence_start``
    (the piece's place in its sequence), ``doc_id``, ``doc_start`` (its offset in
    the document) and ``text``. Null and empty texts have no pieces. Repeated rows
    are packed each on its own; null conflict values and a null doc_id are allowed.
    Documents are dealt to shards by hash, so the work is spread whatever the
    sources and clusters hold.
    """
    shards = max(1, math.ceil(documents.count() / shard_rows))
    named = [F.expr(c) if isinstance(c, str) else c for c in conflicts]
    rows = documents.filter("text <> ''").select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).alias("shard"),
        F.col("doc_id").cast("long"), "text", *(c.alias(f"conflict_{k}") for k, c in enumerate(named)),
    )
    schema = "sequence_id long, position int, sequence_start int, doc_id long, doc_start long, text string"
    return rows.groupBy("shard").applyInArrow(_pack(capacity, len(named)), schema)


def same_text():
    """A key that is equal for texts that differ only in case and white space."""
    return F.xxhash64(F.lower(F.regexp_replace("text", r"\s+", " ")))


def pack_apart(documents: DataFrame, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Documents packed so that no sequence holds two of one ``source``, or a document
    and its copy or near copy."""
    near = simhash_groups(documents).filter("doc_id is not null").groupBy(F.col("doc_id").alias("of_doc")).agg(F.min("component_id").alias("near_copies"))
    columns = documents.select("doc_id", "text", "source")
    grouped = columns.join(staged(near, "near-copies"), F.col("doc_id") == F.col("of_doc"), "left")
    return pack_documents(grouped, ["source", same_text(), "near_copies"], capacity, shard_rows)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of tables as training sequences of mixed sources."""
    return pack_apart(read_table(spark, folder, "documents"))
