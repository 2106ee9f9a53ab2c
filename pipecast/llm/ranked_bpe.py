"""Byte-level BPE by ranks, with a segment tree that finds each next merge.

A rank file lists tokens as bytes with their ranks, which are also their ids. A word
starts as single bytes, and the adjacent pair that forms the token of lowest rank is
joined again and again, the leftmost of equal ones first. A segment tree over the
word's byte positions holds the rank of the pair that starts at each position. Its
root is the lowest rank, and the way down to it the leftmost place. A merge changes
three positions, so even a word of a million bytes needs no rescans.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.bpe_lexicon import pieces
from pipecast.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Splits texts into the words that are merged on their own.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are split at a time, words that a worker remembers, and their longest in characters.
CHUNK_CHARS = 1_000_000
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
#: Stands for pairs that form no token.
NO_RANK = 1 << 32


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word's tokens."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    rank = ranks.get
    size = 1 << (n - 1).bit_length()
    tree = [NO_RANK] * size + [rank(word[i : i + 2], NO_RANK) for i in range(n - 1)] + [NO_RANK] * (size - n + 1)
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left <= right else right
    # Where the token after each live one starts, and the one before it.
    after, before = list(range(1, n + 2)), list(range(-1, n))

    def put(position: int, value: int) -> None:
        node = size + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    while (lowest := tree[1]) < NO_RANK:
        node = 1
        while node < size:
            node *= 2
            if tree[node] != lowest:
                node += 1
        start = node - size
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        put(gone, NO_RANK)
        put(start, rank(word[start : after[end]], NO_RANK) if end < n else NO_RANK)
        if start:
            put(before[start], rank(word[before[start] : end], NO_RANK))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


class RankedCodec(dict):
    """Encodes and decodes texts; as a dictionary, it remembers the ids of words."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = np.full(max(ranks.values(), default=-1) + 1, b"", object)
        self.tokens[list(ranks.values())] = list(ranks)
        self.words = regex.compile(WORD)

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merged(word.encode(), self.ranks), "<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit numbers, lowest byte first."""
        return b"".join(b"".join(map(self.__getitem__, self.words.findall(part))) for part in pieces(text, CHUNK_CHARS))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of ids as :meth:`encode` gives them."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def _over_texts(documents: DataFrame, rank_file: bytes, work, schema: str) -> DataFrame:
    """Each document's id with what ``work(codec, ids)`` makes of its text's ids."""
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RankedCodec(read_ranks(shared.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                doc_ids, texts = batch.slice(start, 256).columns
                rows = [work(codec, codec.encode(text.as_py() or "")) for text in texts]
                yield pa.record_batch([doc_ids, *map(pa.array, zip(*rows))], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def encode_by_ranks(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text.

    One row per input row, repeated rows and rows without doc_id included. Null and
    empty texts have no ids; an empty table gives an empty result. Strings of special
    tokens are ordinary text. Characters younger than the Unicode version of the
    ``regex`` package count as signs, not as letters.
    """
    ids = lambda codec, packed: (np.frombuffer(packed, "<i4"),)
    return _over_texts(documents, rank_file, ids, "doc_id long, ids array<int>")


def ranked_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Number of tokens of every document, and digests of its packed ids and of the bytes decoded from them.

    Rows and odd cases are those of :func:`encode_by_ranks`.
    """
    sha = lambda data: hashlib.sha256(data).hexdigest()
    digests = lambda codec, packed: (len(packed) // 4, sha(packed), sha(codec.decode(packed)))
    return _over_texts(documents, rank_file, digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_ranked_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes all documents of a folder of tables.

    ``tokenizers`` is the folder of the rank file, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return ranked_digests(read_table(spark, folder, "documents"), file.read())
