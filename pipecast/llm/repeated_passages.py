"""Removal of passages that repeat across documents.

Texts are cut into units: lines, the sentences in them, and paragraphs of a fixed
number of words. Units that are equal after normalisation have equal digests, which
are grouped over all documents. The earliest document keeps a unit; elsewhere it
counts as repeated.

A shared passage may begin and end within sentences. Its paragraphs are found all
the same, since the words themselves decide where paragraphs begin: of each few
neighbouring places the one whose words have the lowest hash. Sentences complete
the passage at its edges. Short phrases that many documents happen to share stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

#: Shared runs of this many words are removed wherever they begin.
PASSAGE_WORDS = 51
#: Neighbouring places of which one begins a paragraph. Paragraphs are shorter than
#: a passage by so much that each passage holds all the places of one choice.
PLACES = 16
#: Shorter sentences are not worth a digest of their own.
SENTENCE_WORDS = 4
#: A word with the blanks and the line end behind it.
WORD = re.compile(r"(\S+)[^\S\n]*\n?")


def words_and_ends(text: str) -> tuple[list[str], list[int]]:
    """The words of a text, and after how many of them a line or sentence ends."""
    words, ends = [], []
    for line in text.lower().split("\n"):
        before, of_line = len(words), line.split()
        words += of_line
        ends += [k for k, word in enumerate(of_line, before + 1) if word[-1] in ".!?"]
        if of_line and (not ends or ends[-1] < len(words)):
            ends.append(len(words))
    return words, ends


def paragraph_starts(words: list[str], paragraph_words: int) -> list[int]:
    """Where paragraphs begin: in every ``PLACES`` neighbouring places at least one,
    chosen by the three words there."""
    places = len(words) - paragraph_words + 1
    if places < PLACES:
        return []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rank = hashes[:places] + hashes[1 : places + 1] * np.uint64(3) + hashes[2 : places + 2] * np.uint64(5)
    lowest = np.lib.stride_tricks.sliding_window_view(rank, PLACES).argmin(axis=1)
    return np.unique(lowest + np.arange(len(lowest))).tolist()


def digest_of(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words))


def text_units(text: str, paragraph_words: int) -> Iterator[tuple[int, int, int, bool]]:
    """Digest, first word and number of words of each unit, and whether it occurs
    earlier in the text. Occurrences that overlap an earlier one are left out."""
    words, ends = words_and_ends(text)
    sentences = [(a, b - a) for a, b in zip([0, *ends], ends) if b - a >= SENTENCE_WORDS]
    latest: dict[int, int] = {}
    for start, n in sorted(sentences + [(a, paragraph_words) for a in paragraph_starts(words, paragraph_words)]):
        digest = digest_of(words[start : start + n])
        free_from = latest.get(digest)
        if free_from is None or start >= free_from:
            latest[digest] = start + n
            yield digest, start, n, free_from is not None


def _units(paragraph_words: int):
    def table(docs, digests, starts, lengths, again) -> pa.RecordBatch:
        columns = [pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(docs, pa.int64())]
        columns += [pa.array(starts, pa.int32()), pa.array(lengths, pa.int32()), pa.array(again, pa.bool_())]
        return pa.record_batch(columns, ["digest", "doc_id", "start", "n_words", "again"])

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: tuple[list, ...] = ([], [], [], [], [])
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for unit in text_units(text.as_py(), paragraph_words):
                    for column, value in zip(rows, (doc, *unit)):
                        column.append(value)
                    if len(rows[0]) >= 200_000:
                        yield table(*rows)
                        rows = ([], [], [], [], [])
        yield table(*rows)

    return units


def lines_within(text: str, first: int, last: int, line_words: int) -> list[tuple[int, int]]:
    """The lines of ``line_words`` or more words that lie between two places in the words."""
    found, start = [], 0
    for line in text.split("\n"):
        end = start + len(line.split())
        if first <= start and end <= last and end - start >= line_words:
            found.append((start, end))
        start = end
    return found


def repeated_spans(text: str, repeated: list[dict], paragraph_words: int, line_words: int | None) -> list[tuple[int, int]]:
    """Character ranges of the runs of repeated units that are as long as a paragraph,
    and in shorter ones of whole lines with ``line_words`` words or more.

    A unit counts only if the text has it in that place, as another row may have
    the same doc_id."""
    words, _ = words_and_ends(text)
    runs: list[list[int]] = []
    for start, n, digest in sorted((u["start"], u["n_words"], u["digest"]) for u in repeated):
        if digest_of(words[start : start + n]) != digest % (1 << 64):
            continue
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + n)
        else:
            runs.append([start, start + n])
    short = lambda first, last: lines_within(text, first, last, line_words) if line_words else []
    runs = [part for first, last in runs for part in ([(first, last)] if last - first >= paragraph_words else short(first, last))]
    if not runs:
        return []
    edges = np.array([m.span() for m in WORD.finditer(text)])
    return [(int(edges[first, 0]), int(edges[last - 1, 1])) for first, last in runs]


def _cut(paragraph_words: int, line_words: int | None, columns: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts, repeated = batch.columns
            kept, removed = [], []
            for text, units in zip(texts, repeated):
                text, units = text.as_py(), units.as_py()
                spans = repeated_spans(text, units, paragraph_words, line_words) if text and units else []
                if spans:
                    edges = [0, *(x for span in spans for x in span), len(text)]
                    text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                kept.append(text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([*others, pa.array(kept, pa.string()), pa.array(removed, spans_type)], [*columns, "text", "removed"])

    return cut


def remove_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS, line_words: int | None = None) -> DataFrame:
    """The documents without passages that an earlier document has.

    ``documents`` needs ``doc_id`` (long), whose order ranks the documents, and
    ``text``. Returns all its columns with the remaining text, and ``removed``:
    start and end of each removed range in the original text. A column of that
    name is replaced. No row is dropped, though a text may become empty. Null
    texts stay null; documents without doc_id neither lose nor claim passages;
    rows that share a doc_id count as one document.

    Every shared run of ``passage_words`` words (18 or more) is removed, but for fewer than
    ``PLACES`` words at an edge within a sentence. Runs shorter by ``PLACES`` stay. With
    ``line_words``, whole lines of so many words go, too, wherever an earlier document has
    them. By default they stay, as headings and phrases are shared by documents that are
    otherwise different.
    """
    paragraph_words = passage_words - PLACES + 1
    if paragraph_words < 3:
        raise ValueError("passages need at least 18 words")
    columns = [c for c in documents.columns if c not in ("text", "removed")]
    units = staged(
        documents.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_units(paragraph_words), "digest long, doc_id long, start int, n_words int, again boolean"),
        "text-units",
    )
    shared = staged(
        units.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-units"
    )
    repeated = (
        units.join(shared, "digest").filter("again or doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(F.struct("start", "n_words", "digest")).alias("repeated_units"))
    )
    # In a struct, and then by number, no column of the documents can clash with those of the units.
    joined = documents.select(F.struct("*").alias("document")).join(repeated, F.col("document.doc_id") == F.col("of_doc"), "left")
    joined = joined.select(*(F.col("document")[c].alias(f"column_{k}") for k, c in enumerate(columns)), F.col("document.text"), "repeated_units")
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)
    return joined.mapInArrow(_cut(paragraph_words, line_words, columns), f"{kinds}, text string, removed array<struct<start: bigint, end: bigint>>")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of tables without their repeated passages."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
