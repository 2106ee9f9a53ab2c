"""Token ids of whole document tables, and their exact way back to text."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.bpe_lexicon import LONGEST_WORD, Codec, Merges, compile_lexicon
from pipecast.llm.staging import staged
from pipecast.session import new_work_dir
from pipecast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 131_072
#: What is counted as a word: letters, digits or signs with the space before them, or white space.
WORD = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"


def frequent_words(texts: DataFrame, limit: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of a one-column table of texts, at most ``limit``.

    All texts are counted. Frequencies are first grouped into steps of an eighth
    of a doubling, and the words of all steps that fit in whole are returned.
    """
    words = F.explode(F.regexp_extract_all(F.col(texts.columns[0]), F.lit(WORD), F.lit(0)))
    counts = staged(
        texts.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.octet_length("word") <= LONGEST_WORD),
        "word-counts",
    )
    step = F.floor(8 * F.log2("n"))
    total, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row.step
    return [] if least is None else [r.word.encode() for r in counts.filter(step >= least).select("word").collect()]


def _ship(spark: SparkSession, lexicon: np.ndarray) -> str:
    """Store the lexicon in the shared folder; Spark copies it to each executor once."""
    name = f"lexicon-{uuid.uuid4().hex}.i32"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(lexicon.tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def map_tokens(documents: DataFrame, tokenizer_json: str, work, schema: str, words: int = LEXICON_WORDS) -> DataFrame:
    """Run ``work(codec, ids of the texts, other columns)`` over all documents.

    ``documents`` has ``text`` as its last column. ``work`` gets a codec, the
    batch's token ids and its other columns, and returns arrow arrays in the order
    of ``schema``. Null texts count as empty.
    """
    spark = documents.sparkSession
    lexicon = compile_lexicon(frequent_words(documents.select("text"), words), Merges(tokenizer_json))
    name = _ship(spark, lexicon)
    rules = spark.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(Merges(rules.value), np.memmap(SparkFiles.get(name), np.int32, "r"))
        names = [part.split()[0] for part in schema.split(",")]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = codec.encode([t.as_py() or "" for t in part.columns[-1]])
                yield pa.record_batch(work(codec, ids, part.columns[:-1]), names)

    return documents.mapInArrow(run, schema)


def _digests(codec: Codec, ids: list[np.ndarray], columns: list[pa.Array]) -> list[pa.Array]:
    sha = lambda data: hashlib.sha256(data).hexdigest()
    return [
        *columns,
        pa.array([len(x) for x in ids], pa.int64()),
        pa.array([sha(codec.text_of_ids(x)) for x in ids]),
        pa.array([sha(codec.decode(x).encode()) for x in ids]),
    ]


def encode_documents(documents: DataFrame, tokenizer_json: str, words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text.

    One row per input row, repeated rows and rows without doc_id included; null
    and empty texts have no ids, an empty table gives an empty result.
    """
    ids = lambda codec, ids, columns: [*columns, pa.array([x.tolist() for x in ids], pa.list_(pa.int32()))]
    return map_tokens(documents.select(F.col("doc_id").cast("long"), "text"), tokenizer_json, ids, "doc_id long, ids array<int>", words)


def token_digests(documents: DataFrame, tokenizer_json: str, words: int = LEXICON_WORDS) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_tokens(documents.select(F.col("doc_id").cast("long"), "text"), tokenizer_json, _digests, schema, words)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes all documents of a folder of tables.

    ``tokenizers`` is the folder of the tokenizer file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return token_digests(read_table(spark, folder, "documents"), file.read())
