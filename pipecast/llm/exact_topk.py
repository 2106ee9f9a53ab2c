"""The k highest inner products of every query vector, over all vectors.

The distributed answer needs no sorting of scores. All scores are computed in
cells of a block of queries and a slab of vectors, and every cell counts them in
a histogram per query. The summed histograms show in which interval a query's
kth highest score lies. That interval is divided again until it holds a single
score, the exact threshold. A last pass keeps what reaches it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

SCALE = 256
K = 5
QUERY_STEP = 50
#: Vectors and queries of one cell, on average.
SLAB_ROWS = 4_096
BLOCK_ROWS = 1_024
#: Scores beyond it, of either sign, count as this score.
HIGHEST = 1 << 61
#: Intervals that one histogram divides the remaining range into.
BINS = 1_024


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` of whole numbers, floor(scale * x) per component.

    Rows without id and vectors that are null or hold null, infinite or NaN
    components are left out. If an id is repeated, its smallest vector stands.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (
        rows.filter(F.col(id_column).isNotNull() & vector.isNotNull() & finite)
        .select(F.col(id_column).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(scale * x)).alias("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(queries: pa.Table, slab: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Inner products by query and vector, and which of them count (not a query with itself)."""
    width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (queries, slab))
    a, b = _matrix(queries["vector"], width), _matrix(slab["vector"], width)
    # Doubles hold whole numbers below 2^53 exactly, and their product is much faster.
    about = a.astype(float) @ b.T.astype(float)
    if np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0) * width < 2.0**53:
        scores = about.astype(np.int64)
    else:
        # Sums of 64-bit numbers that overflow on the way are right in the end if the result fits.
        scores = np.where(np.abs(about) < HIGHEST, a @ b.T, np.where(about < 0, -HIGHEST, HIGHEST))
    return scores, queries["id"].to_numpy()[:, None] != slab["id"].to_numpy()


def _histogram(k: int):
    def count(queries: pa.Table, slab: pa.Table) -> pa.Table:
        ids, bins, counts = [], [], []
        if queries.num_rows and slab.num_rows:
            scores, valid = _scores(queries, slab)
            low, width = (queries[c].to_numpy()[:, None] for c in ("low", "width"))
            at = np.where(valid & (scores >= low), np.minimum((scores - low) // width, BINS), -1)
            for query, row in zip(queries["id"].to_numpy(), at):
                n = np.bincount(row + 1, minlength=BINS + 2)[1:]
                # The kth score over all slabs is no lower than that of one slab.
                above = np.cumsum(n[::-1])[::-1] - n
                used = np.flatnonzero((n > 0) & (above < k))
                ids.append(np.full(len(used), query))
                bins.append(used)
                counts.append(n[used])
        join = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64))
        return pa.table({"id": join(ids), "bin": join(bins), "n": join(counts)})

    return count


def _reaching(k: int):
    def keep(queries: pa.Table, slab: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if queries.num_rows and slab.num_rows:
            slab = slab.sort_by("id")
            scores, valid = _scores(queries, slab)
            ids, low = slab["id"].to_numpy(), queries["low"].to_numpy()
            for query, row, counts, least in zip(queries["id"].to_numpy(), scores, valid, low):
                ties = np.flatnonzero(counts & (row == least))[:k]
                at = np.concatenate([np.flatnonzero(counts & (row > least)), ties])
                out.append(np.stack([np.full(len(at), query), ids[at], row[at]]))
        found = np.concatenate(out, axis=1)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    return keep


def highest_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = K, slab_rows: int = SLAB_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each query's k highest inner products, ties to the smaller id.

    Both tables have ``id`` and ``vector`` (whole numbers, as
    :func:`whole_vectors` gives them), ids unique in each. A query is not its own
    candidate. Scores beyond 2^61 count as 2^61, likewise below zero. Vectors of different lengths are compared as if the shorter one
    ended in zeros. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; all candidates if there are fewer than k, nothing for an empty table.
    """
    vectors, queries = staged(vectors, "vectors"), staged(queries, "query-vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    n_queries, longest_query = queries.agg(F.count("*"), F.max(norm)).first()
    slabs, blocks = max(1, math.ceil(n / slab_rows)), max(1, math.ceil(n_queries / block_rows))
    # No inner product exceeds the product of the lengths.
    bound = min(int((longest or 0) * (longest_query or 0)), HIGHEST) + 2

    def part(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    slab = vectors.select("id", "vector", part(slabs).alias("slab"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def cells(state: DataFrame, work, schema: str) -> DataFrame:
        """Runs ``work`` on every block of queries with every slab of vectors."""
        asked = queries.join(state, "id").select(
            "id", "vector", "low", "width", part(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab")
        )
        return asked.groupBy("slab", "block").cogroup(slab.groupBy("slab", "block")).applyInArrow(work, schema)

    width = -(-2 * bound // BINS)
    own = vectors.select("id", F.lit(1).alias("own"))
    others = n - F.coalesce("own", F.lit(0))
    state = queries.select("id").join(own, "id", "left").select(
        "id", F.lit(-bound).cast("long").alias("low"), F.lit(width).cast("long").alias("width"), F.least(F.lit(k), others).cast("long").alias("wanted")
    ).filter("wanted > 0")
    state = staged(state, "score-intervals")
    while True:
        counts = cells(state, _histogram(k), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = counts.withColumn("reached", F.sum("n").over(down)).join(state, "id").filter("reached >= wanted")
        found = reached.groupBy("id", "low", "width", "wanted").agg(F.max("bin").alias("bin"))
        next_width = -(-width // BINS)
        # Scores above the interval fall into its last bin, so counts stay complete.
        state = staged(
            found.select("id", (F.col("low") + F.col("bin") * F.col("width")).alias("low"), F.lit(next_width).cast("long").alias("width"), "wanted"),
            "score-intervals",
        )
        if width == 1:
            break
        width = next_width
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cells(state, _reaching(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return highest_inner_products(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0))
