"""Connected components of a link table, as joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecast.llm.staging import staged


def _smaller(links: DataFrame) -> DataFrame:
    """Each node's smallest linked node. Stored, so that the join with it has
    two plain shuffles and adaptive execution can split a hot node."""
    return staged(links.groupBy("node").agg(F.min("low").alias("lowest")), "smallest-neighbour")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every linked node the smallest node that it can reach.

    ``links`` has two long columns ``node`` > ``low``. Returns ``node`` and
    ``low``, one row per node that is not itself the smallest of its component;
    an empty link table gives an empty result. Each turn links a node's
    neighbours to its smallest one and then skips one step towards the root, so
    long chains shrink geometrically. No component is gathered in one place.
    """
    links = staged(links.distinct(), "links")
    before = _state(links)
    while before[0]:
        by_node = links.join(_smaller(links), "node")
        pairs = F.array(
            F.struct("node", F.col("lowest").alias("low")),
            F.struct(F.col("low").alias("node"), F.col("lowest").alias("low")),
        )
        joined = by_node.select(F.inline(pairs)).filter("node > low").distinct()
        joined = staged(joined, "links")
        parents = _smaller(joined).select(F.col("node").alias("low"), "lowest")
        links = staged(
            joined.join(parents, "low", "left").select("node", F.coalesce("lowest", "low").alias("low")).distinct(),
            "links",
        )
        after = _state(links)
        if after == before:
            break
        before = after
    return links
