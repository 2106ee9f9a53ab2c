"""URL filter: fixed rules first, then the trust of hosts in the link graph.

A rule decides every page that it fits. Each host is a seed of trust by the share of
its pages that rules allow, and of distrust by the share that they block. Trust flows
along links, distrust flows back to the hosts that link to its seeds, both as a
PageRank that restarts at its seeds. Either is judged against the same PageRank with a
restart at every host, so it tells which share of a host's surroundings is allowed or
blocked, however many hosts and pages there are. Pages without a rule follow their host.
How much distrust blocks a host is tried on pages whose rule is hidden from the ranks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

#: Verdicts by host and path. A rule also fits the subdomains of its host.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""
DAMPING = 0.85
ROUNDS = 10
#: How far distrust must exceed trust for a host to be blocked, as shares of its
#: surroundings, where the hidden pages don't favour another step. Above zero, as a
#: single blocked host says little about a large domain.
THRESHOLD, STEP = 0.1, 0.05
#: One page in so many is hidden.
HIDDEN = 5

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both parts of a URL, empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), *LETTERS)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)

    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: links between different hosts, and one
    between each host and its parent domain in either direction, as sites belong to
    whoever holds the domain."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = links.select("source", F.translate("target", *LETTERS).alias("target"))
    hosts = pages.select("host").distinct()
    # Parents end above the last dot: nobody owns all hosts of a top-level domain.
    parents = F.transform(F.sequence(F.lit(2), F.size("parts") - 1), lambda k: F.array_join(F.slice("parts", k, F.size("parts")), "."))
    chain = hosts.withColumn("parts", F.split("host", r"\.")).filter(F.size("parts") > 2)
    chain = chain.select(F.concat(F.array("host"), parents).alias("names"))
    steps = chain.select(F.explode(F.arrays_zip(F.slice("names", 1, F.size("names") - 1).alias("a"), F.slice("names", 2, F.size("names")).alias("b"))).alias("s")).select("s.*").distinct()
    both = steps.select(F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("target")), F.struct(F.col("b").alias("source"), F.col("a").alias("target")))).alias("s")).select("s.*")
    return links.union(both).filter("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("weight"))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` (0 to 1) of every host.

    ``seeds`` has each host with pages and the shares of them that are ``trusted``
    and ``blocked``. A host hands its trust on to the hosts that it links to, and its
    distrust to those that link to it, each divided by the weights of these links. What
    reaches a host without further links ends there. Both results are shares of what
    would arrive if all pages were trusted, or blocked.
    """
    # Stored first: joins then have two plain shuffles, and a host with very many links can be split.
    into = staged(links.groupBy("target").agg(F.sum("weight").alias("total")), "links-into-hosts")
    out = staged(links.groupBy("source").agg(F.sum("weight").alias("total")), "links-out-of-hosts")
    none = F.lit(0.0)
    steps = staged(
        links.join(out, "source").select(F.col("source").alias("host"), F.col("target").alias("to"), (F.col("weight") / F.col("total")).alias("t"), none.alias("d"))
        .union(links.join(into, "target").select(F.col("target").alias("host"), F.col("source").alias("to"), none.alias("t"), (F.col("weight") / F.col("total")).alias("d"))),
        "host-steps",
    )
    # Each mass with the one it is judged against, and the steps that both take.
    masses = {"trust": "t", "trust_base": "t", "distrust": "d", "distrust_base": "d"}
    one = F.lit(1.0)
    start = staged(seeds.select("host", F.col("trusted").alias("trust"), one.alias("trust_base"), F.col("blocked").alias("distrust"), one.alias("distrust_base")), "host-seeds")
    restart = start.select("host", *(((1 - damping) * F.col(m)).alias(m) for m in masses))
    ranks = start
    for _ in range(rounds):
        moved = ranks.join(steps, "host").select(F.col("to").alias("host"), *((damping * F.col(m) * F.col(step)).alias(m) for m, step in masses.items()))
        ranks = staged(restart.union(moved).groupBy("host").agg(*(F.sum(m).alias(m) for m in masses)), "host-ranks")
    share = lambda m: F.coalesce(F.try_divide(F.col(m), F.col(f"{m}_base")), none).alias(m)
    return ranks.select("host", share("trust"), share("distrust"))


def _seeds(judged: DataFrame, hidden: Column | None = None) -> DataFrame:
    """Per host the shares of its pages that are allowed and blocked, hidden ones left out."""
    seen = F.lit(True) if hidden is None else ~hidden
    share = lambda verdict: F.count_if(seen & (F.col("known") == verdict)) / F.greatest(F.count_if(seen), F.lit(1))
    seeds = judged.filter("host <> ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    return staged(seeds, "host-verdicts")


def fitted_threshold(judged: DataFrame, links: DataFrame) -> float:
    """The step at which hosts tell best whether hidden pages are allowed or blocked."""
    hidden = F.pmod(F.xxhash64("page_id"), F.lit(HIDDEN)) == 0
    ranks = spread_trust(links, _seeds(judged, hidden))
    excess = F.round((F.col("distrust") - F.col("trust")) / STEP).alias("step")
    tried = judged.filter(hidden & F.col("known").isNotNull()).select("host", "known").join(ranks, "host").groupBy(excess).agg(
        F.count_if(F.col("known") == "block").alias("blocked"), F.count_if(F.col("known") == "allow").alias("allowed")
    ).collect()
    # At most 41 steps. Hosts above the threshold are blocked.
    right = lambda least: sum(r.blocked if r.step * STEP > least else r.allowed for r in tried)
    steps = [k * STEP for k in range(round(1 / STEP))]
    return max(steps, key=lambda least: (right(least), -abs(least - THRESHOLD)))


def filter_pages(pages: DataFrame, rules: dict[str, str] = RULES, threshold: float | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``pages`` needs ``page_id``, ``url`` and ``html``. One row per input row,
    repeated rows included. URLs that are null or lack ``://`` have an empty host
    and path, fit no rule and are allowed, as is every host that neither trust nor
    distrust reaches. Where a rule blocks only some paths of a host, its other pages
    count as allowed for the host's trust. ``threshold`` is fitted if it isn't given. An
    empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("rule", fitting_rule(rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string")) if rules else F.lit(None).cast("string")
    judged = judged.withColumn("by_rule", by_rule)
    partly_blocked = [F.concat(F.lit("."), "host").endswith(f".{r.partition('/')[0]}") for r, v in rules.items() if v == "block"]
    spared = F.when(reduce(Column.__or__, partly_blocked, F.lit(False)), "allow")
    judged = judged.withColumn("known", F.coalesce("by_rule", spared))
    links = staged(host_links(judged), "host-links")
    threshold = fitted_threshold(judged, links) if threshold is None else threshold
    ranks = spread_trust(links, _seeds(judged))
    blocked = staged(ranks.filter(F.col("distrust") - F.col("trust") > threshold).select(F.col("host").alias("bad_host")), "blocked-hosts")
    method = F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow")
    return judged.drop("html", "known").join(blocked, F.col("host") == F.col("bad_host"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", method).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages of a folder of tables."""
    return filter_pages(read_table(spark, folder, "pages"))
