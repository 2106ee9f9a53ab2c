"""Client history store: snapshot, per-client aggregates and completion of lines.

The store is an upsert log keyed by (client_name, project_name, close_date
text). Everything here is set-based: per-client figures are aggregates with
map-side pre-aggregation (a client holding a large share of the rows does not
land in one task), and the lead-time band average is an exact prefix-sum
computation rather than a pairwise band join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.functions.dates import parse_format
from pipecast.functions.numbers import safe_ratio
from pipecast.functions.text import col_of
from pipecast.rules import DEFAULT_RULES, Rules
from pipecast.session import materialize

HISTORY_KEY = ("client_name", "project_name", "close_date")
HISTORY_VALUES = (
    "bu",
    "amount",
    "lead_time",
    "payment_terms",
    "probability",
    "paid_in_advance",
    "created_at",
)
HISTORY_COLUMNS = HISTORY_KEY + HISTORY_VALUES + ("load_seq", "load_row")


def latest_per_key(df: DataFrame, key, order, values) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    Written as ``max(struct(order..., values...))``: a declarative aggregate
    that pre-aggregates map-side, so a hot key costs one row per partition in
    the shuffle, not all its rows.
    """
    order, values = list(order), list(values)
    packed = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_latest")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_latest.{c}").alias(c) for c in order + values])


def history_snapshot(history: DataFrame) -> DataFrame:
    """Current state of the store: per key the row of the greatest (load_seq, load_row)."""
    snap = latest_per_key(history, HISTORY_KEY, ("load_seq", "load_row"), HISTORY_VALUES)
    return snap.select(*HISTORY_COLUMNS)


def completion_history(history: DataFrame) -> DataFrame:
    """What the completion of lines reads of the store's current state. It is read for the
    band sums and for the clients' figures, so it is computed once."""
    current = latest_per_key(history, HISTORY_KEY, ("load_seq", "load_row"), ("amount", "lead_time", "payment_terms"))
    return materialize(current.select("client_name", "close_date", "amount", "lead_time", "payment_terms"))


def has_terms(c="payment_terms") -> Column:
    c = col_of(c)
    return c.isNotNull() & (c != "")


def client_modal_terms(snapshot: DataFrame) -> DataFrame:
    """Per client the most frequent payment terms.

    Ties go to the terms whose greatest close_date text is greatest, then to
    the smaller terms text. The window runs over (client, terms) counts, a few
    rows per client, never over raw rows.
    """
    counts = (
        snapshot.where(has_terms())
        .groupBy("client_name", "payment_terms")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("close_date").alias("last_close"))
    )
    w = Window.partitionBy("client_name")
    ranked = counts.select(
        "client_name",
        F.col("payment_terms").alias("terms"),
        "n_rows",
        F.sum("n_rows").over(w).alias("n_terms_rows"),
        F.row_number()
        .over(w.orderBy(F.desc("n_rows"), F.desc("last_close"), F.asc("payment_terms")))
        .alias("_rank"),
    )
    return ranked.where("_rank = 1").select(
        "client_name", "terms", F.col("n_rows").cast("long"), F.col("n_terms_rows").cast("long")
    )


def client_profiles(snapshot: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per client: project count, average lead time and amount, latest close date
    and usual terms."""
    agg = snapshot.groupBy("client_name").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.avg("lead_time").alias("_avg_lead"),
        F.avg("amount").alias("_avg_amount"),
        F.max("close_date").alias("last_close_text"),
    )
    modal = client_modal_terms(snapshot).select("client_name", "terms")
    avg_lead = F.col("_avg_lead")
    return agg.join(modal, "client_name", "left").select(
        "client_name",
        F.col("n_projects").cast("long"),
        F.when(avg_lead.isNull() | (avg_lead == 0), F.lit(rules.default_lead_time)).otherwise(avg_lead).alias("avg_lead_time"),
        F.coalesce("_avg_amount", F.lit(0.0)).alias("avg_amount"),
        "last_close_text",
        parse_format("last_close_text", "d/M/yyyy").alias("last_close_date"),
        F.coalesce("terms", F.lit(rules.default_terms)).alias("usual_terms"),
    )


def history_stats(snapshot: DataFrame) -> DataFrame:
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.countDistinct("client_name").alias("distinct_clients"),
        F.count(F.when(has_terms(), 1)).alias("with_terms"),
        F.count("lead_time").alias("with_lead_time"),
    )
    return agg.select(
        F.col("total_projects").cast("long"),
        F.col("distinct_clients").cast("long"),
        F.col("with_terms").cast("long"),
        F.col("with_lead_time").cast("long"),
        safe_ratio("with_terms", "total_projects").alias("terms_coverage"),
        safe_ratio("with_lead_time", "total_projects").alias("lead_time_coverage"),
    )


def band_estimate(amount, rules: Rules = DEFAULT_RULES) -> Column:
    """Lead time in weeks assumed for an amount when nothing else is known."""
    a = col_of(amount)
    out = None
    for lo, hi, weeks in rules.amount_bands:
        cond = a >= F.lit(lo) if math.isinf(hi) else (a >= F.lit(lo)) & (a < F.lit(hi))
        out = F.when(cond, F.lit(weeks)) if out is None else out.when(cond, F.lit(weeks))
    return out.otherwise(F.lit(rules.band_lead_time_fallback))


# Buckets per doubling of the amount used to split a client's history for the
# band sums: ~1,300 buckets span amounts from 1 to 1e6, so a client with a
# large share of the history is cut into many small window partitions.
_BUCKETS_PER_OCTAVE = 64
# Lead times are summed as decimals: a band is a difference of two sums, which
# must be exactly 0 if all its lead times are.
_EXACT = "decimal(38,12)"


def _bucket(x) -> Column:
    return F.floor(F.log2(col_of(x)) * F.lit(_BUCKETS_PER_OCTAVE)).cast("long")


def band_lead_time_sums(queries: DataFrame, snapshot: DataFrame, rules: Rules = DEFAULT_RULES,
                        key=("file_id", "row_idx")) -> DataFrame:
    """Exact sum and count of history lead times in each query's amount band.

    ``queries`` has (key..., client_name, amount) with amount > 0; the band is
    [low * amount, high * amount] over the same client's history rows with a
    lead time and an amount. Result: (key..., band_sum, band_count).

    Method: prefix sums. For a value x, P(x) = sum over the client's rows with
    amount below x (or up to x). The band is P(<=hi) - P(<lo). History rows and
    the 2 band edges of every query are tagged with a log-scale amount bucket;
    P splits into the total of all earlier buckets (a window over per-bucket
    totals, at most a few thousand rows per client) plus the running sum inside
    the bucket (a window per (client, bucket)). No pair of rows is ever formed.
    """
    hist = snapshot.where(F.col("lead_time").isNotNull() & (F.col("amount") > 0)).select(
        "client_name", F.col("amount").alias("v"), F.col("lead_time").cast(_EXACT).alias("lt")
    )
    # kind orders equal values: -1 (low edge, excludes nothing equal), 0 history, +1 (high edge, includes equal)
    key = list(key)
    key_types = dict(queries.dtypes)
    edges = queries.select(
        *key,
        "client_name",
        F.explode(
            F.array(
                F.struct(F.lit(-1).alias("kind"), (F.col("amount") * F.lit(rules.history_band_low)).alias("v")),
                F.struct(F.lit(1).alias("kind"), (F.col("amount") * F.lit(rules.history_band_high)).alias("v")),
            )
        ).alias("e"),
    ).select(*key, "client_name", "e.kind", "e.v")
    edges = edges.withColumn("b", _bucket("v"))
    hist = hist.withColumn("b", _bucket("v"))

    points = hist.select(
        *[F.lit(None).cast(key_types[k]).alias(k) for k in key], "client_name", "b", "v",
        F.lit(0).alias("kind"), "lt", F.lit(1).alias("one"),
    ).unionByName(
        edges.select(*key, "client_name", "b", "v", "kind", F.lit(0).cast(_EXACT).alias("lt"), F.lit(0).alias("one"))
    )

    # Totals of earlier buckets. Only buckets that hold an edge go on to the join.
    per_bucket = points.groupBy("client_name", "b").agg(
        F.sum("lt").alias("s"), F.sum("one").alias("c"), F.max(F.abs("kind")).alias("has_edge")
    )
    before = Window.partitionBy("client_name").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select(
        "client_name",
        "b",
        "has_edge",
        F.coalesce(F.sum("s").over(before), F.lit(0)).cast(_EXACT).alias("s_before"),
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("c_before"),
    ).where("has_edge = 1").drop("has_edge")

    # Running sums inside each (client, bucket).
    upto = Window.partitionBy("client_name", "b").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0)
    inside = points.select(
        *key, "client_name", "b", "kind",
        F.sum("lt").over(upto).alias("s_in"),
        F.sum("one").over(upto).alias("c_in"),
    ).where(F.col("kind") != 0)

    prefix = inside.join(earlier, ["client_name", "b"], "inner").select(
        *key, "kind", (F.col("s_before") + F.col("s_in")).cast(_EXACT).alias("s"), (F.col("c_before") + F.col("c_in")).alias("c")
    )
    return prefix.groupBy(*key).agg(
        F.sum(F.when(F.col("kind") > 0, F.col("s")).otherwise(-F.col("s"))).cast("double").alias("band_sum"),
        F.sum(F.col("kind") * F.col("c")).cast("long").alias("band_count"),
    )


def client_figures(snapshot: DataFrame) -> DataFrame:
    """Each client's usual terms and overall lead times, stored: both sides of the join
    with lines are then plain shuffles, and a hot client can be split."""
    return materialize(usual_terms(terms_figures(snapshot, ["client_name"]), ["client_name"]).drop("n_known"))


def complete_lines(lines: DataFrame, snapshot: DataFrame, rules: Rules = DEFAULT_RULES,
                   key=("file_id", "row_idx"), figures: DataFrame | None = None) -> DataFrame:
    """Fill missing payment terms and lead times from the client's history.

    Terms: the client's modal terms, else the default. Lead time: the mean
    history lead time of the client's rows whose amount lies in the line's band
    (all the client's rows when the amount is 0), else the amount-band estimate.
    Adds payment_terms_source and lead_time_source.

    Joins: one left join of the lines that miss something with the band sums, on the line
    key, and one with a per-client table. The other lines are not shuffled. The per-client
    table has one row per client and is stored first: both sides of its join are then plain
    shuffles, so adaptive execution can split the lines of a hot client.
    """
    key = list(key)
    queries = lines.where(F.col("lead_time").isNull() & (F.col("amount") > 0)).select(*key, "client_name", "amount")
    band = band_lead_time_sums(queries, snapshot, rules, key)
    whole = has_terms() & F.col("lead_time").isNotNull()
    matched = lines.where(~whole).join(band, key, "left").join(client_figures(snapshot) if figures is None else figures, "client_name", "left")
    return fill_gaps(matched.unionByName(lines.where(whole), allowMissingColumns=True), lines.columns, rules)


def terms_figures(snapshot: DataFrame, of: list[str]) -> DataFrame:
    """Per group and payment terms: rows, latest close date, lead-time sum and count."""
    return snapshot.groupBy(*of, "payment_terms").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("close_date").alias("last_close"),
        F.sum("lead_time").alias("s"),
        F.count("lead_time").alias("c"),
    )


def usual_terms(figures: DataFrame, of: list[str]) -> DataFrame:
    """Per group its most frequent terms, its overall lead-time sum (used for amount 0)
    and its number of rows, in one window over the terms' figures."""
    w = Window.partitionBy(*of)
    pick = w.orderBy(has_terms().desc(), F.desc("n"), F.desc("last_close"), F.asc("payment_terms"))
    ranked = figures.select(
        *of,
        F.when(has_terms(), F.col("payment_terms")).alias("hist_terms"),
        F.sum("s").over(w).alias("all_lt_sum"),
        F.sum("c").over(w).alias("all_lt_count"),
        F.sum("n").over(w).alias("n_known"),
        F.row_number().over(pick).alias("_rank"),
    )
    return ranked.where("_rank = 1").drop("_rank")


def fill_gaps(joined: DataFrame, columns: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The completed ``columns`` of lines that are joined with their client's
    ``usual_terms`` and with the ``band_lead_time_sums`` of their amount."""
    amount = F.col("amount")
    hist_sum = F.when(amount == 0, F.col("all_lt_sum")).when(amount > 0, F.col("band_sum"))
    hist_count = F.when(amount == 0, F.col("all_lt_count")).when(amount > 0, F.col("band_count"))
    joined = joined.select("*", F.when(hist_count > 0, hist_sum / hist_count).alias("_hist_mean"))

    terms_missing = F.col("payment_terms").isNull() | (F.col("payment_terms") == "")
    terms = (
        F.when(~terms_missing, F.col("payment_terms"))
        .when(F.col("hist_terms").isNotNull(), F.col("hist_terms"))
        .otherwise(F.lit(rules.default_terms))
    )
    terms_source = (
        F.when(~terms_missing, F.lit("original"))
        .when(F.col("hist_terms").isNotNull(), F.lit("historical"))
        .otherwise(F.lit("default"))
    )

    hist_mean = F.col("_hist_mean")
    usable = hist_mean.isNotNull() & (hist_mean != 0)
    lead_missing = F.col("lead_time").isNull()
    lead = F.when(~lead_missing, F.col("lead_time")).when(usable, hist_mean).otherwise(band_estimate(amount, rules))
    lead_source = (
        F.when(~lead_missing, F.lit("original")).when(usable, F.lit("historical")).otherwise(F.lit("estimated"))
    )

    out_cols = []
    for c in columns:
        if c == "payment_terms":
            out_cols += [terms.alias("payment_terms"), terms_source.alias("payment_terms_source")]
        elif c == "lead_time":
            out_cols += [lead.alias("lead_time")]
        elif c == "lead_time_original":
            out_cols += [F.col(c), lead_source.alias("lead_time_source")]
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)
