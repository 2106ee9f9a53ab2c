"""Quality rules for documents, the most effective ones first.

A document is kept if no rule rejects it, so the order of the rules doesn't change
the result, only the work: later rules are not evaluated once one has rejected.
Each rule's cost and share of rejections are measured on a sample, and the rules
run in the order of rejections per cost.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

WINDOW_WORDS = 5
FEWEST_WORDS = 10
#: Documents of the sample that cost and rejections are measured on.
SAMPLE_ROWS = 2_000
SPACES = " \t\n\x0b\f\r"

#: When a rule rejects a document, by the columns of ``measured`` and its text.
RULES = {
    "signs": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > size(split(text, '\n'))",
    "word length": "word_chars not between 3 * n_words and 12 * n_words",
    "exclamations": "2 * regexp_count(text, '[!?]') > n_words",
    "capitals": r"4 * regexp_count(text, '\\p{Lu}{2,}') > n_words",
    "digits": "3 * regexp_count(text, '[0-9]') > length(text)",
}


def bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a window of words found twice or more."""

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(p: Column) -> Column:
            last = F.size(p) - 1
            twice = lambda x, k: (k > 0) & (p[F.greatest(k - 1, F.lit(0))]["h"] == x["h"]) | (k < last) & (p[F.least(k + 1, last)]["h"] == x["h"])
            return F.transform(F.filter(p, twice), lambda x: x["i"])

        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
        step = lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("n"))
        return F.aggregate(F.array_sort(bound(pairs, positions)), start, step, lambda s: s["n"])

    window = lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW_WORDS)))
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window)
    repeated = bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(repeated)


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the counts that the rules use.

    ``n_words`` words between ASCII white space, ``word_chars`` characters in them,
    ``n_symbols`` signs, ``n_dup_lines`` lines equal to an earlier one,
    ``n_repeat_words`` words in repeated windows. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), bound(words, counts).alias("c"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "text", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words")


def rule_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules by falling rejections per second on a stored sample."""

    def seconds(condition: str) -> float:
        took = []
        for _ in range(2):
            began = time.perf_counter()
            sample.agg(F.count_if(F.expr(condition))).collect()
            took.append(time.perf_counter() - began)
        return min(took)

    if not rules:
        return []
    rejected = sample.agg(*(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())).first()
    reading = seconds("text is null")
    worth = {name: rejected[name] / max(seconds(rule) - reading, 1e-3) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -worth[name])


def judge_documents(documents: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The counts of every document and whether it is kept.

    ``base_failed`` documents have fewer than ten words, or over a fifth of their
    words in repeated windows. ``kept`` are those that no rule of ``rules`` rejects
    besides. One row per input row, repeated rows and null ids included; null and
    empty texts fail; an empty table gives an empty result.
    """
    n = documents.count()
    sample = staged(measured(documents.sample(min(1.0, sample_rows / max(n, 1)), seed=7)), "rule-sample")
    rejected = F.lit(False)
    for name in reversed(rule_order(sample, rules)):
        rejected = F.when(F.expr(rules[name]), F.lit(True)).otherwise(rejected)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(~rejected).alias("kept"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all documents of a folder of tables."""
    return judge_documents(read_table(spark, folder, "documents"))
