"""Licences named in documents, by a trained classifier of paragraphs.

Each line is a paragraph, and a known notice that is wrapped over lines is one, too. A
logistic regression over its words and pairs of words tells the licence families from
ordinary text. It learns from known notices, placed in lines of the documents, and from
lines without one. A family stands only if its score reaches the confidence at which
held-out examples were right, and if the paragraph holds a known notice of that family;
otherwise the licence is unknown.

Notices are found by their runs of five words. The runs of a text are joined with the
short table of all notices' runs, so no text is compared with every notice.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

#: Short notices by which works name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0", "This project is distributed under Apache-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 2", "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "proprietary": ["All rights reserved", "Unauthorized copying of this file is strictly prohibited"],
}
NONE, UNKNOWN, RESERVED = "none", "unknown", "proprietary"
#: Words that keep a line from serving as an example of ordinary text.
TERMS = r"licen[sc]|copyright|copyleft|rights reserved|permission|redistribut|creative commons|\bcc.by|prohibited"
#: Documents whose lines examples are made of, on average, and lines of them, at most.
EXAMPLE_DOCUMENTS, EXAMPLE_LINES = 2_000, 4_000
#: Words that an example keeps around its notice.
SURROUNDINGS = 12
#: The classifier tells 2^13 hashed words and pairs apart, and learns in so many tasks.
BITS, LEARNING_TASKS = 13, 4
RUN_WORDS, SIMILARITY = 5, 0.8
#: Words by which a notice may be longer or shorter in a text.
SHIFTED_WORDS = 3
#: Share of held-out examples that must be right at the confidence asked for.
PRECISION = 0.98


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}.-]*(?<![.-])"), F.lit(0))


def _run(words: Column, at: Column, size: int) -> Column:
    return F.concat_ws(" ", *(words[at + k] for k in range(size)))


def _pairs(words: Column) -> Column:
    return F.when(F.size(words) < 2, F.array().cast("array<string>")).otherwise(F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: _run(words, i - 1, 2)))


def notice_runs(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``notice``, ``kind``, ``k``, ``run`` and ``runs``: the k-th run of five words of each
    notice, and how many it has. A shorter notice is one run."""
    rows = []
    for number, (kind, text) in enumerate((kind, text) for kind, texts in notices.items() for text in texts):
        words = re.findall(r"[^\W_](?:[^\W_]|[.-])*(?<![.-])", text.lower())
        size = min(RUN_WORDS, len(words))
        runs = [" ".join(words[k : k + size]) for k in range(len(words) - size + 1)]
        rows += [(number, kind, k, run, len(runs)) for k, run in enumerate(runs)]
    return spark.createDataFrame(rows, "notice int, kind string, k int, run string, runs int")


def _met_runs(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The known runs in texts with ``words``: their place ``at``, and the columns of both tables."""
    sizes = range(1, RUN_WORDS + 1)
    of_size = lambda n: F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda i: F.struct(i.alias("at"), F.lit(n).alias("size"), _run(F.col("words"), i, n).alias("run"))))
    used = [r.n for r in known.select(F.size(F.split("run", " ")).alias("n")).distinct().collect()]
    runs = texts.select("*", F.explode(F.flatten(F.array_compact(F.array(*(of_size(n) for n in sizes if n in used))))).alias("met"))
    return runs.select(*texts.columns, "met.*").join(F.broadcast(known), "run")


def paragraphs(documents: DataFrame) -> DataFrame:
    """``doc`` (a key), ``doc_id``, ``paragraph`` (line number from 0) and ``text`` of each line that isn't blank."""
    lines = documents.select("doc", "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.filter(F.col("text").rlike(r"\S"))


def wrapped_notices(documents: DataFrame, notices: dict[str, list[str]]) -> DataFrame:
    """``paragraphs`` of more than one line that hold a notice, with ``last``, their last line."""
    texts = [t for of_kind in notices.values() for t in of_kind]
    # Each notice has one of these terms, so other texts need no search.
    rare = {re.escape(max(re.findall(r"\w+", t.lower()), key=len)) for t in texts if not re.search(TERMS, t.lower())}
    hinted = documents.filter(F.lower("text").rlike("|".join([TERMS, *sorted(rare)]))).withColumn("lines", F.split("text", "\n"))
    by_line = hinted.select("doc", F.transform("lines", words_of).alias("by_line"))
    worded = by_line.select("doc", F.flatten("by_line").alias("words"), F.flatten(F.transform("by_line", lambda w, i: F.array_repeat(i, F.size(w)))).alias("line_of"))
    met = _met_runs(worded, notice_runs(documents.sparkSession, notices)).select(
        "doc", "notice", "k", "runs", (F.col("at") - F.col("k")).alias("start"), F.get("line_of", F.col("at")).alias("first"), F.get("line_of", F.col("at") + F.col("size") - 1).alias("last")
    )
    # Runs of one copy of a notice start it at about the same word. All in a window are of one document.
    of_notice = Window.partitionBy("doc", "notice").orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("start").over(of_notice) > SHIFTED_WORDS, F.lit(True)).cast("int")
    copies = met.withColumn("begins", begins).withColumn("copy", F.sum("begins").over(of_notice.rowsBetween(Window.unboundedPreceding, 0)))
    spans = copies.groupBy("doc", "notice", "copy", "runs").agg(F.count_distinct("k").alias("n"), F.min("first").alias("paragraph"), F.max("last").alias("last"))
    spans = spans.filter((F.col("n") >= SIMILARITY * F.col("runs")) & (F.col("last") > F.col("paragraph"))).groupBy("doc", "paragraph").agg(F.max("last").alias("last"))
    text = F.array_join(F.slice("lines", F.col("paragraph") + 1, F.col("last") - F.col("paragraph") + 1), "\n")
    return hinted.join(spans, "doc").select("doc", "doc_id", "paragraph", text.alias("text"), "last")


def with_terms(rows: DataFrame) -> DataFrame:
    """Adds which hashed words and pairs of words ``text`` has, however often."""
    terms = F.transform(F.array(words_of(F.col("text"))), lambda w: F.concat(w, _pairs(w)))[0]
    return HashingTF(numFeatures=1 << BITS, binary=True, inputCol="terms", outputCol="features").transform(rows.withColumn("terms", terms)).drop("terms")


def training_examples(documents: DataFrame, notices: dict[str, list[str]]) -> DataFrame:
    """``text`` and ``kind``: ordinary lines, and the notices alone and within lines.

    The lines are those of some 2,000 documents, chosen by a hash of their text.
    """
    spark = documents.sparkSession
    share = max(1, documents.count() // EXAMPLE_DOCUMENTS)
    lines = paragraphs(documents.filter(F.pmod(F.xxhash64("text"), F.lit(share)) == 0))
    plain = staged(
        lines.filter(~F.lower("text").rlike(TERMS)).select("text").distinct().orderBy(F.xxhash64("text")).limit(EXAMPLE_LINES), "ordinary-lines"
    ).withColumn("n", F.xxhash64("text"))
    known = spark.createDataFrame([(k, kind, text) for k, (kind, text) in enumerate((kind, t) for kind, ts in notices.items() for t in ts)], "k int, kind string, notice string")
    near = F.slice(F.split("text", " "), 1, SURROUNDINGS)
    count = sum(map(len, notices.values()))
    placed = plain.withColumn("k", F.pmod("n", F.lit(count)).cast("int")).join(known, "k").select(
        F.concat_ws(" ", F.when(F.col("n") % 3 == 0, F.array_join(near, " ")), "notice", F.when(F.col("n") % 5 == 0, F.array_join(near, " "))).alias("text"), "kind"
    )
    return plain.select("text", F.lit(NONE).alias("kind")).union(placed).union(known.select("notice", "kind"))


def _classified(model: LogisticRegressionModel, kinds: list[str], rows: DataFrame) -> DataFrame:
    """Adds the likeliest ``kind`` and its probability, ``confidence``."""
    names = F.array(*map(F.lit, kinds))
    return (
        model.transform(with_terms(rows)).withColumn("confidence", F.array_max(vector_to_array("probability")))
        .withColumn("kind", names[F.col("prediction").cast("int")]).drop("features", "rawPrediction", "probability", "prediction")
    )


def fit_classifier(examples: DataFrame, kinds: list[str]) -> tuple[LogisticRegressionModel, float]:
    """The model, and the least confidence from which on held-out examples are right."""
    examples = staged(examples.withColumn("label", F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")) - 1.0), "licence-examples")
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    learner = LogisticRegression(regParam=1e-4, maxIter=40, family="multinomial")
    # Ordinary text and every family must be there, or the classes would be counted wrong.
    notices = examples.groupBy("label").agg(F.min("text").alias("text"))
    learned = with_terms(examples.filter(~held).select("text", "label").union(notices.select("text", "label")))
    # A few thousand short rows; each task sends its sums for all terms and classes to the driver.
    model = learner.fit(learned.coalesce(LEARNING_TASKS))
    tried = _classified(model, kinds, examples.filter(held).select("text", F.col("kind").alias("truth")))
    steps = tried.filter(F.col("kind") != NONE).groupBy(F.floor(F.col("confidence") * 20).alias("step")).agg(
        F.count("*").alias("n"), F.count_if(F.col("kind") == F.col("truth")).alias("right")
    ).orderBy(F.desc("step")).collect()
    least, n, right = 1.0, 0, 0
    for row in steps:
        n, right = n + row.n, right + row.right
        if right < PRECISION * n:
            break
        least = row.step / 20
    return model, least


def find_licences(documents: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Paragraphs that name a licence.

    Returns ``doc_id``, ``paragraph`` (its first line, from 0), ``licence`` (a family or
    "unknown"), ``confidence`` and ``similarity``, the largest share of the runs of a
    notice of that family that the paragraph holds. Reserved rights beside a notice of
    another family, as in the head of many open licences, count to that family.

    Null and blank texts have no paragraphs; repeated rows are scanned each on its own;
    an empty table gives an empty result.
    """
    kinds = [NONE, *notices]
    documents = documents.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model, least = fit_classifier(training_examples(documents, notices), kinds)
    wrapped = staged(wrapped_notices(documents, notices), "wrapped-notices")
    of_line = _classified(model, kinds, paragraphs(documents)).filter(F.col("kind") != NONE)
    spans = wrapped.select(F.col("doc").alias("in_doc"), F.col("paragraph").alias("first"), "last")
    of_line = of_line.join(spans, (F.col("doc") == F.col("in_doc")) & F.col("paragraph").between(F.col("first"), F.col("last")), "left_anti")
    of_wrapped = _classified(model, kinds, wrapped.drop("last")).filter(F.col("kind") != NONE)
    found = staged(of_line.unionByName(of_wrapped), "licence-paragraphs")

    place = ["doc", "paragraph", "kind"]
    worded = found.select("doc", "paragraph", words_of(F.col("text")).alias("words")).distinct()
    held = _met_runs(worded, notice_runs(documents.sparkSession, notices)).groupBy(*place, "notice", "runs").agg(F.count_distinct("k").alias("n"))
    held = held.groupBy(*place).agg(F.max(F.col("n") / F.col("runs")).alias("similarity"))
    judged = found.join(held, place, "left").withColumn("similarity", F.coalesce("similarity", F.lit(0.0)))
    confirmed = (F.col("confidence") >= least) & (F.col("similarity") >= SIMILARITY)
    judged = staged(judged.withColumn("licence", F.when(confirmed, F.col("kind")).otherwise(UNKNOWN)), "judged-licences")

    open_kinds = judged.filter(~F.col("licence").isin(UNKNOWN, RESERVED)).groupBy("doc").agg(F.min_by("licence", "paragraph").alias("beside"))
    licence = F.when(F.col("licence") == RESERVED, F.coalesce("beside", "licence")).otherwise(F.col("licence"))
    return judged.join(open_kinds, "doc", "left").select("doc_id", "paragraph", licence.alias("licence"), "confidence", "similarity")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in all documents of a folder of tables."""
    return find_licences(read_table(spark, folder, "documents"))
