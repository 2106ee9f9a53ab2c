"""Secrets in documents: candidates by pattern, false ones removed by a random forest.

Every long run of letters and digits is a candidate, and so is whatever is assigned
to the name of a secret, as short as it may be. The forest sees its length,
how often it changes between letters and digits, how much of it dictionary words
cover, the path it comes from and the words beside it. It learns from findings
with a known label.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table

#: A run of at least 16 letters, digits and some signs, with a digit.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+"
#: Characters kept on either side of a candidate.
CONTEXT = 48
#: Names to which secrets are assigned.
NAMES = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|access.?key|private.?key|credentials?)"
ASSIGNED = NAMES + r"""["']?\s*[=:]\s*["']?$"""
#: An assignment to such a name up to the end of its value, which is the group: all
#: that is quoted, or else all up to a blank but for closing signs.
ASSIGNMENT = NAMES + (
    r"""["']?[^\S\r\n]*[=:][^\S\r\n]*+["']?+((?<=")(?:\\.|[^"\\\r\n])+|(?<=')(?:\\.|[^'\\\r\n])+|(?<!["'])[^\s"']\S*(?<![,;.)\]}>"']))"""
)
#: Values that only stand for a secret: empty ones, references and calls.
PLACEHOLDER = r"(?i)^(null|nil|none|true|false|undefined|[x*.]+)$|^[$<{%]|^[a-z_.]+[(\[]"
#: Harmless values with letters: UUIDs, digests after words that say so, and parts of URLs and paths.
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
DIGEST, DIGEST_NAME = r"(?i)^[0-9a-f]{16,}$", r"""(?i)\b(commit|revision|rev|sha-?[0-9]*|md5|checksum|digest|hash|merge|parent|tree|blob)["']?[\s:=@(]*["']?$"""
IN_URL, PATH = r"://[^\s?#]*$", r"^/?([a-z_-]{2,}[0-9]{0,4}/){2,}"
#: Shapes of keys that are secrets wherever they stand.
KEY_SHAPE = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abp]-[A-Za-z0-9-]{20,}$"
#: Words of the dictionary, and labelled findings that the forest is fitted on at most.
DICTIONARY_WORDS = 500
TRAINING_ROWS = 20_000
TREES, DEPTH, SEED = 20, 6, 11
REPLACEMENT = "[secret]"
FEATURES = ("length", "changes", "digits", "capitals", "variety", "dictionary", "test_path", "named", "assigned", "quoted", "in_prose")


def find_candidates(documents: DataFrame, path_column: str | None = "source") -> DataFrame:
    """One row per document and different candidate: ``doc_id``, ``value``, ``start``
    (first offset, or that of an assignment), ``before``, ``after`` and ``path``."""
    text = F.col("text")
    matches = lambda pattern, group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    path = F.col(path_column).cast("string") if path_column else F.lit(None).cast("string")
    found = documents.select(
        F.col("doc_id").cast("long"), path.alias("path"), text, matches(ASSIGNMENT, 0).alias("assignments"),
        F.explode(F.array_distinct(F.concat(matches(CANDIDATE, 0), matches(ASSIGNMENT, 1)))).alias("value"),
    )
    # A short value may also be part of other words, so its place is that of its assignment.
    found = found.withColumn("whole", F.coalesce(F.get(F.filter("assignments", lambda a: F.endswith(a, F.col("value"))), F.lit(0)), "value"))
    found = found.withColumn("start", F.expr("position(whole, text) - 1 + length(whole) - length(value)").cast("long"))
    first = F.greatest(F.lit(0), F.col("start") - CONTEXT)
    return found.select(
        "doc_id", "value", "start", "path",
        F.substring("text", first.cast("int") + 1, (F.col("start") - first).cast("int")).alias("before"),
        F.substring("text", (F.col("start") + F.length("value")).cast("int") + 1, F.lit(CONTEXT)).alias("after"),
    )


def dictionary(findings: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words beside all candidates."""
    words = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0)))
    counted = findings.select(words.alias("word")).groupBy("word").count()
    return [r.word for r in counted.orderBy(F.desc("count"), "word").limit(size).collect()]


def with_features(findings: DataFrame, words: list[str]) -> DataFrame:
    """Adds the forest's inputs, as numbers in the vector ``features``."""
    value, length = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    known = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)"
    columns = {
        "length": length.cast("double"),
        "changes": share(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), F.lit(known), F.lit(""))) / length,
        "test_path": F.coalesce(F.lower("path").rlike("test|example|sample|fixture|doc"), F.lit(False)).cast("double"),
        "named": F.col("before").rlike(NAMES).cast("double"),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double"),
        "quoted": (F.col("before").rlike("""["']$""") & F.col("after").rlike("""^["']""")).cast("double"),
        "in_prose": F.col("before").rlike(r"[a-z,.] $").cast("double"),
    }
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="features")
    return assembler.transform(findings.withColumns({f"f_{c}": columns[c] for c in FEATURES})).drop(*(f"f_{c}" for c in FEATURES))


def labelled_findings(findings: DataFrame) -> DataFrame:
    """Findings whose kind is certain: 1 for keys of a fixed shape and for long mixed
    or quoted values assigned to the name of a secret, 0 for placeholders there, and
    elsewhere for plain numbers, UUIDs, named digests and parts of URLs and paths."""
    value, before = F.col("value"), F.col("before")
    assigned = before.rlike(ASSIGNED)
    quoted = before.rlike("""["']$""") & ~value.rlike(r"\s")
    harmless = (
        value.rlike("^[0-9_+/-]+$") | value.rlike(UUID) | value.rlike(DIGEST) & before.rlike(DIGEST_NAME)
        | before.rlike(IN_URL) | value.rlike(PATH)
    )
    label = (
        F.when(value.rlike(KEY_SHAPE), 1.0)
        .when(assigned & value.rlike(PLACEHOLDER), 0.0)
        .when(assigned & value.rlike("[A-Za-z]") & (quoted | value.rlike(f"^{CANDIDATE}$")), 1.0)
        .when(~assigned & harmless, 0.0)
    )
    return findings.withColumn("label", label).filter("label is not null")


def score_findings(findings: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``findings`` with ``score``, the forest's share of votes for a secret.

    ``labelled`` has the columns of ``findings`` and ``label``. The forest is fitted
    on at most ``training_rows`` different ones, chosen by hash. Without
    examples of both kinds there is no forest: labelled values score their label, and
    others 1, as nothing speaks for them.
    """
    words = dictionary(findings)
    chosen = labelled.dropDuplicates(["value", "label"]).orderBy(F.xxhash64("value")).limit(training_rows)
    examples = staged(
        chosen.select("value", "before", "after", "path", "label"), "labelled-findings"
    )
    if examples.select("label").distinct().count() < 2:
        known = labelled.groupBy(F.col("value").alias("known_value")).agg(F.max("label").cast("double").alias("known_label"))
        scored = findings.join(known, F.col("value") == F.col("known_value"), "left")
        return scored.select(*findings.columns, F.coalesce("known_label", F.lit(1.0)).alias("score"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(with_features(examples, words))
    scored = forest.transform(with_features(findings, words))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*findings.columns, "score")


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None, path_column: str | None = "source") -> DataFrame:
    """Every candidate of ``documents`` with ``score`` and ``is_secret``.

    Needs ``doc_id`` and ``text``. By default the forest learns from the candidates
    whose kind is certain. A document has a row for each different candidate; null
    and empty texts have none; repeated rows are scanned each on its own; an empty
    table gives an empty result.
    """
    findings = staged(find_candidates(documents, path_column), "secret-candidates")
    scored = score_findings(findings, labelled_findings(findings) if labelled is None else labelled)
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def without_secret(text: Column, value: Column) -> Column:
    """``text`` with a secret replaced: long ones everywhere, short ones where they stand
    alone, and plain words only where they are assigned, as they have other uses."""
    literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    assigned = F.concat(F.lit("(" + ASSIGNED.removesuffix("$") + ")"), literal)
    return (
        F.when(value.rlike("^[a-z]+$"), F.regexp_replace(text, assigned, F.lit("$1" + REPLACEMENT)))
        .when(F.length(value) < 16, F.regexp_replace(text, F.concat(F.lit("(?<![A-Za-z0-9])"), literal), F.lit(REPLACEMENT)))
        .otherwise(F.replace(text, value, F.lit(REPLACEMENT)))
    )


def redact_secrets(documents: DataFrame, path_column: str | None = "source") -> DataFrame:
    """The documents with each secret replaced, in all its occurrences; plain words
    only where they are assigned to the name of a secret.

    All rows and columns stay. Rows without doc_id are told apart by their text.
    """
    key = lambda doc_id, text: F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text))
    longest_first = F.sort_array(F.collect_set(F.struct((-F.length("value")).alias("n"), "value")))
    secrets = (
        find_secrets(documents.withColumn("doc_id", key("doc_id", "text")), None, path_column).filter("is_secret").groupBy(F.col("doc_id").alias("of_doc")).agg(longest_first.alias("found_secrets"))
    )
    clean = F.aggregate("found_secrets", F.col("document.text"), lambda text, s: without_secret(text, s["value"]))
    # Within a struct no column of the documents can clash with those of the secrets.
    joined = documents.select(F.struct("*").alias("document")).join(secrets, key("document.doc_id", "document.text") == F.col("of_doc"), "left")
    redacted = F.when(F.col("found_secrets").isNull(), F.col("document")).otherwise(F.col("document").withField("text", clean))
    return joined.select(redacted.alias("document")).select("document.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of a folder of tables, as digests with their place."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")
