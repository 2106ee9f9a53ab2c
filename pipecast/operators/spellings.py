"""Groups of names that are spellings of one another.

Names match if their plain forms are equal or, when long enough, at most two edits apart
with the same digits. Two such forms become equal by leaving out at most two characters
of each, so all forms are cut in these ways and cut forms that are equal are brought
together. Very long forms would have too many cuts; of their thirds at least one is the
same in both, at most two characters aside. Only pairs found so are compared.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pipecast.session import materialize

EDITS = 2
#: Shorter plain forms match only if they are equal; longer ones than the second are compared by thirds.
SHORTEST, LONGEST_CUT = 10, 64


@F.pandas_udf(StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Lower case without accents; what is no letter or digit becomes one blank."""

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        return re.sub(r"[\W_]+", " ", letters).strip()

    return names.map(plain)


def _cuts(form: Column) -> Column:
    """The form without up to two of its characters, in every way."""
    without = lambda text, k: F.concat(F.substring(text, 1, k - 1), F.substring(text, k + 1, F.length(text)))
    places = F.sequence(F.lit(1), F.length(form))
    one = F.transform(places, lambda i: without(form, i))
    # The second character to leave out stands behind the first.
    two = F.flatten(F.transform(places, lambda i: F.transform(F.filter(places, lambda j: j >= i), lambda j: without(without(form, i), j))))
    return F.array_distinct(F.concat(F.array(form), one, two))


def _third(length: Column, k: int) -> tuple[Column, Column]:
    """Where the k-th third of a form of this length begins, and its length."""
    size = F.floor(length / 3).cast("int")
    return size * k + 1, size if k < 2 else length - 2 * size


def _keys_of_long_forms(forms: DataFrame) -> DataFrame:
    """Keys that two long forms share if a third of the shorter one is in the other, at most two characters aside."""
    length = F.length("form")
    keys = []
    for k in range(3):
        start, size = _third(length, k)
        keys.append(F.xxhash64(length, F.lit(k), F.substring("form", start, size)))
        for shorter in range(EDITS + 1):
            start, size = _third(length - shorter, k)
            for shift in range(-EDITS, EDITS + 1):
                at = F.greatest(start + shift, F.lit(1))
                keys.append(F.xxhash64(length - shorter, F.lit(k), F.substring("form", at, size)))
    return forms.select("form", F.explode(F.array_distinct(F.array(*keys))).alias("key"))


def matching_forms(forms: DataFrame) -> DataFrame:
    """Pairs ``form`` > ``other`` of different plain forms that match, each once."""
    digits = F.regexp_replace("form", r"\D", "")
    long_enough = forms.where(F.length("form") >= SHORTEST)
    # Forms whose digits no other form has match none; forms without digits are all kept.
    with_digits = long_enough.where(digits != "")
    found_again = with_digits.groupBy(digits.alias("digits")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    with_digits = with_digits.join(found_again, digits == F.col("digits"), "left_semi")
    # Forms are small but have hundreds of cuts each, so they are dealt to all tasks.
    tasks = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long_enough = materialize(long_enough.where(digits == "").unionByName(with_digits).repartition(tasks, "form"))
    cut = long_enough.where(F.length("form") <= LONGEST_CUT + EDITS)
    by_cut = cut.select("form", F.explode(F.transform(_cuts(F.col("form")), lambda c: F.xxhash64(c))).alias("key"))
    keyed = by_cut.unionByName(_keys_of_long_forms(long_enough.where(F.length("form") > LONGEST_CUT)))
    keyed = keyed.select("form", F.xxhash64("key", digits).alias("key"))
    # Most keys belong to one form; only the others are joined. Keys are many, so they are shuffled once.
    sharing = F.count(F.lit(1)).over(Window.partitionBy("key"))
    keyed = materialize(keyed.withColumn("n", sharing).where("n > 1").drop("n"))
    pairs = keyed.join(keyed.withColumnRenamed("form", "other"), "key").where(F.col("form") > F.col("other")).select("form", "other").distinct()
    same_digits = digits == F.regexp_replace("other", r"\D", "")
    return pairs.where(same_digits & (F.levenshtein("form", "other", EDITS) >= 0))


def connected(links: DataFrame) -> DataFrame:
    """``form`` and ``first``, the smallest form that it is linked to, directly or through others."""
    both = materialize(links.select("form", "other").union(links.select("other", "form")).distinct())
    labels = materialize(both.groupBy("form").agg(F.min("other").alias("first")).select("form", F.least("form", "first").alias("first")))
    while True:
        near = both.join(labels.withColumnRenamed("form", "other"), "other").groupBy("form").agg(F.min("first").alias("near"))
        nearer = materialize(labels.join(near, "form").select("form", F.least("first", "near").alias("first"), (F.col("near") < F.col("first")).alias("changed")))
        # A step further at once: the first form of one's first form.
        onward = nearer.select(F.col("form").alias("first"), F.col("first").alias("onward"))
        if not nearer.where("changed").limit(1).count():
            return labels
        labels = materialize(nearer.join(onward, "first", "left").select("form", F.least("first", "onward").alias("first")))


def spelling_groups(names: DataFrame) -> DataFrame:
    """Each name with its group: ``client_name``, ``group_name``, ``n_spellings`` and ``n_group_rows``.

    ``names`` has different ``client_name`` and their number of rows, ``n``. A group is
    called by its name with the most rows, ties to the smaller text.
    """
    names = materialize(names.withColumn("form", plain_form("client_name")))
    groups = connected(matching_forms(names.select("form").distinct()))
    placed = names.join(groups, "form", "left").select("client_name", "n", F.coalesce("first", "form").alias("first"))
    figures = placed.groupBy("first").agg(
        F.min(F.struct((-F.col("n")).alias("fewest"), "client_name"))["client_name"].alias("group_name"),
        F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_group_rows"),
    )
    return placed.join(figures, "first").select("client_name", "group_name", "n_spellings", "n_group_rows")
