"""Names that were probably entered twice."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def name_forms(names: DataFrame, key: str, name: str) -> DataFrame:
    """``form, n``: each non-empty form of ``name`` and how many values of ``key`` have it.

    A form is the name in lower case, without accents, with single blanks between its
    words. Spark has no function for Unicode decomposition, so a pandas function does it.
    """

    def form(text: str) -> str:
        letters = unicodedata.normalize("NFD", text.lower())
        return BLANKS.sub(" ", "".join(c for c in letters if unicodedata.category(c)[0] != "M")).strip(" ")

    @F.pandas_udf("string")
    def formed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(form)

    forms = names.where(F.col(name).isNotNull()).select(key, formed(name).alias("form"))
    return forms.where("form <> ''").groupBy("form").agg(F.countDistinct(key).alias("n"))


def similar_names(names: DataFrame, key: str, name: str) -> DataFrame:
    """``name_a, name_b, edits, n_a, n_b`` of forms that one inserted, deleted or replaced
    character turns into each other, and of forms that several ``key`` values share.

    Two such forms are equal once one character is left out, at the same place if both
    are equally long. So each form is joined on hashes of itself and of what is left
    without each of its characters, and the pairs found are measured exactly.

    A form has a row for each character, which Spark's estimate of a table's size leaves
    out. So the joins are merges, lest a table of that many rows be broadcast.
    """
    forms = name_forms(names, key, name)
    left_out = F.transform(
        F.sequence(F.lit(1), F.length("form")),
        lambda i: F.xxhash64(F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form")))),
    )
    whole, place = F.xxhash64("form"), F.posexplode(left_out)
    cut = forms.select("form", "n", F.length("form").alias("size"), place.alias("place", "rest"))
    full = forms.select(F.col("form").alias("other"), F.col("n").alias("other_n"), whole.alias("rest"))
    shorter = cut.join(full.hint("merge"), "rest").select("form", "n", "other", "other_n")
    twin = cut.withColumnsRenamed({"form": "other", "n": "other_n"})
    replaced = cut.join(twin.hint("merge"), ["size", "place", "rest"]).where("form < other").select("form", "n", "other", "other_n")
    pairs = shorter.union(replaced).distinct().where(F.levenshtein("form", "other") == 1)
    a, b = F.struct("form", "n"), F.struct(F.col("other").alias("form"), F.col("other_n").alias("n"))
    pairs = pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), F.lit(1).cast("long").alias("edits"))
    same = forms.where("n > 1").select(a.alias("a"), a.alias("b"), F.lit(0).cast("long").alias("edits"))
    return pairs.union(same).select(
        F.col("a.form").alias("name_a"), F.col("b.form").alias("name_b"), "edits", F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")
    )
