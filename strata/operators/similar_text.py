"""Approximate join of short texts: all pairs within a few edits, without comparing all pairs.

Two texts that are at most k edits apart become equal by deleting up to k characters from each.
So every text stands under all forms that it has after so many deletions, texts that share a form
are candidates, and the edit distance decides.  A text of n characters has about n to the power of k
forms, which suits names, not documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _forms(text: Column, edits: int) -> Column:
    """The text and all that is left of it after up to ``edits`` deletions."""
    forms = F.array(text)
    for _ in range(edits):
        shorter = F.flatten(F.transform(forms, lambda form: F.transform(
            F.sequence(F.lit(0), F.char_length(form)),
            # Place 0 deletes nothing and keeps the form itself.
            lambda i: F.when(i == 0, form).otherwise(F.concat(F.left(form, i - 1), F.substr(form, i + 1))))))
        forms = F.array_distinct(shorter)
    return forms


def within_edits(left: DataFrame, right: DataFrame, left_text: str, right_text: str, edits: int = 2) -> DataFrame:
    """Distinct pairs of texts that are at most ``edits`` insertions, deletions or replacements apart.

    Returns ``left_text``, ``right_text`` and ``distance``.  Null texts are in no pair.  Texts and forms
    are joined by their hashes, which are shorter; texts with the same hash are all looked at.
    """
    def hashed(df: DataFrame, text: str, key: str) -> tuple[DataFrame, DataFrame]:
        names = df.select(text).dropna().distinct().withColumn(key, F.xxhash64(text))
        return names, names.select(key, F.explode(F.transform(_forms(F.col(text), edits), lambda form: F.xxhash64(form)))
                                   .alias("_form"))

    left_names, left_forms = hashed(left, left_text, "_left")
    right_names, right_forms = hashed(right, right_text, "_right")
    # Spark does not foresee how many forms a name has.  Merge joins keep it from gathering them all in
    # the driver to broadcast them.
    near = left_forms.hint("merge").join(right_forms, "_form").select("_left", "_right").distinct()
    pairs = (near.join(left_names.hint("merge"), "_left").join(right_names.hint("merge"), "_right")
             .select(left_text, right_text))
    return pairs.withColumn("distance", F.levenshtein(left_text, right_text)).filter(F.col("distance") <= edits)
