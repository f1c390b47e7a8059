"""Likely intended codes for mistyped ones, by an index of deletion variants.

Two codes that differ in one sign, or in two neighbouring ones that changed places, become equal
once one sign is taken out of each. So every code is listed under all its variants with a sign
less, and only codes that share a variant are compared: a join on equal texts instead of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(code: Column) -> Column:
    """The code itself and all that remain when one of its signs is taken out."""
    places = F.sequence(F.lit(0), F.length(code))
    # Taking out the sign at place 0 leaves the code as it is.
    return F.array_distinct(F.transform(places, lambda at: F.concat(F.substring(code, F.lit(1), at - 1), F.substring(code, at + 1, F.length(code)))))


def edits_between(a: Column, b: Column) -> Column:
    """1 if two different codes have one edit between them, counting a swap of neighbours as one; else more."""
    start = F.size(F.filter(F.sequence(F.lit(1), F.least(F.length(a), F.length(b))), lambda at: F.substring(a, F.lit(1), at) == F.substring(b, F.lit(1), at)))
    swapped = F.concat(F.substring(a, F.lit(1), start), F.substring(a, start + 2, F.lit(1)), F.substring(a, start + 1, F.lit(1)), F.substring(a, start + 3, F.length(a)))
    return F.when(swapped == b, 1).otherwise(F.levenshtein(a, b))


def similar_codes(unknown: DataFrame, known: DataFrame, code_col: str) -> DataFrame:
    """(code, similar): each code of ``unknown`` with those of ``known`` one edit away. Null codes are left out."""

    def listed(codes: DataFrame, name: str) -> DataFrame:
        own = codes.select(F.col(code_col).alias(name)).where(F.col(name).isNotNull()).distinct()
        return own.select(name, F.explode(deletion_variants(F.col(name))).alias("variant"))

    pairs = listed(unknown, "code").join(listed(known, "similar"), "variant").select("code", "similar").distinct()
    return pairs.where((F.col("code") != F.col("similar")) & (edits_between(F.col("code"), F.col("similar")) == 1))
