"""Column expressions over image ids, pair ids and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_id(raw: Column) -> Column:
    """Image id named by a raw manifest id: one trailing '.npy' removed.

    Case-sensitive ('.NPY' stays) and without trimming, so 'a' and 'a.npy'
    resolve the same while 'a ' does not.
    """
    return F.regexp_replace(raw, r"\.npy$", "")


def format_pair_id(id1: Column, id2: Column) -> Column:
    """Submission pair id '(id1,id2)' from the raw ids, no space added."""
    return F.concat(F.lit("("), id1, F.lit(","), id2, F.lit(")"))


def pair_id_parts(id_pair: Column) -> Column:
    """Parts of a pair id: parentheses and both quote kinds removed, split on ','
    and each part stripped of edge white space."""
    cleaned = F.translate(id_pair, "()'\"", "")
    return F.transform(F.split(cleaned, ","),
                       lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))


def threshold(p: Column, cutoff: float = 0.5) -> Column:
    """Label 1 only when strictly above the cutoff; NaN and null give 0."""
    return F.when(~F.isnan(p) & (p > F.lit(cutoff)), F.lit(1)).otherwise(F.lit(0))


def unordered(a: Column, b: Column) -> tuple[Column, Column]:
    """(smaller, larger) of two ids in binary string order."""
    return F.least(a, b), F.greatest(a, b)
