"""Document fingerprints from closed syncmers.

A text is a sequence of words. Of every run of ``RUN`` words, the run is chosen if the
smallest hash among its inner runs of ``INNER`` words stands first or last. The choice
depends on nothing outside the run, so two texts that share a passage choose the same
runs in it, wherever it stands. The fingerprint keeps all chosen runs with their places, as
anchors. Two texts match where neighbouring anchors have the same hashes at the same distance, so
a short passage that two long texts share is found too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specklepair.llm.common import SPACES, split_words

RUN = 4
INNER = 2
KEPT = 64


def inner_hashes(words: Column) -> Column:
    """Hash of every inner run; the last places hold shorter ones, as no run starts there."""
    return F.transform(words, lambda w, i: F.hash(w, *[F.get(words, i + j) for j in range(1, INNER)]))


def anchor(run: Column, place: Column) -> Column:
    """Hash of a run and number of its first word in one long: upper and lower 32 bits."""
    return F.shiftleft(run.cast("long"), 32).bitwiseOR(place.cast("long"))


def run_hash(anchors: Column) -> Column:
    return F.shiftright(anchors, 32).cast("int")


def word_place(anchors: Column) -> Column:
    return anchors.bitwiseAND(F.lit(2 ** 32 - 1)).cast("int")


def syncmers(inner: Column) -> Column:
    """Anchors of the chosen runs in text order; a text of fewer words than a run is one run."""
    last = RUN - INNER
    runs = F.size(inner) - RUN + 1

    def chosen(h: Column, i: Column) -> Column:
        rest = [F.get(inner, i + j) for j in range(1, last + 1)]
        least = F.least(h, *rest)
        return F.when((i < runs) & ((h == least) | (rest[-1] == least)), anchor(F.hash(h, *rest), i))

    return F.when(runs > 0, F.array_compact(F.transform(inner, chosen))) \
        .otherwise(F.when(F.size(inner) > 0, F.array(anchor(F.hash(inner), F.lit(0))))
                   .otherwise(F.array().cast("array<long>")))


def sketch(prints: Column) -> Column:
    """The ``KEPT`` smallest distinct hashes of a fingerprint, as a short digest of it."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(prints, run_hash))), 1, KEPT)


def with_fingerprint(docs, text: str, name: str):
    """``docs`` with column ``name``: the fingerprint of column ``text``, an array of anchors.

    Equal texts have equal fingerprints; null, empty and blank texts have an empty one.
    Each step is a column of its own, so that none is computed twice.
    """
    steps = (("_words", lambda: split_words(F.col(text), SPACES)), ("_inner", lambda: inner_hashes(F.col("_words"))),
             (name, lambda: syncmers(F.col("_inner"))))
    for column, make in steps:
        docs = docs.withColumn(column, make())
    return docs.drop("_words", "_inner")


def links(prints: Column) -> Column:
    """Each anchor's hash with its distance to the next anchor and that one's hash, as one hash."""
    def link(x: Column, i: Column) -> Column:
        after = F.get(prints, i + 1)
        return F.xxhash64(run_hash(x), word_place(after) - word_place(x), run_hash(after))

    return F.array_distinct(F.transform(prints, link))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct links between neighbouring anchors that two texts have in common, 0 to 1.

    ``a`` and ``b`` are the ``links`` of their fingerprints; two empty ones are alike.
    """
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)


def as_text(hashes: Column) -> Column:
    """A sketch as a string of 8 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(
        x.cast("long").bitwiseAND(F.lit(2 ** 32 - 1))), 8, "0")), "")
