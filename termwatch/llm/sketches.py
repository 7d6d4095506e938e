"""Bottom-k sketches of word shingles.

A document's sketch is the ``k`` smallest hashes of its distinct five-word
shingles.  The sketch of several parts is the bottom-k of the union of their
sketches, so parts can be sketched apart and merged.  From sketches alone
follow estimates of resemblance, containment and the number of distinct
shingles; with fewer than ``k`` shingles all three are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def shingle_hashes(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """Hashes of all word shingles of a text, in text order, ASCII white space between words.

    A text with fewer words is one shingle; one without words, or NULL, has none.
    """
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r")), "[ \\t-\\r]+")

    def hashed(w: Column) -> Column:
        windows = F.sequence(F.lit(1), F.size(w) - (words_per_shingle - 1))
        return (
            F.when(F.element_at(w, 1) == "", F.array().cast("array<bigint>"))
            .when(F.size(w) < words_per_shingle, F.array(F.xxhash64(w)))
            .otherwise(
                F.transform(
                    windows, lambda i: F.xxhash64(*[F.element_at(w, (i + k).cast("int")) for k in range(words_per_shingle)])
                )
            )
        )

    # The one-element transform binds the split words once for all uses.
    return F.element_at(F.transform(F.array(words), hashed), 1)


def bottom_k(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of one text, an ascending array of hashes."""
    return bottom_k(shingle_hashes(text), k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty sketches."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles behind a sketch."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(k - 1.0) / share)


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too; 1 for an empty part."""
    common = resemblance(part, whole, k) * distinct_shingles(merged(part, whole, k), k)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(part, k))
    )


def as_text(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
