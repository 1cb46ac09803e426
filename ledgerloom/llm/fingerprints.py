"""Homomorphic fingerprints of a document's multiset of paragraphs, in pure Spark SQL.

Each paragraph is hashed to a wide vector, and the fingerprint is the sum of these vectors with
every lane taken modulo 2**32, following Bellare and Micciancio, "A New Paradigm for Collision-free
Hashing" (Eurocrypt 1997). It ignores paragraph order but not multiplicity, and can be updated
incrementally by adding or subtracting a paragraph's vector, without reading the rest of the text.

Each paragraph contributes a signed 16-bit value per lane. The sums rarely overflow, so a
fingerprint is also a random projection of the multiset, which `likeness` uses to estimate document
similarity. The fingerprint resists accidental collisions but not adversarial ones.

All functions are row-level expressions, so they need no shuffle and work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    conv,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    right,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.corpus import sanitized_text

LANES = 64
LINE_BREAK = "\n"


def fingerprint_documents(
    docs: DataFrame, lanes: int = LANES, separator: str = LINE_BREAK
) -> DataFrame:
    """Return `doc_id, fingerprint` for every row, with the fingerprint hex-encoded.

    The full text is hashed. A null or empty text has no paragraphs, so its fingerprint is all
    zeros. Null and duplicate ids pass through unchanged, other columns are ignored, and empty input
    produces an empty result.
    """
    vector = fingerprint(sanitized_text(), lanes, separator)
    return docs.select("doc_id", to_hex(vector).alias("fingerprint"))


def fingerprint(
    text: Column, lanes: int = LANES, separator: str = LINE_BREAK
) -> Column:
    """Return the fingerprint vector of the non-empty paragraphs, split on the regex `separator`."""
    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        return transform(
            acc, lambda lane, i: lane + shiftright(xxhash64(i, digest), 48)
        )

    zeros = array_repeat(lit(0).cast("long"), lanes)
    return transform(aggregate(digests, zeros, add_digest), _wrap_int32)


def insert(vector: Column, added: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs whose fingerprint is `added`."""
    return zip_with(vector, added, lambda a, b: _wrap_int32(a.cast("long") + b))


def delete(vector: Column, removed: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs whose fingerprint is `removed`."""
    return zip_with(vector, removed, lambda a, b: _wrap_int32(a.cast("long") - b))


def likeness(first: Column, second: Column) -> Column:
    """Return a similarity score from 0 to 1, where only equal fingerprints score 1.

    This is the Tanimoto coefficient of the vectors. If no paragraph repeats, it estimates the
    Jaccard similarity of the two paragraph sets, with an error of about `0.5 / sqrt(lanes)`.
    """
    dot_product = _array_sum(zip_with(first, second, lambda a, b: a.cast("double") * b))
    squared_distance = _array_sum(
        zip_with(first, second, lambda a, b: F.pow(a.cast("double") - b, 2))
    )
    similarity = 1 / (1 + try_divide(squared_distance, greatest(dot_product, lit(0.0))))
    return when(first == second, 1.0).otherwise(coalesce(similarity, lit(0.0)))


def to_hex(vector: Column) -> Column:
    """Encode a fingerprint as eight lowercase hex digits per lane."""
    hex_lanes = transform(
        vector, lambda lane: right(F.hex(lane.cast("long") + 2**33), lit(8))
    )
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by `to_hex`."""
    hex_lanes = regexp_extract_all(hex_string, lit(".{8}"), 0)
    return transform(
        hex_lanes, lambda lane: _wrap_int32(conv(lane, 16, 10).cast("long"))
    )


def _wrap_int32(lane: Column) -> Column:
    """Wrap `lane` to a signed 32-bit integer, modulo 2**32."""
    return shiftright(shiftleft(lane, 32), 32).cast("int")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
