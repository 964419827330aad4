"""Group near-duplicate texts by SimHash fingerprints.

Two fingerprints that differ in at most 2r bits have a common neighbour at r
bits from each.  Every fingerprint is sent to all its neighbours within r
bits; those that meet are near duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframes.llm.components import connected_components
from eventframes.session import checkpoint_root
from eventframes.sources.tables import load

#: Seed of the shingle hashes.
SEED = 42
#: Bytes of a text that are hashed at once, up to the end of the last word.
STRETCH = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _stretches(text: bytes) -> Iterator[list[bytes]]:
    """The lower-case words of a text, a stretch of it at a time."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + STRETCH)
        end = space.start() if space else len(text)
        yield text[at:end].lower().split()  # bytes: A-Z and ASCII white space only
        at = end


def _shingle_bits(words: list[bytes], size: int) -> np.ndarray:
    """The hash bits of each shingle of ``size`` words, a row per shingle."""
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(ends, ends[size:])),
        np.dtype("<u8"), len(words) - size + 1,
    )
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The SimHash of UTF-8 text as an unsigned integer; 0 without words."""
    ones, shingles, words = np.zeros(64, np.int64), 0, []
    for more in _stretches(text):
        # The last words before a cut begin shingles that reach over it.
        words = words[max(0, len(words) - shingle_words + 1) :] + more
        if len(words) >= shingle_words:
            bits = _shingle_bits(words, shingle_words)
            ones, shingles = ones + bits.sum(axis=0, dtype=np.int64), shingles + len(bits)
    if words and not shingles:
        ones, shingles = _shingle_bits(words, len(words))[0].astype(np.int64), 1
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    found = [fingerprint_of(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
    return pa.array(np.array(found, np.uint64).view(np.int64))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Repeated shingles count each time.  A text shorter than a shingle is one
    shingle; a text without words, or null, has fingerprint 0."""
    def hashed(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, shingle_words)

    return F.arrow_udf(hashed, "bigint")(text)


def links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (a, b) between the distinct fingerprints in the one column of
    ``fingerprints`` that differ in at most ``max_bits`` bits.

    All fingerprints that meet at a neighbour are linked to the least of
    them, not to each other: their components are the same.  ``max_bits``
    must be even, so that all that meet are near duplicates."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    flips = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    sent = fingerprints.toDF("f").select("f", F.explode(masks).alias("flip"))
    met = sent.select(F.col("f").bitwiseXOR(F.col("flip")).alias("near"), "flip")
    own = F.col("near").bitwiseXOR(F.col("flip"))
    pairs = met.select(own.alias("a"), F.min(own).over(Window.partitionBy("near")).alias("b")).filter("a != b")
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(df: DataFrame, key: Column, text: Column, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """For each row its ``key``, ``fingerprint`` and ``component``: the least
    key among all texts reachable over links between fingerprints that differ
    in at most ``max_bits`` bits.

    Rows with equal fingerprints are handled as one from then on, so a text
    may have any number of copies.  A null key is never a component's name
    unless all of its keys are null."""
    checkpoint_root(df.sparkSession)
    signed = df.select(key.alias("key"), fingerprint(text, shingle_words).alias("fingerprint")).checkpoint()
    groups = signed.groupBy("fingerprint").agg(F.min("key").alias("least"))
    roots = connected_components(links(groups.select("fingerprint"), max_bits))
    placed = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("f"), "least", F.coalesce("root", "fingerprint").alias("root"))
    names = placed.groupBy("root").agg(F.min("least").alias("component"))
    members = placed.select("f", "root").join(names, "root").select("f", "component")
    return signed.join(members, F.col("fingerprint") == F.col("f")).select("key", "fingerprint", "component")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it is in,
    named by the group's smallest document id."""
    found = near_duplicates(load(spark, data_dir, "documents"), F.col("doc_id"), F.col("text"))
    return found.select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
