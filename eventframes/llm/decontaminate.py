"""Find benchmark items in texts, with a few edits allowed.

An item of m characters that occurs with at most e edits shares at least
m + 1 - q - q*e of its q-grams with the place where it occurs, and there they
lie on neighbouring diagonals.  Shared q-grams are counted in overlapping
bands of diagonals; only bands with enough of them are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.sources.tables import load

Q = 8
#: Edits allowed, as a share of an item's length.
EDITS = 0.1
#: Items searched for at once, and text searched at once, in characters.
BLOCK_CHARS = 1 << 20
CHUNK_CHARS = 1 << 20
#: Stands before and after a text; no character equals it.
OUTSIDE = np.uint32(0xFFFFFFFF)
FILTER_BITS = 22
FOUND = "array<struct<item:bigint,edits:int,end:bigint>>"


@cache
def _plain_letters() -> np.ndarray:
    """For each character the one compared: lower case, any white space as a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x20000):
        c = chr(i)
        low = c.lower()
        table[i] = 32 if c.isspace() else ord(low) if len(low) == 1 else i
    return table


def plain(text: str) -> np.ndarray:
    return _plain_letters()[np.frombuffer(text.encode("utf-32-le"), "<u4")]


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the eight characters from each position on."""
    grams, factor = chars, 0x9E3779B1
    for step in (1, 2, 4):
        grams = grams[:-step] * np.uint32(factor) + grams[step:]
        factor = factor * factor & 0xFFFFFFFF
    return grams


class Item(NamedTuple):
    id: int
    chars: np.ndarray
    edits: int

    @property
    def shared(self) -> int:
        """The q-grams that an occurrence shares with the item at least."""
        return len(self.chars) + 1 - Q - Q * self.edits


def best_end(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """The fewest edits that turn a part of ``text`` into ``item`` within
    ``width`` diagonals from ``low`` on, and where that part ends.

    Diagonals below 0 are those of items whose first letters the text lacks."""
    high = low + width + len(item)
    part = text[max(0, low) : max(0, high)]
    before = min(max(0, -low), width + len(item))
    after = width + len(item) - before - len(part)
    text = np.concatenate([np.full(before, OUTSIDE), part, np.full(after, OUTSIDE)])
    along = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i, char in enumerate(item):
        turned = costs + (text[i : i + width] != char)
        turned[:-1] = np.minimum(turned[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(turned - along) + along
    best = int(costs.argmin())
    return int(costs[best]), low + len(item) + best


class ItemIndex:
    """The q-grams of a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = []
        for key, text in items:
            chars = plain(text)
            if len(chars) >= Q:
                self.items.append(Item(key, chars, min(int(EDITS * len(chars)), (len(chars) - Q) // Q)))
        grams = [gram_hashes(item.chars) for item in self.items]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint32)])
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)])[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> (32 - FILTER_BITS)] = True
        self.band = np.array([item.edits + 1 for item in self.items], np.int64)
        self.shared = np.array([item.shared for item in self.items], np.int64)

    def candidates(self, chars: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """The (text, item, band) that share enough q-grams.  ``chars`` holds
        texts that begin at ``starts``."""
        grams = gram_hashes(chars)
        hits = np.flatnonzero(self.filter[grams >> np.uint32(32 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, grams[hits]), len(self.hashes) - 1)
        same = self.hashes[at] == grams[hits]
        hits, at = hits[same], at[same]
        # One row for each place that a q-gram has in the items.
        count = self.count[at]
        row = np.repeat(self.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        hits, item = np.repeat(hits, count), self.item[row]
        text = np.searchsorted(starts, hits, "right") - 1
        diagonal = hits - starts[text] - self.place[row]
        band = diagonal // self.band[item]
        keys = ((text * len(self.items) + item) << 32) + (1 << 31)
        keys, key, counts = np.unique(np.concatenate([keys + band, keys + band - 1]), return_inverse=True, return_counts=True)
        enough = counts >= self.shared[(keys >> 32) % len(self.items)]
        # A q-gram that a text repeats counts once for each place in the item.
        place, rows = np.tile(self.place[row], 2), enough[key]
        places = int(self.place.max()) + 1
        counts = np.bincount(np.unique(key[rows] * places + place[rows]) // places, minlength=len(keys))
        for found in keys[counts >= self.shared[(keys >> 32) % len(self.items)]].tolist():
            yield *divmod(found >> 32, len(self.items)), (found & 0xFFFFFFFF) - (1 << 31)

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text the (item id, edits, end) of the items found in it."""
        found: list[dict] = [{} for _ in texts]
        if not self.items or not texts:
            return [[] for _ in texts]
        plains = [plain(text) for text in texts]
        gap = np.zeros(Q, np.uint32)  # no q-gram crosses from text to text
        chars = np.concatenate([part for p in plains for part in (p, gap)])
        starts = np.cumsum([0, *(len(p) + Q for p in plains)])[:-1]
        for text, i, band in self.candidates(chars, starts):
            item, size = self.items[i], int(self.band[i])
            # Diagonals of the band, and as many on each side as there may be edits.
            edits, end = best_end(item.chars, plains[text], (band - 1) * size, 4 * size)
            if edits <= item.edits:
                match = edits, min(end, len(plains[text]))
                found[text][i] = min(found[text].get(i, match), match)
        return [[(self.items[i].id, *match) for i, match in sorted(f.items())] for f in found]


def blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of the (id, text) rows of ``items``, a bounded block at a time."""
    block, size = [], 0
    for key, text in items.toLocalIterator():
        block.append((key, text or ""))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield ItemIndex(block)
            block, size = [], 0
    if block:
        yield ItemIndex(block)


def find_items(text: Column, index: ItemIndex) -> Column:
    """The items that occur in a text, each once: its id, the fewest edits
    and the character where that occurrence ends (exclusive).

    Case and the kind of white space don't count.  Items of under eight
    characters are never found, and a null text has none."""
    def searched(texts: pa.Array) -> pa.Array:
        rows, chunk, size = [], [], 0
        for item in texts:
            chunk.append(item.as_py() or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                rows += index.search(chunk)
                chunk, size = [], 0
        rows += index.search(chunk)
        kind = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("item", "edits", "end"), match)) for match in row] for row in rows], kind)

    return F.arrow_udf(searched, FOUND)(text)


def contaminated(df: DataFrame, text: Column, items: DataFrame) -> DataFrame:
    """One row for each row of ``df`` and item found in its text: the row as
    struct ``row``, with ``item``, ``edits`` and ``end``."""
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns]).alias("row")
    parts = [df.select(row, F.inline(find_items(text, index))) for index in blocks(items)]
    if not parts:
        return df.limit(0).select(row, F.inline(F.from_json(F.lit("[]"), FOUND)))
    while len(parts) > 1:
        parts = [a.union(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2 :]
    return parts[0]


def without_items(df: DataFrame, text: Column, items: DataFrame) -> DataFrame:
    """The rows of ``df`` whose text holds none of the items."""
    for index in blocks(items):
        df = df.filter(F.size(find_items(text, index)) == 0)
    return df


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that occur in documents, with up to a tenth of
    their characters edited."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = contaminated(docs, F.col("text"), load(spark, data_dir, "benchmark").select("item_id", "text"))
    return found.select("row.doc_id", F.col("item").alias("item_id"), "edits", "end")
