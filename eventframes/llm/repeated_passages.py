"""Remove passages that an earlier document already holds.

Every 50-byte string of a corpus is compared without sorting each of them on
its own.  Strings are sent to the shard of their anchor, the eight bytes in
them with the least hash, so equal strings meet.  A shard sorts the suffixes
that begin at anchors, with the length of each one's common prefix with its
neighbour, and induces the order of all longer strings from it: putting one
more byte in front only deals the sorted suffixes into 256 buckets.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.llm.decontaminate import gram_hashes
from eventframes.sources.tables import load

#: Bytes of a string, and of the anchor in it.
STRING, ANCHOR = 50, 8
#: Places that the anchor may have in a string.
PLACES = STRING - ANCHOR + 1
#: Text cut at once, and text of a shard held in memory, in bytes.
CUT_BYTES, HELD_BYTES = 3 << 21, 3 << 25
#: Runs copied at once.
SLICE = 1 << 14
#: Buckets on disk for a shard that does not fit.
BUCKETS = 64
#: Shards for each shuffle partition.
SPREAD = 4
#: Runs with one anchor in text cut at once, from which on they are compared there.
COMMON = 64
LAST_KEY = (1 << 63) - 1

#: Runs of strings with one anchor: the document, where the first string
#: starts in it, how far on the anchor is, and how many strings there are.
RUN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("back", "u1"), ("count", "u1")])


def anchors(chars: np.ndarray) -> np.ndarray:
    """For the string at each position, the hash of its anchor, in the upper
    32 bits, and the anchor's place.

    Of equal anchors the first counts."""
    hashes = gram_hashes(chars.astype(np.uint32))
    hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < PLACES:
        step = min(width, PLACES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def joined(chars: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ``size`` bytes from each ``begin`` on, one after the other."""
    ends = np.cumsum(size)
    parts = [chars[:0]]
    for low in range(0, len(size), SLICE):
        at = slice(low, low + SLICE)
        n = size[at]
        parts.append(chars[np.repeat(begin[at] - ends[at] + n + ends[low] - n[0], n) + np.arange(n.sum())])
    return np.concatenate(parts)


def runs(docs: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into runs: the runs, the hash of each one's anchor, and the
    bytes of all, each ending with its last string."""
    chars = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if len(chars) < STRING:
        return np.zeros(0, RUN), np.zeros(0, np.int64), chars[:0]
    least = anchors(chars)
    whole = np.ones(len(least), bool)
    for end, size in zip(ends.tolist(), sizes.tolist()):
        whole[end - min(size, STRING - 1) : end] = False  # strings that run into the next text
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    begin, last = np.flatnonzero(new[:-1] & whole), np.flatnonzero(new[1:] & whole)
    text = np.searchsorted(ends, begin, "right")
    anchor = least[begin]
    found = np.zeros(len(begin), RUN)
    found["doc"], found["start"] = docs[text], begin - (ends - sizes)[text]
    found["back"], found["count"] = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64) - begin, last - begin + 1
    size = found["count"].astype(np.int64) + STRING - 1
    return found, (anchor >> np.uint64(32)).astype(np.int64), joined(chars, begin, size)


def dealt(found: np.ndarray, chars: np.ndarray, to: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Part runs and their bytes by ``to``: for each value the runs and bytes."""
    order = np.argsort(to, kind="stable")
    size = found["count"].astype(np.int64) + STRING - 1
    begin = (np.cumsum(size) - size)[order]
    found, to, size = found[order], to[order], size[order]
    ends = np.cumsum(size)
    chars = joined(chars, begin, size)
    first = np.flatnonzero(np.append(True, np.diff(to) != 0)[: len(to)])
    for low, high in zip(first, np.append(first[1:], len(to))):
        yield int(to[low]), found[low:high], chars[ends[low] - size[low] : ends[high - 1]]


def repeats(found: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (document, start, end) of strings that an earlier document holds,
    neighbouring ones joined."""
    run, first, last = repeated_strings(found, chars)
    start = found["start"][run]
    return found["doc"][run], start + first, start + last + STRING


def repeated_strings(found: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (run, first, last) of neighbouring strings that an earlier document
    holds, by their number in the run."""
    size = found["count"].astype(np.int64) + STRING - 1
    back, doc = found["back"].astype(np.int64), found["doc"]
    at = np.cumsum(size) - size + back
    width = 56
    after = np.lib.stride_tricks.sliding_window_view(np.append(chars, np.zeros(width, np.uint8)), width)[at]
    rows = np.lexsort(after.view(">u8").astype(np.uint64).T[::-1])
    after = after[rows]
    differ = after[1:] != after[:-1]
    common = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    rank = np.empty(len(rows), np.int64)
    rank[rows] = np.arange(len(rows))
    same_anchor = np.cumsum(common < ANCHOR)
    # Strings that begin ``ahead`` bytes before their anchor, in order of
    # these bytes and then of the suffix at the anchor.
    before = np.zeros(len(rows), np.int64)
    runs_found, strings_found = [], []
    for ahead in range(PLACES):
        if ahead:
            kept = back[rows] >= ahead
            rows, before = rows[kept], before[kept]
            char = chars[at[rows] - ahead]
            dealt = np.argsort(char, kind="stable")
            rows, before, char = rows[dealt], before[dealt], char[dealt]
            before = np.cumsum(np.append(True, (np.diff(before) != 0) | (char[1:] != char[:-1]))[: len(rows)])
        # Only strings that share their anchor and all before it with another
        # document can be found from here on.
        first, of = _groups(before, same_anchor[rank[rows]])
        if not len(first):
            break
        several = (np.minimum.reduceat(doc[rows], first) < np.maximum.reduceat(doc[rows], first))[of]
        rows, before = rows[several], before[several]
        whole = back[rows] - found["count"][rows] < ahead
        here = rows[whole]
        first, of = _groups(before[whole], np.cumsum(common < STRING - ahead)[rank[here]])
        if len(first):
            later = doc[here] > np.minimum.reduceat(doc[here], first)[of]
            runs_found.append(here[later])
            strings_found.append(back[here[later]] - ahead)
    run, string = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (runs_found, strings_found))
    order = np.argsort(run * 64 + string)
    run, string = run[order], string[order]
    first = np.flatnonzero(np.append(True, np.diff(run * 64 + string) != 1)[: len(run)])
    last = np.append(first[1:], len(run))[: len(first)] - 1
    return run[first], string[first], string[last]


def without_common(found: np.ndarray, hashes: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare the runs whose anchor is common here and leave out those that
    earlier documents hold whole: the other runs, their anchors' hashes and
    bytes, and the spans (document, start, end) of those left out.

    The earliest document with a string keeps it, so nothing is missed later."""
    _, anchor, count = np.unique(hashes, return_inverse=True, return_counts=True)
    common = np.flatnonzero(count[anchor] >= COMMON)
    size = found["count"].astype(np.int64) + STRING - 1
    begin = np.cumsum(size) - size
    run, first, last = repeated_strings(found[common], joined(chars, begin[common], size[common])) if len(common) else (common,) * 3
    gone = common[run[last - first + 1 == found["count"][common[run]]]]
    spans = np.stack([found["doc"][gone], found["start"][gone], found["start"][gone] + size[gone]])
    if len(gone):
        kept = np.ones(len(found), bool)
        kept[gone] = False
        found, hashes, chars = found[kept], hashes[kept], joined(chars, begin[kept], size[kept])
    return found, hashes, chars, spans


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups of neighbours with equal keys begin, and the group of each."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([np.diff(k) != 0 for k in keys], axis=0)
    return np.flatnonzero(new), np.cumsum(new) - 1


class ShardQueue:
    """The runs of a shard, in memory or in buckets on disk by anchor.

    The files are unnamed and belong to the task, which reads them once."""

    def __init__(self):
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, self.files = 0, []

    def push(self, found: np.ndarray, chars: np.ndarray) -> None:
        if len(found):
            self.held.append((found, chars))
            self.size += len(chars)
        if self.size > HELD_BYTES:
            self.spill()

    def spill(self) -> None:
        self.files = self.files or [(tempfile.TemporaryFile(), tempfile.TemporaryFile()) for _ in range(BUCKETS)]
        for found, chars in self.held:
            size = found["count"].astype(np.int64) + STRING - 1
            at = np.cumsum(size) - size + found["back"]
            anchor = np.lib.stride_tricks.sliding_window_view(chars, ANCHOR)[at].copy().view(np.uint64)[:, 0]
            bucket = (anchor * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)).astype(np.int64)
            for i, part, text in dealt(found, chars, bucket):
                part.tofile(self.files[i][0])
                text.tofile(self.files[i][1])
        self.held, self.size = [], 0

    def pop(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.files:
            self.spill()
            for files in self.files:
                for f in files:
                    f.seek(0)
                yield np.fromfile(files[0], RUN), np.fromfile(files[1], np.uint8)
                for f in files:
                    f.close()
        elif self.held:
            yield tuple(np.concatenate(parts) for parts in zip(*self.held))


def _cut(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)

    def cut(docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
        found, hashes, chars, spans = without_common(*runs(np.array(docs, np.int64), texts))
        rows = {"shard": [], "runs": [], "chars": []}
        if spans.size:  # a row without runs holds spans, in any shard
            rows = {"shard": [int(spans.sum()) % shards], "runs": [None], "chars": [packer.compress(spans.tobytes())]}
        for shard, part, text in dealt(found, chars, hashes % shards):
            part["doc"] = np.diff(part["doc"], prepend=0)  # small numbers pack well
            rows["shard"].append(shard)
            rows["runs"].append(packer.compress(b"".join(part[name].tobytes() for name in RUN.names)))
            rows["chars"].append(packer.compress(text.tobytes()))
        return pa.RecordBatch.from_pydict(rows, pa.schema([("shard", pa.int64()), ("runs", pa.binary()), ("chars", pa.binary())]))

    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary())):
            docs.append(doc)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= CUT_BYTES:
                yield cut(docs, texts)
                docs, texts, size = [], [], 0
    yield cut(docs, texts)


def _unpacked(rows: Iterator[tuple], spans: list[bytes]) -> ShardQueue:
    """The runs of a shard; spans found before are added to ``spans``, packed."""
    queue, unpacker = ShardQueue(), zstandard.ZstdDecompressor()
    for _, packed, chars in rows:
        if not packed.is_valid:
            spans.append(chars.as_py())
            continue
        data = unpacker.decompress(packed.as_py())
        found, at = np.zeros(len(data) // RUN.itemsize, RUN), 0
        for name in RUN.names:
            found[name] = np.frombuffer(data, RUN[name], len(found), at)
            at += RUN[name].itemsize * len(found)
        found["doc"] = np.cumsum(found["doc"])
        queue.push(found, np.frombuffer(unpacker.decompress(chars.as_py()), np.uint8))
    return queue


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the strings of one shard after the other; rows come sorted by shard."""
    rows = (row for batch in batches for row in zip(batch["shard"].to_pylist(), batch["runs"], batch["chars"]))
    for _, shard in groupby(rows, itemgetter(0)):
        spans: list[bytes] = []
        queue = _unpacked(shard, spans)
        for packed in spans:
            known = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.int64).reshape(3, -1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in known], ["doc", "start", "end"])
        for found, chars in queue.pop():
            if len(found):  # else a bucket on disk stayed empty
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in repeats(found, chars)], ["doc", "start", "end"])


def repeated_spans(df: DataFrame, key: Column, text: Column) -> DataFrame:
    """Byte ranges (doc, start, end) of texts made of 50-byte strings that
    also start in a text with a smaller key.

    Ranges of a text may overlap or touch.  ``key`` is a long without nulls;
    texts with equal keys are versions of one document and don't repeat each
    other."""
    shards = SPREAD * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(key.alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    cut = rows.mapInArrow(lambda batches: _cut(batches, shards), "shard bigint, runs binary, chars binary")
    return cut.repartition("shard").sortWithinPartitions("shard").mapInArrow(_compared, "doc bigint, start bigint, end bigint")


def _packed(texts: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=3)
    return pa.array([packer.compress(t.as_py()) for t in texts.cast(pa.binary())], pa.binary())


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without ``spans``, and how many gaps that leaves in it."""
    kept, at, gaps = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not gaps:
            kept.append(text[at:start])
            gaps += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), gaps


def _digests(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    unpacker, rows = zstandard.ZstdDecompressor(), []
    for packed, start, end in zip(texts, starts.to_pylist(), ends.to_pylist()):
        text = unpacker.decompress(packed.as_py())
        kept, gaps = kept_bytes(text, list(zip(start or (), end or ())))
        rows.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": gaps, "kept_sha256": hashlib.sha256(kept).hexdigest()})
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
    return pa.array(rows, kind)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it earlier documents hold, and a digest
    of what is left."""
    docs = load(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce("doc_id", F.lit(LAST_KEY))
    spans = repeated_spans(docs, key, F.col("text")).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    packed = docs.select("doc_id", key.alias("key"), F.arrow_udf(_packed, "binary")("text").alias("packed"))
    digest = F.arrow_udf(_digests, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    joined = packed.join(spans, F.col("key") == F.col("doc"), "left")
    return joined.select("doc_id", digest("packed", F.col("spans.start"), F.col("spans.end")).alias("digest")).select("doc_id", "digest.*")
