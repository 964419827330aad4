"""Pack token sequences so that each has the mixture of the whole corpus.

Every source has a queue of its documents' tokens.  In each round a queue
sends its share of one sequence; what rounding holds back is its deficit and
is sent in a later round.  The amounts sent before any round have a closed
form, so every document finds its places by itself and no task has to fill
sequences one after the other.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.llm.ordering import hash_slice, running_total
from eventframes.llm.tokens import ID_TYPE, token_ids, vocabulary
from eventframes.session import checkpoint_root
from eventframes.sources.tables import load

#: Sources are dealt to this many queues by hash.  Those that share a queue
#: share its portion, in shuffled order.
QUEUES = 4096
#: Rounds looked at one by one before a token's round is searched for.
NEAR = 16
PIECE = ("start", "length", "ids_crc32", "sequence_id", "offset")


def _floor_sum(n: int, m: int, a: int, b: int) -> int:
    """The sum of (a * t + b) // m over all t from 0 to n - 1."""
    total = 0
    while n:
        total += n * (n - 1) // 2 * (a // m) + n * (b // m)
        a, b = a % m, b % m
        n, b = divmod(a * n + b, m)
        m, a = a, m
    return total


class Mixture:
    """Where each token of each queue goes, from the queues' sizes alone.

    The queues lie one after the other, and every round cuts their line at the
    same places, rounded up or down.  Which way follows a sequence that is
    spread evenly, so a queue's portions add up to its size, and where they
    go depends only on the queue's own two ends."""

    def __init__(self, sizes: dict[int, int], length: int):
        ends = np.cumsum([0, *(sizes[q] for q in sorted(sizes))]).tolist()
        self.queues = {queue: ends[i : i + 2] for i, queue in enumerate(sorted(sizes))}
        self.length, self.total = length, ends[-1]
        self.rounds = self.total // length
        # Multiples of about the golden ratio are spread evenly over the rounds.
        self.stride = max(1, int(self.rounds * 0.6180339887498949))
        while gcd(self.stride, self.rounds) > 1:
            self.stride += 1
        # What is left after the last full sequence fills powers of two.
        rest, self.edges = self.total % length, [self.rounds * length]
        while rest:
            self.edges.append(self.edges[-1] + (1 << rest.bit_length() - 1))
            rest -= 1 << rest.bit_length() - 1

    def portion(self, round_: int, first: int, last: int) -> int:
        """How many tokens the queue between two ends sends in a round."""
        turn = self.stride * round_ % self.rounds
        return (last + turn) // self.rounds - (first + turn) // self.rounds

    def round_of(self, at: int, first: int, last: int) -> tuple[int, int]:
        """The round that sends token ``at`` of the queue between two ends,
        and how many tokens the queue has sent before."""
        rounds, stride = self.rounds, self.stride

        def sent(before: int) -> int:
            return _floor_sum(before, rounds, stride, last % rounds) - _floor_sum(before, rounds, stride, first % rounds) + before * (last // rounds - first // rounds)

        # Portions hardly stray from the even share: walk from there first.
        near = at * rounds // (last - first)
        found, before = near, sent(near)
        for _ in range(NEAR):
            if at < before:
                found -= 1
                before -= self.portion(found, first, last)
            elif at >= before + (size := self.portion(found, first, last)):
                found, before = found + 1, before + size
            else:
                return found, before
        reach = 4 * rounds // (last - first) + 2
        low, high = max(0, near - reach), min(rounds, near + reach)
        while low and sent(low) > at:
            low = max(0, low - reach)
            reach *= 2
        while high < rounds and sent(high) <= at:
            high = min(rounds, high + reach)
            reach *= 2
        found = bisect_right(range(rounds + 1), at, low, high, key=sent) - 1
        return found, sent(found)

    def pieces(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut tokens ``start`` to ``end`` of a queue: for each piece its first
        token, length, sequence and offset there."""
        begin, stop = self.queues[queue]
        # The ends of the queue among the tokens of full sequences.
        first, last = (self.edges[0] * at // max(1, self.total) for at in (begin, stop))
        low, found = start, None
        while low < min(end, last - first):
            if found is None:
                found, sent = self.round_of(low, first, last)
            turn = self.stride * found % self.rounds
            offset, until = (first + turn) // self.rounds, (last + turn) // self.rounds
            size = min(end - low, sent + until - offset - low)
            if size > 0:
                yield low, size, found, offset + low - sent
                low, sent, found = low + size, sent + until - offset, found + 1
            else:
                found = None
        at = self.edges[0] + begin - first + low - (last - first)
        while low < end:
            i = bisect_right(self.edges, at) - 1
            size = min(end - low, self.edges[i + 1] - at)
            yield low, size, self.rounds + i, at - self.edges[i]
            low, at = low + size, at + size


def packed(df: DataFrame, ids: str, source: Column, key: Column, length: int = 2048) -> DataFrame:
    """Cut the packed ids in column ``ids`` of each row into pieces of sequences.

    Returns a row per piece: the row it comes from without the ids, as struct
    ``row``, ``tokens`` (ids of the row), ``start`` and ``length`` in the
    row's ids, ``ids_crc32`` of the piece as 32-bit integers,
    ``sequence_id`` and ``offset`` there.  Sequences have ``length`` tokens;
    the last few have powers of two, so nothing is padded.  In each, every
    source has its share of the whole corpus to about a token.

    ``key`` seeds the order in which a queue's rows are taken.  A null source
    is a source of its own, rows without ids have no piece, and repeated rows
    are packed each time."""
    checkpoint_root(df.sparkSession)
    others = [F.col(f"`{c}`") for c in df.columns if c != ids]
    stored = df.select(
        F.monotonically_increasing_id().alias("id"), F.struct(F.lit(0).alias("_"), *others).alias("row"),
        F.coalesce(ids, F.lit(b"")).alias("ids"),
        F.pmod(F.xxhash64(source), F.lit(QUEUES)).cast("int").alias("queue"), F.xxhash64(key).alias("draw"),
    ).withColumn("tokens", F.expr(f"octet_length(ids) div {ID_TYPE.itemsize}")).checkpoint()
    sizes = {r.queue: r.size for r in stored.groupBy("queue").agg(F.sum("tokens").alias("size")).collect()}
    mixture = Mixture(sizes, length)
    places = running_total(
        stored.select("id", "queue", "draw", "tokens"), ["queue"], hash_slice(F.col("draw")), [F.col("draw"), F.col("id")], F.col("tokens"),
    ).select(F.col("id").alias("place_id"), "before")
    queued = stored.join(places, F.col("id") == F.col("place_id")).select("row", "ids", "queue", "tokens", "before")

    def cut(ids: pa.Array, queues: pa.Array, starts: pa.Array) -> pa.Array:
        rows, counts = [], [0]
        for packed_ids, queue, before in zip(ids, queues.to_pylist(), starts.to_pylist()):
            wide = memoryview(np.frombuffer(packed_ids.as_buffer() or b"", ID_TYPE).astype("<u4").tobytes())
            for low, size, sequence, offset in mixture.pieces(queue, before, before + len(wide) // 4):
                low -= before
                rows.append((low, size, zlib.crc32(wide[4 * low : 4 * (low + size)]), sequence, offset))
            counts.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, len(PIECE)).T
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], PIECE))

    kind = f"array<struct<{','.join(f'{name}:bigint' for name in PIECE)}>>"
    pieces = F.arrow_udf(cut, kind)("ids", "queue", "before")
    return queued.select("row", "tokens", pieces.alias("pieces")).select("row", "tokens", F.inline("pieces"))


def packed_documents(docs: DataFrame, path: str | None = None, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack documents (doc_id, text, source), each followed by ``end_id``."""
    path = path or vocabulary("word_bpe_49k.json")
    end = F.lit(end_id.to_bytes(ID_TYPE.itemsize, "little"))
    with_ids = docs.select("doc_id", "source", F.concat(token_ids(F.col("text"), path), end).alias("ids"))
    pieces = packed(with_ids, "ids", F.col("source"), F.col("doc_id"), length)
    return pieces.select("row.doc_id", "start", "length", "ids_crc32", F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens."""
    return packed_documents(load(spark, data_dir, "documents"))
