"""Score texts for toxicity by two language models.

One model learns the spelling of words from toxic texts, the other from
ordinary ones.  Both are Kneser-Ney models over letters that fall back on the
same counts, taken from all texts, so a rare word counts for neither unless
one of the two knows its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframes.session import checkpoint_root
from eventframes.sources.tables import load

#: A gram is six letters of six bits each.
ORDER, LETTER_BITS = 6, 6
DISCOUNT = 0.75
#: Occurrences that the shared counts weigh as in each model.
SHARED = 8.0
#: Places in the table of weights that every task gets, a prime.  Grams that
#: fall on one place have their mean weight, the frequent ones counting most.
SLOTS = 4_194_301
#: What a word must weigh to count as evidence, and be counted beyond.
LEAST = 2.0
#: Text handled at once, in characters.
PORTION_CHARS = 1 << 20
#: Scored rows with a label that the two weights of the verdict are fitted on.
FITTED_ROWS = 20_000
TOXIC, ORDINARY, UNKNOWN = 1, 0, 2
#: Labelled rows that the two models learn from, about; chosen by hash beyond.
#: What they share is always counted in all texts.
TAUGHT_ROWS = 200_000
#: Counts held apart before they are added up.
APART = 1 << 22
FEATURES = "struct<evidence:double,letters:double>"


@cache
def _letters() -> np.ndarray:
    """A number from 0 to 63 for each character: 0 for what parts words, 1 to
    26 for a to z in either case, 27 for digits, the rest for other letters."""
    table = np.zeros(0x110000, np.uint8)
    for i in range(0x30000):  # no letters beyond
        c = chr(i)
        if c.isalpha():
            low = ord(c.lower()[0])
            table[i] = low - 96 if 97 <= low <= 122 else 28 + low * 0x9E3779B1 % 2**32 % 36
        elif c.isdigit():
            table[i] = 27
    return table


def portions(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in portions of bounded size, with the row of each part.  Long
    texts are cut after white space where there is any."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = at + PORTION_CHARS
            if end < len(text):
                end = max(text.rfind(" ", at, end), text.rfind("\n", at, end)) + 1 or end
            rows.append(row)
            parts.append(text[at:end])
            size, at = size + end - at, end
            if size >= PORTION_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def word_grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All grams of the words in ``parts``, and where those of each part begin.

    A word of n letters has n + 1 grams: each letter and the gap at the end,
    after up to five letters of the same word."""
    text = "\n".join(parts) + "\n"
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    before = np.concatenate([np.zeros(1, np.uint8), codes[:-1]])
    kept = (codes > 0) | (before > 0)  # one gap between words
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])[:-1]
    begins = np.concatenate([[0], np.cumsum(kept)])[starts]
    codes = codes[kept]
    grams, inside = codes.astype(np.int64), np.ones(len(codes), bool)
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back, np.uint8), codes[:-back]])[: len(codes)]
        inside &= earlier > 0
        grams |= np.where(inside, earlier, 0).astype(np.int64) << LETTER_BITS * back
    return grams, begins


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of grams and counts from several."""
    grams, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(grams, kind="stable")  # merges the sorted parts
    grams = grams[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(counts[order], first)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram occurs in the texts of each kind."""
    counts: dict[int, list] = {}
    for batch in batches:
        kinds = batch["kind"].to_numpy(zero_copy_only=False)
        for kind in np.unique(kinds).tolist():
            texts = batch["text"].filter(pa.array(kinds == kind)).to_pylist()
            parts = counts.setdefault(kind, [])
            for _, portion in portions([t or "" for t in texts]):
                grams = word_grams(portion)[0]
                if len(grams):
                    parts.append(np.unique(grams, return_counts=True))
                if sum(len(g) for g, _ in parts[1:]) > max(APART, len(parts[0][0]) if parts else 0):
                    parts[:] = [_added(parts)]
    for kind, parts in counts.items():
        grams, n = _added(parts) if parts else (np.zeros(0, np.int64),) * 2
        for at in range(0, len(grams), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[part]), pa.array(np.full(len(grams[part]), kind, np.int32)), pa.array(n[part])], ["gram", "kind", "n"])


def _shared(grams: DataFrame, order: int) -> DataFrame:
    """For grams of ``order`` letters with their number of uses ``n``, the
    smoothed probability ``p`` of the last letter after the others.  Shorter
    grams are counted once for each letter they were seen after."""
    use = Window.partitionBy(F.shiftright("gram", LETTER_BITS))
    total, kinds = F.sum("n").over(use), F.count("*").over(use)
    if order == 1:
        return grams.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * kinds / 2**LETTER_BITS) / total).alias("p"))
    tail = F.col("gram").bitwiseAND((1 << LETTER_BITS * (order - 1)) - 1)
    shorter = _shared(grams.groupBy(tail.alias("gram")).agg(F.count("*").alias("n")), order - 1)
    known = grams.select("gram", (F.col("n") - DISCOUNT).alias("own"), (DISCOUNT * kinds).alias("rest"), total.alias("total"), tail.alias("tail"))
    joined = known.join(shorter.select(F.col("gram").alias("tail"), "p"), "tail")
    return joined.select("gram", ((F.col("own") + F.col("rest") * F.col("p")) / F.col("total")).alias("p"))


def gram_weights(texts: DataFrame) -> DataFrame:
    """For each gram in the rows of ``kind`` and ``text``, the logarithm of how
    much likelier its last letter is in toxic texts, as ``weight``, and how
    often it occurs, as ``n``."""
    by_kind = texts.mapInArrow(_counted, "gram bigint, kind int, n bigint")
    of = lambda kind, name: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(name)
    grams = by_kind.groupBy("gram").agg(of(TOXIC, "toxic"), of(ORDINARY, "ordinary"), F.sum("n").alias("n")).checkpoint()
    tail = F.col("gram").bitwiseAND((1 << LETTER_BITS * (ORDER - 1)) - 1)
    shared = _shared(grams.groupBy(tail.alias("gram")).agg(F.count("*").alias("n")), ORDER - 1)
    both = grams.withColumn("tail", tail).join(shared.select(F.col("gram").alias("tail"), "p"), "tail")
    after = Window.partitionBy(F.shiftright("gram", LETTER_BITS))

    def likelihood(kind: str) -> Column:
        n = F.col(kind)
        spread = DISCOUNT * F.count(F.when(n > 0, 1)).over(after) + SHARED
        return (F.greatest(n - DISCOUNT, F.lit(0.0)) + spread * F.col("p")) / (F.sum(n).over(after) + SHARED)

    return both.select("gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("weight"), "n")


def evidence_of(texts: DataFrame) -> Evidence:
    """The weights learned from ``texts`` (see :func:`gram_weights`)."""
    slots = gram_weights(texts).groupBy((F.col("gram") % SLOTS).cast("int").alias("slot")).agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).cast("float").alias("weight"))
    found = slots.toArrow()  # a row for each place at most
    return Evidence(found["slot"].to_numpy(), found["weight"].to_numpy())


class Evidence:
    """What the two models say of texts."""

    def __init__(self, slots: np.ndarray, known: np.ndarray):
        self.slots, self.known = slots, known

    def __getstate__(self) -> dict:
        return {"slots": self.slots, "known": self.known}

    @cached_property
    def weights(self) -> np.ndarray:
        table = np.zeros(SLOTS, np.float32)
        table[self.slots] = self.known
        return table

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text how much its telling words weigh, and its length in
        letters and gaps; zero without words."""
        evidence, letters = np.zeros((2, len(texts)))
        for rows, parts in portions(texts):
            grams, begins = word_grams(parts)
            ends = np.flatnonzero(grams & ((1 << LETTER_BITS) - 1) == 0)
            if len(ends):
                starts = np.concatenate([[0], ends[:-1] + 1])
                row = np.array(rows)[np.searchsorted(begins, starts, "right") - 1]
                words = np.add.reduceat(self.weights[grams % SLOTS], starts)
                evidence += np.bincount(row, np.maximum(words - LEAST, 0), len(texts))
                letters += np.bincount(row, ends + 1 - starts, len(texts))
        return evidence, letters


def fitted(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression: one for each feature, then the constant."""
    rows = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(rows.shape[1]), 0.01
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - p) - ridge * weights
        weights = weights + np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + ridge * np.eye(len(weights)), slope)
    return weights


def toxicity(df: DataFrame, key: Column, text: Column, labels: DataFrame) -> DataFrame:
    """The ``key`` of each row of ``df`` with its ``score``, from 0 to 1 and
    higher for toxic texts.

    ``labels`` has columns key and toxic (true or false).  The models learn
    from three quarters of the labelled rows, ``TAUGHT_ROWS`` at most or
    hardly more, and from all texts what they share; the verdict's weights are fitted on at most ``FITTED_ROWS`` of the
    others.  Without toxic or without ordinary rows among those the score is
    0.  A null text has no words, a null key no label, and of several labels
    for one key the toxic one counts."""
    checkpoint_root(df.sparkSession)
    known = labels.toDF("_key", "toxic").filter("_key is not null and toxic is not null").groupBy("_key").agg(F.max("toxic").alias("toxic"))
    teaches = F.pmod(F.xxhash64(F.lit("fit"), "_key"), F.lit(4)) > 0
    taught = known.filter(teaches)
    share = TAUGHT_ROWS / max(taught.count(), TAUGHT_ROWS)
    drawn = F.pmod(F.xxhash64(F.lit("teach"), "_key"), F.lit(1 << 20)) < share * (1 << 20)
    kinds = taught.filter(drawn).select("_key", F.col("toxic").cast("int").alias("kind"))
    # Few enough to go to every task, so that texts need not be shuffled.
    texts = df.select(key.alias("_key"), text.alias("text")).join(F.broadcast(kinds), "_key", "left")
    evidence = evidence_of(texts.select(F.coalesce("kind", F.lit(UNKNOWN)).alias("kind"), "text"))

    def read(texts: pa.Array) -> pa.Array:
        columns = evidence.of([t.as_py() or "" for t in texts])
        return pa.StructArray.from_arrays([pa.array(np.log1p(c)) for c in columns], ["evidence", "letters"])

    rated = df.select(key.alias("_key"), F.arrow_udf(read, FEATURES)(text).alias("seen")).checkpoint()
    judged = rated.join(known.filter(~teaches), "_key").select("_key", "seen.*", F.col("toxic").cast("double").alias("toxic"))
    sample = judged.orderBy(F.xxhash64("_key"), "toxic").limit(FITTED_ROWS).toPandas()
    if sample["toxic"].nunique() < 2:
        return rated.select(F.col("_key").alias("key"), F.lit(0.0).alias("score"))
    # How far length lessens the evidence is learned too.
    weights = fitted(sample[["evidence", "letters"]].to_numpy(), sample["toxic"].to_numpy()).tolist()
    verdict = weights[0] * F.col("seen.evidence") + weights[1] * F.col("seen.letters") + weights[2]
    return rated.select(F.col("_key").alias("key"), (1 / (1 + F.exp(-verdict))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document.  Labels of a fifth of the documents, chosen by the
    checksum of their ids, are held out to measure the scores."""
    held_out = lambda key: F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0
    labels = load(spark, data_dir, "labels").filter(~held_out("doc_id")).select("doc_id", F.col("toxic") == 1)
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity(docs, F.col("doc_id"), F.col("text"), labels)
    return scored.select(F.col("key").alias("doc_id"), held_out("key").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
