import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventframes.llm import repeated_passages as rp


def plain_repeats(texts):
    """For each document its covered bytes, by comparing every string."""
    first = {}
    for doc, text in sorted(texts.items()):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc)
    covered = {}
    for doc, text in texts.items():
        flags = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                flags[i : i + 50] = b"\1" * 50
        covered[doc] = flags
    return covered


def found_repeats(texts, **limits):
    queue = rp.ShardQueue()
    for doc, text in texts.items():
        runs, _, chars = rp.runs(np.array([doc]), [text])
        queue.push(runs, chars)
    covered = {doc: bytearray(len(text)) for doc, text in texts.items()}
    for runs, chars in queue.pop():
        if len(runs):
            for doc, start, end in zip(*rp.repeats(runs, chars)):
                covered[doc][start:end] = b"\1" * int(end - start)
    return covered


def corpus(seed, alphabet):
    # Texts made up for the test: random, periodic, and pieces of each other.
    rng, texts = random.Random(seed), {}
    for doc in rng.sample(range(1000), 14):
        parts = [bytes(rng.choices(alphabet, k=rng.randint(0, 120))), b"ab" * rng.randint(0, 60), b"\0" * rng.randint(0, 70)]
        for other in rng.sample(sorted(texts), min(len(texts), 3)):
            start = rng.randint(0, len(texts[other]))
            parts.append(texts[other][start : start + rng.choice([20, 49, 50, 51, 200])])
        rng.shuffle(parts)
        texts[doc] = b"".join(parts[: rng.randint(0, 6)])
    return texts


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**9), st.sampled_from([b"a", b"ab", bytes(range(256)), b"aeinrst "]))
def test_matches_comparing_every_string(seed, alphabet):
    texts = corpus(seed, alphabet)
    assert found_repeats(texts) == plain_repeats(texts)


def test_shard_larger_than_memory(monkeypatch):
    monkeypatch.setattr(rp, "HELD_BYTES", 2000)
    for seed in range(8):
        texts = corpus(seed, b"aeinrst ")
        assert found_repeats(texts) == plain_repeats(texts)


def test_common_strings_are_sent_once(monkeypatch):
    # Texts made up for the test, each with a ruler line.
    texts = {doc: b"%d " % doc**9 + b"-" * 80 + b" %d" % doc**7 for doc in range(3, 300)}
    found, _, chars, spans = rp.without_common(*rp.runs(np.array([*texts]), [*texts.values()]))
    assert len(found) < 0.5 * len(rp.runs(np.array([*texts]), [*texts.values()])[0])
    monkeypatch.setattr(rp, "COMMON", 2)
    for texts in [texts, *(corpus(seed, b"ab") for seed in range(30)), *(corpus(seed, b"aeinrst ") for seed in range(30))]:
        found, _, chars, spans = rp.without_common(*rp.runs(np.array([*texts]), [*texts.values()]))
        covered = {doc: bytearray(len(text)) for doc, text in texts.items()}
        for doc, start, end in [*spans.T, *(zip(*rp.repeats(found, chars)) if len(found) else ())]:
            covered[doc][start:end] = b"\1" * int(end - start)
        assert covered == plain_repeats(texts)


def digest(text, flags):
    kept = bytes(b for b, gone in zip(text, flags) if not gone)
    spans = sum(1 for i, gone in enumerate(flags) if gone and not (i and flags[i - 1]))
    return len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()


def test_real_documents(spark, odd):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    covered = plain_repeats(texts)
    got = {r[0]: tuple(r[1:]) for r in rp.document_repeats(spark, odd).collect()}
    assert got == {doc: digest(text, covered[doc]) for doc, text in texts.items()}
    assert any(n[1] for n in got.values())


def test_odd_rows_and_empty_tables(spark):
    text = "0123456789" * 6
    df = spark.createDataFrame([(1, None), (2, ""), (3, text), (3, text), (4, "é" + text)], "doc int, text string")
    spans = rp.repeated_spans(df, F.col("doc").cast("long"), F.col("text"))
    assert {r.doc for r in spans.collect()} == {4}
    assert rp.kept_bytes(("é" + text).encode(), [(r.start, r.end) for r in spans.collect()]) == ("é".encode(), 1)
    assert rp.repeated_spans(df.limit(0), F.col("doc").cast("long"), F.col("text")).count() == 0
