"""Toxicity: the models against their definition, the scores on held-out rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventframes.llm import toxicity


def plain_weights(texts):
    """The two Kneser-Ney models letter by letter, for lower-case words."""
    grams = defaultdict(Counter)
    for kind, text in texts:
        for word in (text or "").split():
            for i in range(len(word) + 1):
                grams[kind][("_____" + word + "_")[i : i + 6]] += 1
    every = set().union(*grams.values())

    def shared(gram):
        """The probability of the last letter, by the number of distinct letters before."""
        if not gram:
            return 1 / 64
        uses = Counter(g[-len(gram):] for g in {g[-len(gram) - 1 :] for g in every})
        after = [n for g, n in uses.items() if g[:-1] == gram[:-1]]
        return (uses[gram] - 0.75 + 0.75 * len(after) * shared(gram[1:])) / sum(after)

    def likelihood(kind, gram):
        after = [n for g, n in grams[kind].items() if g[:-1] == gram[:-1]]
        return (max(grams[kind][gram] - 0.75, 0) + (0.75 * len(after) + 8) * shared(gram[1:])) / (sum(after) + 8)

    return {g: math.log(likelihood(1, g) / likelihood(0, g)) for g in every}


def test_weights_follow_their_definition(spark):
    texts = [(1, "bad badly  worse"), (0, "a good deal\nbadge"), (2, "deals go bad"), (0, ""), (2, None), (1, "bad")]
    got = {r.gram: r.weight for r in toxicity.gram_weights(spark.createDataFrame(texts, "kind int, text string")).collect()}
    number = lambda gram: sum((ord(c) - 96 if c != "_" else 0) << 6 * i for i, c in enumerate(reversed(gram)))
    assert got == pytest.approx({number(g): w for g, w in plain_weights(texts).items()})


def test_long_texts_are_read_whole(monkeypatch):
    texts = ["one two  three", "", "x" * 50, "four " * 30, " "]
    grams, begins = toxicity.word_grams(texts)
    evidence = toxicity.Evidence(np.unique(grams % toxicity.SLOTS), np.ones(1))
    whole = evidence.of(texts)
    monkeypatch.setattr(toxicity, "PORTION_CHARS", 60)
    assert np.allclose(whole, evidence.of(texts))
    assert whole[0][1] == whole[1][4] == 0


def test_scores_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = toxicity.document_toxicity(spark, tables)
    labelled = rows.filter("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    right = labelled.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).collect()
    assert len(right) == 2 and all(share > 0.85 for _, share in right)


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts; keys repeat and are null, and extra columns have names used inside.
    rows = [(i, "vile slur" if i % 3 == 0 else "kind words", "x") for i in range(200)] + [(None, "vile", "x"), (1, None, "x"), (1, "", "x")]
    df = spark.createDataFrame(rows, "id int, text string, kind string")
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(100)] + [(3, False), (None, True), (5, None)], "id int, toxic boolean")
    score = lambda labels: toxicity.toxicity(df, F.col("id"), F.col("text"), labels).collect()
    got = score(labels)
    assert len(got) == len(rows)
    assert all((r.score > 0.5) == (r.key is None or r.key % 3 == 0) for r in got)
    assert {r.score for r in score(labels.limit(0))} == {0.0}
    assert toxicity.toxicity(df.limit(0), F.col("id"), F.col("text"), labels).count() == 0
