"""Reject documents that don't read like prose.

A table of thresholds on ratios of a text's counts is compiled into one
projection; everything is evaluated by built-in SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.sources.tables import load

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Words in a window, when looking for repeated passages in a text.
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from had has have he his i in is it not of on or she that the their they this to was were
when which with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen einer es für im ist mit nach nicht noch sich
sie sind so über um und von vor war werden wie wird zu zum zur
au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ou par pas pour qui que sa se son
sur un une vous
al como con del el ella en entre era es esta este están fue ha la las lo los más me no para pero por que se sin su sus
también un una uno y ya
""".split()


class Threshold(NamedTuple):
    """Bounds on ``count`` divided by ``per``; None leaves a side open.

    ``slack`` is how many more or fewer a short text may have."""

    count: str
    per: str
    least: float | None
    most: float | None
    slack: int = 0


THRESHOLDS = (
    Threshold("word_chars", "n_words", 2.0, 15.0),
    Threshold("n_symbols", "n_words", None, 0.25),
    Threshold("n_marks", "n_words", None, 0.25),
    Threshold("n_stop_words", "n_words", 0.06, None, slack=2),
    Threshold("n_dup_lines", "n_lines", None, 0.5),
    Threshold("n_cut_lines", "n_lines", None, 0.5),
)


def passes(thresholds: tuple[Threshold, ...], counts: dict[str, Column]) -> Column:
    """One condition that holds where every ratio is within its bounds.

    Bounds are compared as products, so a count of zero below the line
    passes only when the count above it allows it."""
    verdict = F.lit(True)
    for count, per, least, most, slack in thresholds:
        if least is not None:
            verdict = verdict & (counts[count] + slack >= least * counts[per])
        if most is not None:
            verdict = verdict & (counts[count] - slack <= most * counts[per])
    return verdict


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace column ``text`` by a struct ``counts`` of what the thresholds
    use; all other columns stay.  A null text counts as empty.

    Words are runs of anything but ASCII white space, and lines without a
    word are not counted.  ``n_repeat_words`` is the number of words in
    five-word windows found at least twice, the first included; windows are
    compared by 64-bit hash.  A column named counts is replaced."""
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() not in (text.lower(), "counts")]
    rows = df.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = rows.select(
        "row", "text",
        F.array_remove(F.split("text", f"[{SPACE}]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    )
    word = lambda i: F.get("words", i)
    n_windows = F.size("words") - (WINDOW - 1)
    hashed = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^!?]+", "")).cast("long").alias("n_marks"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *(s.capitalize() for s in STOP_WORDS)))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_cut_lines"),
        F.when(n_windows > 0, F.transform(F.sequence(F.lit(0), n_windows - 1), lambda i: F.xxhash64(*[word(i + k) for k in range(WINDOW)]))).alias("windows"),
    )
    counted = [c for c in hashed.columns if c not in ("row", "windows")]
    # Only texts with a repeated window are sorted: equal windows become
    # neighbours, and each start adds the words up to the next start.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select(
        "row", *counted,
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("windows"),
    )
    near = lambda k: F.get("windows", k)["h"]
    starts = ordered.select(
        "row", *counted,
        F.sort_array(F.transform(
            F.filter("windows", lambda w, k: F.coalesce(w["h"] == near(k + 1), F.lit(False)) | ((k > 0) & F.coalesce(w["h"] == near(F.greatest(k - 1, F.lit(0))), F.lit(False)))),
            lambda w: w["i"],
        )).alias("starts"),
    )
    step = F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.get("starts", k + 1) - s))
    covered = F.coalesce(F.aggregate(step, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
    counts = F.struct(*counted, covered.alias("n_repeat_words")).alias("counts")
    # Observed so that filters on the counts aren't rewritten into copies of
    # the expressions above, which would be evaluated for every word.
    return starts.select("row.*", counts).drop("_").observe(f"texts_{uuid4().hex}", F.count(F.lit(1)).alias("texts"))


def judged(df: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that have ``counts``.

    Texts of under ten words, or with over a fifth of their words in repeated
    windows, fail whatever the thresholds say."""
    counts = {name: F.col(f"counts.{name}") for name in df.schema["counts"].dataType.names}
    failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
    return df.withColumns({"base_failed": failed, "kept": ~failed & passes(thresholds, counts)})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and verdict of every document."""
    rows = judged(text_counts(load(spark, data_dir, "documents").select("doc_id", "text")))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *[F.col(f"counts.{c}").alias(c) for c in shown], "base_failed", "kept")
