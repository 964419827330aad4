import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from eventframes.llm.quality import document_quality, judged, text_counts

SPACE = " \t-\r"


def plain_counts(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


SHOWN = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab \n\t\x0b\x1c\u0085|😀", max_size=80), min_size=1, max_size=40))
def test_counts_follow_their_definitions(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: tuple(r.counts[c] for c in SHOWN) for r in text_counts(df).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_real_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    right = total = 0
    for r in document_quality(spark, odd).collect():
        counts = plain_counts(texts[r.doc_id])
        assert tuple(r[c] for c in SHOWN) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)
        if r.doc_id in good and not r.base_failed:
            total, right = total + 1, right + (r.kept == bool(good[r.doc_id]))
    assert right >= 0.97 * total


def test_odd_rows_and_empty_tables(spark):
    # Texts made up for the test; extra columns share names used inside.
    prose = "This is a text that reads like any other, and it has the words for it."
    rows = [(1, None, "x", 1), (2, prose, "x", 1), (2, prose, "x", 1), (3, prose.upper().replace(" ", "!! "), "x", 1), (4, "a " * 200_000, "x", 1)]
    df = spark.createDataFrame(rows, "id int, text string, words string, n_words int")
    got = judged(text_counts(df))
    assert sorted((r.id, r.words, r.n_words, r.kept) for r in got.collect()) == [
        (1, "x", 1, False), (2, "x", 1, True), (2, "x", 1, True), (3, "x", 1, False), (4, "x", 1, False)]
    assert judged(text_counts(df.limit(0))).count() == 0
