import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventframes.llm import packing
from eventframes.llm.packing import Mixture, document_sequences, packed
from eventframes.llm.tokens import WordIds, vocabulary

SIGNS = "aZ é'sİΣσΐ é\t\n\u0085\x1c  ٣9½.,!|<>中가가ß😀"


@pytest.fixture(scope="module")
def words():
    return WordIds(vocabulary("word_bpe_49k.json"))


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=SIGNS, max_size=30) | st.text(max_size=20))
def test_word_ids_equal_the_tokenizers(words, text):
    wanted = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text), "<u2").tolist() == wanted


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 9), st.integers(1, 300), min_size=1, max_size=6), st.sampled_from([1, 8, 50]), st.randoms())
def test_every_token_has_one_place_and_sequences_are_full(sizes, length, random):
    mixture, places = Mixture(sizes, length), defaultdict(list)
    for queue, size in sizes.items():
        start = 0
        while start < size:  # rows of any length
            end = min(size, start + random.randint(1, 120))
            at = start
            for low, n, sequence, offset in mixture.pieces(queue, start, end):
                assert low == at and n > 0
                places[sequence].append((offset, n))
                at += n
            start = end
            assert at == end
    total = sum(sizes.values())
    assert sorted(places) == list(range(len(places)))
    for sequence, pieces in places.items():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at == length if sequence < total // length else at & at - 1 == 0


def test_sequences_have_the_corpus_mixture():
    sizes = {0: 700_000, 1: 200_000, 2: 90_000, 3: 10_000}
    mixture, length = Mixture(sizes, 1000), 1000
    held = defaultdict(Counter)
    for queue, size in sizes.items():
        for start in range(0, size, 5000):
            for _, n, sequence, _ in mixture.pieces(queue, start, start + 5000):
                held[sequence][queue] += n
    for counts in held.values():
        assert all(abs(counts[q] - length * sizes[q] / 1_000_000) <= len(sizes) for q in sizes)


def test_a_rare_source_takes_no_table_of_all_rounds():
    sizes = {0: 6_000_000_000, 1: 300} | {q: 1_000_000 for q in range(2, 60)}
    mixture = Mixture(sizes, 2048)
    tracemalloc.start()
    pieces = list(mixture.pieces(1, 0, 300))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(n for _, n, _, _ in pieces) == 300 and peak < 1_000_000
    # Its tokens are spread over the whole corpus.
    tenths = Counter(sequence * 10 // (mixture.rounds + 1) for _, _, sequence, _ in pieces)
    assert len(tenths) == 10 and max(tenths.values()) < 45


def test_documents_are_packed_whole(spark, odd):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    docs = {r.doc_id: (r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    pieces = defaultdict(list)
    for r in document_sequences(spark, odd).collect():
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(docs)
    for doc_id, text in docs.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 1], 0
        for p in sorted(pieces[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : at], "<u4").tobytes())
        assert at == len(ids)


def test_odd_rows_and_empty_tables(spark):
    # Rows made up for the test: repeated, without ids, without a source.
    ids = np.arange(5, dtype="<u2").tobytes()
    rows = [(1, "a", ids, "x"), (1, "a", ids, "x"), (None, None, ids, "x"), (3, "b", b"", "x"), (4, "b", None, "x")]
    df = spark.createDataFrame(rows, "id int, source string, ids binary, start string")
    got = packed(df, "ids", F.col("source"), F.col("id"), 4).groupBy("row.id").agg(F.sum("length").alias("n")).collect()
    assert {r.id: r.n for r in got} == {1: 10, None: 5}
    assert packed(df.limit(0), "ids", F.col("source"), F.col("id")).count() == 0


def test_words_are_remembered_without_capitals_and_marks():
    words = WordIds(vocabulary("word_bpe_49k.json"))
    assert words.encode("Plain words, PLAIN words. plain\nWords!") == words.whole("Plain words, PLAIN words. plain\nWords!")
    assert {"plain", "words"} <= set(words) and not {"Plain", "PLAIN", "words,", "words."} & set(words)


def test_a_tokens_round_is_found_from_nearby(monkeypatch):
    mixture, sums = Mixture({q: 1_000_000 + q for q in range(20)}, 2048), []
    plain = packing._floor_sum
    monkeypatch.setattr(packing, "_floor_sum", lambda *args: sums.append(args) or plain(*args))
    assert sum(size for _, size, _, _ in mixture.pieces(7, 500_000, 501_000)) == 1000
    assert len(sums) <= 4
