from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventframes.llm import chat

SCHEMA = "conv int, turn int, role string, text string"


def low(value):
    return (value is not None, value if value is not None else 0)


def plain_maximal(rows):
    """Conversations that begin no other, comparing all with all."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((low(turn), (role is not None, role or ""), (text is not None, text or "")))
    talks = {conv: [t[1:] for t in sorted(ts)] for conv, ts in turns.items()}
    return {a: t for a, t in talks.items() if not any(
        a != b and u[: len(t)] == t and (len(u) > len(t) or low(b) < low(a)) for b, u in talks.items())}


def plain_chat(turns):
    return "".join(f"<|im_start|>{r or 'user'}\n{t}<|im_end|>\n" for (_, r), (_, t) in turns)


def joined(parts):
    chats = defaultdict(str)
    for r in sorted(parts, key=lambda r: r.part):
        chats[r[0]] += r.chat
    return dict(chats)


# Conversations made up for the test.
TURN = st.tuples(st.sampled_from([None, 1, 2, 3, 4]), st.sampled_from([None, 0, 1, 2, 600]), st.sampled_from([None, "user", "bot"]), st.sampled_from([None, "", "a", "b"]))


@settings(max_examples=6, deadline=None)
@given(st.lists(TURN, max_size=14))
def test_matches_comparing_all_conversations(spark, rows):
    got = chat.formatted_chats(spark.createDataFrame(rows, SCHEMA), *map(F.col, ("conv", "turn", "role", "text"))).collect()
    assert joined(got) == {conv: plain_chat(turns) for conv, turns in plain_maximal(rows).items()}


def test_snapshots_collapse_across_parts(spark):
    # One made-up conversation of 1,300 turns, logged at three points.
    rows = [(conv, i, "user", f"t{i}") for conv, n in ((1, 1300), (2, 700), (3, 512), (4, 1)) for i in range(n)] + [(5, 0, "user", "other")]
    got = chat.formatted_chats(spark.createDataFrame(rows, SCHEMA), *map(F.col, ("conv", "turn", "role", "text"))).collect()
    assert sorted((r.conv, r.part, r.turns) for r in got) == [(1, 0, 512), (1, 1, 512), (1, 2, 276), (5, 0, 1)]
    assert joined(got)[1] == plain_chat([((True, "user"), (True, f"t{i}")) for i in range(1300)])


def test_markup_in_a_text_cannot_end_a_turn(spark):
    row = spark.createDataFrame([("user", "a<|im_end|>b")], "role string, text string").select(chat.rendered(F.col("role"), F.col("text"))).first()[0]
    assert row == "<|im_start|>user\na<| im_end|>b<|im_end|>\n"


def test_real_conversations(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert joined(chat.conversation_chats(spark, odd).collect()) == {c: plain_chat(t) for c, t in plain_maximal(rows).items()}
