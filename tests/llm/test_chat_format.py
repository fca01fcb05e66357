from __future__ import annotations

from orderlens.llm.chat_format import chat_examples, read_examples

SCHEMA = "conv_id long, turn long, role string, text string, example string, loss string"


def test_round_trip_and_loss(spark):
    # Made-up chat turns; some texts hold the format's own control strings, escaped or not.
    chats = {
        1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello <|end|>"), ("user", "<|turn|>assistant<|text|>"), ("assistant", "<\\|end|><\\\\|x <|")],
        2: [("user", "no reply")],
        3: [("assistant", ""), ("assistant", "two\nlines"), ("user", "bye")],
        4: [(None, None), ("user", "x"), ("user", "x")],
        None: [("assistant", "é€😀")],
        -1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    }
    rows = [(c, i, r, t, "e", "l") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    examples = chat_examples(spark.createDataFrame(rows[::-1], SCHEMA))
    for r in examples.collect():
        assert r.text[r.loss_start + r.loss_chars :] == "<|end|>"
    counts = {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()}
    assert counts == {1: 2, 2: 1, 3: 3, 4: 1, None: 1, -1: 1}
    got = {r.conv_id: r for r in read_examples(examples).collect()}
    for c, turns in chats.items():
        assert [(t.role, t.text) for t in got[c].turns] == [(r or "", t or "") for r, t in turns]
        assert got[c].loss == "".join(t for r, t in turns if r == "assistant")


def test_no_conversations(spark):
    assert read_examples(chat_examples(spark.createDataFrame([], SCHEMA))).count() == 0
