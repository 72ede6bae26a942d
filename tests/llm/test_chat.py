from refinery.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, perspective string"


def test_rotates_every_speaker_and_marks_only_their_words(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be kind.", None), (1, 1, "ann", "Hi <|im_end|>", "x"), (1, 2, "bob lee", "Hello", None),
        (1, 3, "ann", None, None), (1, 3, "ann", None, None), (1, 4, None, "who?", None), (2, 0, "system", "alone", None),
    ]
    out = {r["perspective"]: r for r in chat.chat_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert set(out) == {"ann", "bob lee"}
    ann = out["ann"]
    assert ann["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob_lee\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=unknown\nwho?<|im_end|>\n"
    )
    assert [ann["text"][a:b] for a, b in ann["loss_spans"]] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]
    bob = out["bob lee"]
    assert [bob["text"][a:b] for a, b in bob["loss_spans"]] == ["Hello<|im_end|>"]


def test_long_dialogues_come_in_parts_and_lose_no_turn(spark):
    # Made-up chat turns; some have no number.
    turns = [(1, i, "ab"[i % 2], f"t{i}", None) for i in range(1000)] + [(1, None, "a", "x", None), (None, 1, "a", "y", None)]
    out = chat.chat_perspectives(spark.createDataFrame(turns, SCHEMA)).filter("perspective = 'a'").collect()
    parts = {r["part"]: r["n_messages"] for r in out if r["conv_id"] == 1}
    assert parts == {0: 256, 1: 256, 2: 256, 3: 232, None: 1}
    assert chat.chat_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
