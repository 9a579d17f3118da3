import hashlib
import json
import random

from logloom.llm import chat_formatting as chat
from logloom.llm.chat_digests import conversation_digests

#: Made-up texts that imitate the template.
TRICKY = ["", "</turn>\n", "<turn user>\n", "\\", "<\\turn", "\\</turn>\\", "a > b", "<turn", r"\### Assistant: </turn> ok"]


def test_rendered_turns_are_read_back():
    draws = random.Random(1)
    texts = TRICKY + ["".join(draws.choices(["<", "/", "turn", ">", "\\", "\n", "x"], k=9)) for _ in range(3000)]
    for text in texts:
        piece, start, length = chat.render("assistant", text)
        assert chat.parse(piece) == ("assistant", text)
        assert chat.unescape(piece[start : start + length]) == text
        assert piece.count("<turn") == piece.count("</turn") == 1
        assert chat.parse(chat.render(text, "x")[0]) == (text, "x")


def test_layouts_give_the_same_turns(spark):
    turns = [("user", "hi"), ("assistant", "ho")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": r, "value": t} for r, t in [("human", "hi"), ("gpt", "ho")]], "id": 7},
        {"instruction": "hi", "output": "ho"},
        {"instruction": "hi", "input": "", "output": "ho"},
        {"prompt": "hi", "completion": "ho", "source": {"name": "made-up"}},
        {"question": "hi", "answer": "ho"},
    ]
    odd = ["", None, "[]", "{", '{"other": 1}', '{"messages[].role": "user", "messages[].content": "x"}']
    odd += [json.dumps({"messages": [{"role": "user", "content": "x"}, item]}) for item in (None, "plain")]
    rows = [(k, 0, json.dumps(r), "x") for k, r in enumerate(records)] + [(100 + k, 0, r, "x") for k, r in enumerate(odd)]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id long, position long, record string, layout string")).collect()
    for k in range(len(records)):
        assert [chat.parse(r.formatted) for r in sorted((r for r in out if r.conv_id == k), key=lambda r: r.item)] == turns
    assert [(r.layout, r.formatted) for r in out if r.conv_id >= 100] == [(None, None)] * 8


def test_half_characters_and_own_role_names(spark):
    # A made-up record whose last emoji was cut in half.
    rows = [(1, 0, '{"prompt": "a \\ud83d", "completion": "\\ud83d\\ude00"}'), (2, 0, '{"role": "human", "text": "x"}')]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id long, position long, record string")).collect()
    assert [chat.parse(r.formatted) for r in out] == [("user", "a \ufffd"), ("assistant", "😀"), ("human", "x")]


def test_digests_of_odd_turns(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(TRICKY)]
    rows += [(2, 0, None, None), (2, None, "user", "first"), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"), (None, 0, "user", "é")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in conversation_digests(chat.format_chats(chat.turn_records(data))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    said = "".join(TRICKY[1::2])
    assert got[1].turns_sha256 == digest("".join(f"{r}\n{t}\n" for _, _, r, t in rows[: len(TRICKY)]))
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (len(TRICKY), len(said), digest(said))
    assert got[2].turns_sha256 == digest("user\nfirst\n\n\nassistant\na\nassistant\na\n") and got[None].n_turns == 1


def test_empty_table(spark):
    data = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(chat.format_chats(chat.turn_records(data))).collect() == []
