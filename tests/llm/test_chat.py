"""Chat formatting against a plain comparison of all conversations."""

import random

from kilowatch.llm.chat import format_chats

SCHEMA = "conv_id bigint, turn int, role string, text string, h1 string"


def test_maximal_conversations(spark):
    # Chat turns made up for the test.
    rng = random.Random(3)
    logs = {}
    for i in range(120):
        start = list(logs[rng.choice(list(logs))]) if logs and rng.random() < 0.7 else []
        more = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "yes", "no", ""])) for _ in range(rng.randrange(3))]
        logs[i] = tuple(start[:rng.randrange(5)] + more) or (("user", "hi"),)
    rows = [(i, t, role, text, "x") for i, log in logs.items() for t, (role, text) in enumerate(log)]
    got = {r.conv_id: (r.n_turns, r.n_logs, r.text)
           for r in format_chats(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()}
    want = {}
    for i, log in logs.items():
        if any(len(o) > len(log) and o[:len(log)] == log for o in logs.values()):
            continue
        same = [j for j, o in logs.items() if o == log]
        if i == min(same):
            want[i] = (len(log), len(same), "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in log))
    assert got == want


def test_nulls_and_empty_table(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
    # A null text is not the same turn as an empty one.
    rows = [(1, 0, "user", None, ""), (2, 0, "user", "", ""), (2, 1, None, "b", ""),
            (None, None, "user", "c", ""), (None, 1, "user", "d", ""), (None, None, "user", "c", "")]
    got = [tuple(r) for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == [
        (1, 1, 1, "<|user|>\n<|end|>\n"), (2, 2, 1, "<|user|>\n<|end|>\n<|unknown|>\nb<|end|>\n"),
        (None, 1, 1, "<|user|>\nd<|end|>\n"), (None, 1, 2, "<|user|>\nc<|end|>\n")]
