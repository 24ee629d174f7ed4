"""The conversation trie against a dictionary of all prefixes (all turns are made up)."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from bracketry.llm import conversation_trie as ct

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(turns, conversations=()):
    paths = {c: [] for c in conversations}
    for conv, turn, role, text in turns:
        if conv is not None:
            paths.setdefault(conv, []).append((turn is not None, turn, role or "", text or ""))
    paths = {c: tuple(s[2:] for s in sorted(p)) for c, p in paths.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, turns, conversations=()):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint") if conversations else None
    df = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "1 as path", "'x' as part")
    assert sorted(map(tuple, ct.conversation_trie(df, ids).collect()), key=str) == expected(turns, conversations)


@pytest.mark.parametrize("task_turns", [5, 60, 2000])
def test_random_conversations(spark, monkeypatch, task_turns):
    monkeypatch.setattr(ct, "TASK_TURNS", task_turns)
    rnd = random.Random(task_turns)
    turns = []
    for conv in range(-20, 180):
        for turn in range(rnd.randrange(6)):
            turns.append((conv, turn, rnd.choice(["user", None]), rnd.choice(["a b c", "a", None, "ü \x0b b"])))
    turns += [(conv, turn, "user", "the same") for conv in range(200, 300) for turn in range(3)]  # a hot conversation
    check(spark, turns, list(range(-20, 320)))


def test_odd_rows(spark):
    check(spark, [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, 5, "", ""), (2, 3, "user", ""), (None, 1, "user", "lost"), (3, 1, "user", "x" * 9999)])
    assert ct.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
