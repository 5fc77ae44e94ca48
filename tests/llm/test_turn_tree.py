"""The tree of conversation beginnings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from chorus.llm import turn_tree

SCHEMA = "conv_id long, turn int, role string, text string, key string"


def brute_force(conversations):
    """Nodes by their turns, from ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        listed = ",".join(map(str, sorted(ends[node])))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     sum(not children[n] for n in below), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return rows


def made_conversations():
    """Turns made up for this test: a very common first turn, many equal conversations, some within others."""
    draw, found = random.Random(4), {}
    words = ["hi", "hello", None, "", "é" * 9, "a long answer " * 30]
    for i in range(400):
        turns = [("user", "hi")] if i % 3 else []
        turns += [(draw.choice(["user", "assistant", None]), draw.choice(words)) for _ in range(draw.choice([0, 0, 1, 2, 3, 7]))]
        found[i * 7] = [("user", "hi"), ("assistant", "hello")] if i % 4 == 0 else turns
    found[5] = [("user", f"turn {i}") for i in range(300)]
    return found


def test_nodes_equal_those_built_turn_by_turn(spark):
    made = made_conversations()
    rows = [(c, t if t else None, role, text, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = [tuple(r) for r in turn_tree.prefix_tree(turns, ids).collect()]
    key = lambda r: [(x is not None, x) for x in r]
    assert sorted(found, key=key) == sorted(brute_force(made), key=key)
    assert turn_tree.prefix_tree(turns.where("false")).count() == 0


def test_blocks_add_up_wherever_they_are_cut():
    draw = random.Random(8)
    keys = sorted({b"".join(bytes([draw.randrange(3)] * 15 + [1]) for _ in range(draw.randrange(6))) for _ in range(200)})
    rows = lambda a, b: turn_tree.block_nodes(keys[a:b], list(range(a, b)), [1] * (b - a), [""] * (b - a),
                                              keys[a - 1] if a else None, keys[b] if b < len(keys) else None)
    whole = rows(0, len(keys))
    for size in (1, 2, 7, 50):
        parts = [row for a in range(0, len(keys), size) for row in rows(a, min(a + size, len(keys)))]
        merged = defaultdict(lambda: [0] * 4)
        for number, row in enumerate(parts):
            merged[row[0] or number] = [x + y for x, y in zip(merged[row[0] or number], row[5:9])]
        assert sorted(merged.values()) == sorted(row[5:9] for row in whole)


def test_tree_holds_keys_in_every_layout():
    draw = random.Random(2)
    keys = list({bytes(draw.randrange(256) for _ in range(draw.randrange(4))) for _ in range(3000)} | {b"", b"\x00" * 500})
    tree = turn_tree.RadixTree()
    for value, key in enumerate(keys):
        tree.insert(key, value)
    paths, found = [], {}
    for node, _, above in tree.walk():
        paths.append((paths[above] if above >= 0 else b"") + node.path)
        if node.value is not None:
            found[paths[-1]] = node.value
    assert found == {key: value for value, key in enumerate(keys)}
