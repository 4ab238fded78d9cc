"""The tree of shared beginnings against a plain one; all conversations are made up for the tests."""

import hashlib
import random

import pytest

from logpulse.llm import prefix_tree as P


def expected(rows, more=()):
    convs = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()} | {c: () for c in more if c not in convs}
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        kids = children.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[k][0] for k in kids) or 1, own + sum(below[k][1] for k in kids))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), *below[n],
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if len(convs[c]) == len(n)))).encode()).hexdigest()) for n, m in members.items())


def made_up():
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "bot", None]), rng.choice(["a", "é", "", None, "hello there"])) for c in range(120) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "always the same") for c in range(200, 260) for t in range(3)]
    # A very long conversation with branches off its turns, and turns without a number.
    rows += [(300, t, "user", str(t)) for t in range(90)] + [(c, t, "user", str(t)) for c in range(301, 340) for t in range(2 * (c - 300))]
    return rows + [(c, None, "user", x) for c in (7, 8, 400) for x in "ba"] + [(None, 0, "user", "x")] + rows[:5]


@pytest.mark.parametrize("short_list,spread", [(1_000_000, False), (1_000_000, True), (0, True)])
def test_tree_equals_a_plain_one(spark, monkeypatch, short_list, spread):
    monkeypatch.setattr(P, "SHORT_LIST", short_list)
    monkeypatch.setattr(P, "TURN_CHUNK", 16 if spread else 1024)
    rows = made_up()
    turns = spark.createDataFrame([(*r, "other", 1) for r in rows], "conv_id long, turn int, role string, text string, id string, depth int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(not spread).lower())
    try:
        got = P.prefix_tree(turns, spark.createDataFrame([(5,), (900,), (None,)], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == expected(rows, (5, 900))


def test_ids_of_a_common_conversation_are_joined_in_order(spark):
    turns = spark.range(30_000).selectExpr("(id * 7919) % 30000 as conv_id", "0 as turn", "'user' as role", "'hi' as text")
    root, node = P.prefix_tree(turns).orderBy("depth").collect()
    assert (root.n_leaves, root.saved_tokens, node.n_convs, node.saved_tokens) == (1, 2 * 29_999, 30_000, 2 * 29_999)
    assert node.ends_sha256 == hashlib.sha256(",".join(map(str, range(30_000))).encode()).hexdigest()


def test_empty_table(spark):
    assert P.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
