"""The trie of how conversations begin, against a plain version on made-up conversations."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from playlytics.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, place int, node string"
FORKS = "conv_id long, base_id long, head int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _brute(turns, forks):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [row[2:] for row in sorted(rows)] for conv, rows in own.items()}
    rebuilt = {conv: tuple(rows) for conv, rows in own.items()}
    for conv, base, head in forks:
        if conv in own:
            rebuilt[conv] = tuple(own.get(base, [])[:head] + own[conv][head:])
    members = defaultdict(list)
    for conv, rows in rebuilt.items():
        for depth in range(len(rows) + 1):
            members[rows[:depth]].append(conv)
    found = []
    for node, convs in members.items():
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        leaves = [other for other in under if not any(o[:-1] == other for o in under if o)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in under if other)
        ends = ",".join(str(conv) for conv in sorted(convs) if len(rebuilt[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(ends.encode()).hexdigest()
        found.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(found, key=str)


def _found(spark, turns, forks):
    rows = spark.createDataFrame(turns, TURNS).repartition(5)
    return sorted((tuple(r[c] for c in COLUMNS) for r in prefix_trie(rows, spark.createDataFrame(forks, FORKS)).collect()), key=str)


@pytest.fixture
def many_tasks(spark):
    """Small tables keep all their partitions, so that a conversation lies in several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_trie_equals_brute_force(spark, many_tasks):
    pick = random.Random(4)
    turns = []
    for conv in range(60):
        for turn in range(pick.choice([1, 2, 3, 5, 12])):
            text = pick.choice(["é", "yes", "no", None, "", "a longer answer " * 30])
            turns.append((conv * 3, pick.choice([None, turn, turn, turn]), pick.choice(["user", "assistant", None]), text, 1, "n"))
    turns += [(7, k, "user", f"turn {k % 40}", 1, "n") for k in range(300)]
    turns += [(8, k, "user", f"turn {k % 40}", 1, "n") for k in range(280)]
    turns += [(None, 1, "user", "of no conversation", 1, "n"), turns[3], turns[3]]
    forks = [(conv * 3, pick.choice([conv, conv * 3, 7, 999, 30]), pick.randint(0, 14)) for conv in range(50)]
    assert _found(spark, turns, forks) == _brute(turns, forks)


def test_forks_without_turns_and_no_conversations(spark):
    turns = [(6, 0, "user", "hi", 1, "n"), (7, 0, "user", "hi", 1, "n")]
    forks = [(6, 5, 3), (7, 5, 0)]
    assert _found(spark, turns, forks) == _brute(turns, forks)
    assert _found(spark, [], []) == []
