"""The conversation tree against one built turn by turn, on small conversations made up for these tests."""

import hashlib
import random
from collections import defaultdict

from cityzones.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, owner string"


def brute_force(turns, ids=()):
    own = {c: [] for c in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            own.setdefault(conv_id, []).append((role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, path in sorted(own.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].add(conv_id)
        ends[tuple(path)].append(conv_id)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    rows = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        rows[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), children[path], sum(not children[p] for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest() if path in ends else None)
    return rows


def found(spark, turns, ids=None, band=3):
    given = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)
    paths = tree.conversation_paths(given, ids and spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    digests = tree.end_digests(tree.conversation_ends(paths))
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                         r["saved_tokens"], r["ends_sha256"])
            for r in tree.tree_nodes(paths, band).join(digests, ["conv_id", "depth"], "left").collect()}


def test_equals_a_tree_built_turn_by_turn(spark):
    draw = random.Random(3)
    turns = []
    for conv_id in range(60):
        depth = draw.choice([1, 2, 5, 11, 30])
        turns += [(conv_id, t, "user" if t % 2 else None, draw.choice(["a b", "a  b c"]) if t < 4 else f"same {t}")
                  for t in range(depth)]
    draw.shuffle(turns)
    assert found(spark, turns) == brute_force(turns)


def test_odd_rows(spark):
    turns = [(7, None, None, None), (7, 1, "a", "x y"), (-3, 5, "", ""), (-3, 6, "a", "x y"), (None, 1, "a", "lost"),
             (4, 1, "a", "b"), (5, 1, "ab", ""), (6, 1, "a", "b"), (6, 2, "a", "w " * 100_000)]
    ids = [2, 4, 5000]
    assert found(spark, turns, ids) == brute_force(turns, ids)


def test_a_repeated_row_is_a_turn_of_its_own(spark):
    turns = [(1, 1, "a", "x"), (1, 1, "a", "x"), (2, 1, "a", "x")]
    assert found(spark, turns) == brute_force(turns)


def test_no_conversations(spark):
    assert found(spark, []) == {}
