"""The prefix tree against a tree built node by node, for parts of every size."""

import random

import pytest

from caseflow.llm.prefix_tree import build_prefix_tree, digest_ends

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(rows, ids):
    """Every node's figures, from plain dictionaries."""
    convs = {c: [] for c in ids if c is not None}
    for c, turn, role, text, _ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, children = {}, {}
    for c, turns in convs.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
            children.setdefault(path[:d], set())
            if d:
                children[path[: d - 1]].add(path[:d])
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(b[0] for b in below) if below else 1), saved + sum(b[1] for b in below)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *sums[n]) for n, m in members.items())


def got(tree):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens)
                  for r in tree.nodes.collect())


@pytest.fixture(scope="module")
def turns():
    """Chat turns made up for the test: copies, shared beginnings, one long chat, and one with a turn that many share."""
    r = random.Random(3)
    rows = []
    for c in range(60):
        rows += [(c, t, r.choice(["user", "bot"]), r.choice(["hi", "é", "", None]), "x") for t in range(r.randrange(1, 6))]
    rows += [(c, t, "user", "same", "x") for c in range(100, 130) for t in range(3)]
    rows += [(200, t, "user", str(t % 7), "x") for t in range(80)] + [(201, t, "user", str(t % 7), "x") for t in range(50)]
    rows += [(300 + c, t, "user", "first" if not t else str(c), "x") for c in range(40) for t in range(2)]
    rows += [(400, None, None, None, "x"), (400, 1, "user", "late", "x"), (None, 1, "user", "nobody", "x")]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("part_nodes", [1, 12, 4096])
def test_matches_a_tree_of_dictionaries(spark, turns, part_nodes):
    ids = [r[0] for r in turns] + [500, 501]
    df = spark.createDataFrame(turns, SCHEMA).repartition(3)
    tree = build_prefix_tree(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"), part_nodes)
    assert got(tree) == expected(turns, ids)


def test_no_conversations(spark):
    tree = build_prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.nodes.count() == 0 and digest_ends(tree.ends).count() == 0


def test_digest_of_ends(spark):
    import hashlib

    rows = [(c, 0, "user", "a", "") for c in (10, 9, 100)] + [(7, 0, "user", "b", "")]
    tree = build_prefix_tree(spark.createDataFrame(rows, SCHEMA))
    found = {r.ends_sha256 for r in digest_ends(tree.ends).collect()}
    assert found == {hashlib.sha256(x).hexdigest() for x in (b"9,10,100", b"7")}
