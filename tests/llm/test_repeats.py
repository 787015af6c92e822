"""Repeated passages and byte strings against brute force over every window."""

import random
import tracemalloc

import numpy as np
import pytest

from caseflow.llm import repeats
from caseflow.llm.repeated_bytes import remove_repeated_bytes
from caseflow.llm.repeated_passages import remove_repeated_passages


def covered(units, size):
    """Units covered by a window that also starts earlier, for (id, units) rows."""
    first = {}
    for i, u in sorted(((i, u) for i, u in units if i is not None), key=lambda x: x[0]):
        for k in range(len(u) - size + 1):
            w = tuple(u[k : k + size])
            first[w] = min(first.get(w, (i, k)), (i, k))
    out = []
    for i, u in units:
        gone = [False] * len(u)
        for k in range(len(u) - size + 1 if i is not None else 0):
            if first[tuple(u[k : k + size])] < (i, k):
                gone[k : k + size] = [True] * size
        out.append(gone)
    return out


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    vocab = ["ab", "é", "longer", "x", "word", "Zz", "seven", "of"]
    text = lambda n: " ".join(r.choice(vocab) for _ in range(n))
    shared, big = text(70), text(900)
    rows = [(i, text(r.randrange(150))) for i in range(40)]
    rows += [(40 + i, f"{text(r.randrange(30))}\t{shared}\n {text(r.randrange(30))}") for i in range(30)]
    rows += [(100 + i, big) for i in range(12)] + [(200, "a" * 1500), (201, "ab " * 400), (202, ""), (203, None), (204, " \n")]
    rows += [(205, big[:700] + "!" + big[700:]), (7, big), (205, big), (None, big), (206, "é" * 99 + " tail"), (207, "é" * 120)]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("bits", [16, 22])
def test_passages_match_brute_force(spark, rows, bits):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(df, size=20, sketch_bits=bits).collect()
    units = [(i, (t or "").split()) for i, t in rows]
    want = [(i, len(u), sum(g), " ".join(w for w, x in zip(u, g, strict=True) if not x))
            for (i, u), g in zip(units, covered(units, 20), strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_bytes_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_bytes(df, size=100, sketch_bits=20).collect()
    units = [(i, (t or "").encode()) for i, t in rows]
    want = []
    for (i, u), g in zip(units, covered(units, 100), strict=True):
        spans = sum(x and not y for x, y in zip(g, [False, *g], strict=False))
        want.append((i, len(u), sum(g), spans, bytes(b for b, x in zip(u, g, strict=True) if not x)))
    assert sorted(str((*r[:4], bytes(r[4]))) for r in got) == sorted(map(str, want))


def test_windows_settled_in_many_turns(spark, rows, monkeypatch):
    monkeypatch.setattr(repeats, "SETTLED_AT_ONCE", 2000)
    test_bytes_match_brute_force(spark, rows)
    test_passages_match_brute_force(spark, rows, 22)


def test_pieces_are_taken_with_little_more_memory_than_their_bytes():
    n, length = 4000, 2000
    data = np.arange(n * length, dtype=np.uint32).astype(np.uint8)
    pieces = repeats.Pieces(np.arange(n, dtype=np.uint64), np.arange(n), np.zeros(n, int), np.full(n, length), data)
    tracemalloc.start()
    taken = pieces.take(np.arange(n)[::-1])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (taken.data.reshape(n, length) == data.reshape(n, length)[::-1]).all()
    assert peak < 4 * len(data)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, n_words string")
    assert remove_repeated_passages(df).count() == 0
    assert remove_repeated_bytes(df).count() == 0
