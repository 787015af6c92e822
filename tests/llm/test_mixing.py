import numpy as np

from caseflow.llm.mixing import mix_sources, mixing_shares, split_quotas, targets


def test_targets_share_the_excess():
    assert targets([100, 100, 100], [3, 1, 2], 450, 2).tolist() == [200, 250 / 3, 500 / 3]
    assert targets([10, 10], [1, 1], 1000, 2).tolist() == [20, 20]
    assert targets([0, 10], [1, 1], 15, 2).tolist() == [0, 15]


def test_quotas_are_exact():
    quotas = np.array([5, 0, 17, 31])
    split = split_quotas(quotas, 7, np.random.default_rng(1))
    assert (split.sum(0) == quotas).all() and np.ptp(split.sum(1)) <= 1 and (split >= 0).all()


def test_sources_come_near_their_targets(spark):
    rows = [(i, ["b", "a", None, "z"][i % 4] if i % 3 else "hot", "w " * (i % 23)) for i in range(4000)] + [(None, "a", None), (7, "é", "x y"), (7, "é", "x y")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    got = mixing_shares(df, (3, 1, 2))
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing_shares(df.repartition(7), (3, 1, 2)).collect()))
    by = {}
    for r in got.collect():
        assert r.taken in (0, r.size, 2 * r.size)
        size, taken = by.get((r.source_size, r.target), (0, 0))
        by[r.source_size, r.target] = size + r.size, taken + r.taken
    assert len(by) == 6
    for (source_size, target), (size, taken) in by.items():
        assert size == source_size and abs(taken - target) <= max(4, 0.02 * target)
    mixed = mix_sources(df, (3, 1, 2), shards=5)
    assert mixed.columns == df.columns and mixed.rdd.getNumPartitions() == 5
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(t for _, t in by.values())
    assert mixing_shares(df.limit(0), (3, 1, 2)).count() == 0 and mix_sources(df.limit(0), (1,)).count() == 0


def test_every_partition_is_one_shard_with_its_quota(spark):
    rows = [(i, "ab"[i % 2], "w", "kept", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, _shard string, _size long")
    mixed = mix_sources(df, (3, 1), total_share=1.0, shards=9)
    held = mixed.rdd.mapPartitions(lambda part: [[(r.source, r.doc_id, r["_shard"], r["_size"]) for r in part]]).collect()
    assert len(held) == 9 and all(x == "kept" and i == size for part in held for _, i, x, size in part)
    # Shards draw equal numbers of blocks of one or two dozen rows, so they are about equally large.
    sizes = [len(part) for part in held]
    assert sum(sizes) == mixed.count() and min(sizes) > 0.7 * 6000 / 9 and max(sizes) < 1.3 * 6000 / 9


def test_shares_are_those_of_the_mix(spark):
    rows = [(i, "abc"[i % 3], "w " * (i % 3 * 5)) for i in range(3000)]  # source a has no words, yet takes the first weight
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = {}
    for r in mixing_shares(df, (3, 1, 2)).collect():
        taken["abc"[r.doc_id % 3]] = taken.get("abc"[r.doc_id % 3], 0) + r.taken
    mixed = dict.fromkeys("abc", 0)
    for r in mix_sources(df, (3, 1, 2)).collect():
        mixed[r.source] += len(r.text.split())
    assert taken == mixed and taken["b"] < taken["c"]
