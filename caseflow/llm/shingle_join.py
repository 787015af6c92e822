"""Exact Jaccard self-join on word shingles, through partitions of the shingle universe.

Sets of similar size share a partition of all possible shingles into segments. Two sets that differ in few shingles
agree in some segment, or differ there by one shingle: with a difference of at most H and segments that allow 0 or 1
differences, H + 1 units (one for an equal segment, one more for a segment with a shingle less) cannot all be missed.
Every set is indexed by the content of its segments, and for some segments also by the content less one shingle; the
larger set of a pair looks up its H + 1 cheapest units. A unit's cost is how common its rarest shingle is, from counts
over all documents, so segments made of boilerplate are looked up last. Candidates are verified on the full sets.

Where many sets share a segment, each is compared with one of them only. Those that this leaves in different components
must also agree in a second unit to be compared: one of their rarest shingles, of which similar sets share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.text_arrays import LOWER_CODES, find_words, grouped, mixed, packed, text_chunks, unpacked, windows, word_hashes
from caseflow.session import ensure_checkpoint_dir

HELD_KEYS = 1 << 19
BYTES_AT_ONCE = 1 << 19
HELD_SETS = 1 << 15
MEMBERS_A_TASK = 512
SHINGLES_A_PART = 1 << 21
_COUNT_BITS = 20
_COUNT_SECTIONS = 16


def distinct_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number of the first text, then text and hash of each distinct shingle (sorted by both), then counts by text."""
    for first, data, begins in text_chunks(column, BYTES_AT_ONCE):
        starts, ends, before = find_words(data, begins)
        codes = word_hashes(data, starts, ends, LOWER_CODES)
        words = np.diff(before)
        hashes, at = windows(codes, before, size)
        found, of = [hashes], [np.searchsorted(before, at, "right") - 1]
        for n in range(1, size):
            if len(short := np.flatnonzero(words == n)):
                hashes, at = windows(codes, before, n)
                found.append(hashes[np.searchsorted(at, before[short])])
                of.append(short)
        hashes, doc = np.concatenate(found), np.concatenate(of)
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        yield first, doc[new], hashes[new], np.bincount(doc[new], minlength=len(words))


def _set_codes(doc: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each text's whole set, as a signed long; 0 for the empty set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes))))
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mixed(total[ends] - total[ends - sizes]), 0).astype(np.uint64).view(np.int64)


def _parities(doc: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """For each text, which of 1,024 cells hold an odd number of its shingles, as signed longs.

    Two sets differ in at least as many shingles as their parities differ in cells.
    """
    cells = np.bincount((doc << 10) | (mixed(hashes ^ np.uint64(0x2545F491)) >> np.uint64(54)).astype(np.int64), minlength=texts << 10)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64).reshape(texts, 16)


@lru_cache(maxsize=4)
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each band and its number of segments."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, low[-1] * 3 // 2))
    low = np.array(low)
    most = low[1:] - 1
    return low, (100 - percent) * (most + most * 100 // percent) // (100 + percent) + 1


def _segment_keys(doc: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int,
                  common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Key, text and whether the text looks it up, of everything a set is indexed or looks up by."""
    low, segments = _bands(percent)
    own = np.searchsorted(low, sizes, "right") - 1
    counts = common[hashes >> np.uint64(64 - _COUNT_BITS)].astype(np.int64)
    for below in range(len(low)):
        band = own - below
        most = low[np.maximum(band, 0) + 1] - 1
        active = (sizes > 0) & (band >= 0) & (most * 100 >= percent * sizes)
        if not active.any():
            return
        units = (100 - percent) * (sizes + np.minimum(sizes, most)) // (100 + percent) + 1
        m = np.where(active, segments[np.maximum(band, 0)], 0)
        offset = np.cumsum(m) - m
        of = np.repeat(np.arange(len(sizes)), m)  # the text of each segment
        number = np.arange(len(of)) - offset[of]
        salt = mixed((band[of].astype(np.uint64) << np.uint64(32)) | number.astype(np.uint64))
        member = np.flatnonzero(active[doc])
        d, h = doc[member], hashes[member]
        spread = mixed(h ^ np.uint64(0x5BF03635))
        segment = offset[d] + ((spread >> np.uint64(32)) * m[d].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        segment, spread, cost = segment[order], spread[order], counts[member][order]
        held = np.bincount(segment, minlength=len(of))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread)))
        ends = np.cumsum(held)
        content = total[ends] - total[ends - held]
        full = np.flatnonzero(held)
        begins = (ends - held)[full]
        # The rarest shingle of each segment, and the rarest but one, which is left when that is taken out.
        placed = (cost << 24) | np.arange(len(cost))
        rarest = np.minimum.reduceat(placed, begins)
        placed[rarest & ((1 << 24) - 1)] = 1 << 60
        exact = np.full(len(of), 1 << 59)
        exact[full] = rarest >> 24
        less = np.full(len(of), 1 << 60)
        less[full] = np.minimum.reduceat(placed, begins) >> 24
        open_ = np.flatnonzero((number < m[of] // 16 + 4) & (held > 1))
        # The cheapest units of each text; a segment's second unit never costs less than its first.
        unit_of, unit_cost = np.concatenate((of, of[open_])), np.concatenate((exact, less[open_] * 2))
        rank = np.lexsort((np.arange(len(unit_of)), unit_cost, unit_of))
        place = np.arange(len(rank)) - np.searchsorted(unit_of[rank], np.arange(len(sizes)))[unit_of[rank]]
        chosen = np.zeros(len(rank), bool)
        chosen[rank] = place < units[unit_of[rank]]
        looks, looks_less = chosen[: len(of)], np.zeros(len(of), bool)
        looks_less[open_] = chosen[len(of) :]
        keep = np.flatnonzero(looks) if below else np.arange(len(of))
        yield mixed(content[keep] + salt[keep]), of[keep], looks[keep]
        wanted = np.zeros(len(of), bool)
        wanted[open_] = True
        one_less = np.flatnonzero((looks_less if below else wanted)[segment])
        s = segment[one_less]
        yield mixed(content[s] - spread[one_less] + salt[s]), of[s], looks_less[s]


def _common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """How many texts hold a shingle of each hash prefix, over all texts; a fixed number of counters."""
    cells, schema = 1 << _COUNT_BITS, "section int, counts binary"

    def rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        blobs = [c.astype(np.int64).tobytes() for c in counts.values()]
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array(blobs, pa.binary())], names=["section", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for _, _, hashes, _ in distinct_shingles(batch.column(0), size):
                total += np.bincount(hashes >> np.uint64(64 - _COUNT_BITS), minlength=cells)
        yield rows(dict(enumerate(np.split(total, _COUNT_SECTIONS))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for section, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[section] = counts.get(section, 0) + np.frombuffer(blob, np.int64)
        if counts:
            yield rows(counts)

    merged = texts.mapInArrow(count, schema).repartition(_COUNT_SECTIONS, "section").mapInArrow(merge, schema).collect()
    out = np.zeros((_COUNT_SECTIONS, cells // _COUNT_SECTIONS), np.int64)
    for row in merged:
        out[row.section] = np.frombuffer(row.counts, np.int64)
    return np.minimum(out.reshape(-1), 2**31).astype(np.uint32)


def _rarest(texts: DataFrame, size: int, percent: int, common: Broadcast) -> DataFrame:
    """``set_code, shingle``: so many of each set's rarest shingles that two similar sets share one of them."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy()
            for first, doc, hashes, sizes in distinct_shingles(batch.column(1), size):
                order = np.lexsort((hashes, common.value[hashes >> np.uint64(64 - _COUNT_BITS)], doc))
                place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                kept = place < (sizes - (percent * sizes + 99) // 100 + 1)[doc]
                yield pa.RecordBatch.from_arrays([pa.array(codes[first + doc[kept]]), pa.array(hashes[order][kept].view(np.int64))], names=["set_code", "shingle"])

    return texts.mapInArrow(choose, "set_code long, shingle long")


def _candidates(texts: DataFrame, size: int, percent: int, common: Broadcast) -> DataFrame:
    """``a, b, bucket``: sets that share a key. Of more than two, all are listed beside the first that looks."""
    shingles = int(common.value.sum(dtype=np.int64))
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), shingles // SHINGLES_A_PART)

    def keyed(held: list[tuple]) -> pa.RecordBatch:
        sets, keys, of, looks = (np.concatenate(x) for x in zip(*held, strict=True))
        part = ((keys >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, keys, of = part[order], keys[order], (of.astype(np.uint16) | (looks.astype(np.uint16) << 15))[order]
        edges = np.append(np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))), len(part))
        blobs = [packed(sets, keys[a:b].astype(np.uint32), (keys[a:b] >> np.uint64(32)).astype(np.uint8), np.diff(of[a:b], prepend=np.uint16(0)))
                 for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]]), pa.array(blobs, pa.binary())], names=["part", "held"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, before, seen = [], 0, 0, np.zeros(0, np.int64)
        for batch in batches:
            for _, doc, hashes, sizes in distinct_shingles(batch.column(0), size):
                codes = _set_codes(doc, hashes, sizes)
                _, once = np.unique(codes, return_index=True)
                fresh = np.zeros(len(codes), bool)
                fresh[once] = True
                fresh &= ~np.isin(codes, seen) & (sizes > 0)  # copies among this task's rows are indexed once
                if not fresh.any():
                    continue
                keep = fresh[doc]
                number = np.cumsum(fresh) - 1
                doc, hashes, sizes, codes = number[doc[keep]], hashes[keep], sizes[fresh], codes[fresh]
                for a in range(0, len(codes), HELD_SETS):
                    b = min(a + HELD_SETS, len(codes))
                    if n > HELD_KEYS or before + b - a > HELD_SETS:
                        yield keyed(held)
                        held, n, before, seen = [], 0, 0, np.zeros(0, np.int64)
                    own = (doc >= a) & (doc < b)
                    none = np.zeros(0, np.int64)
                    held.append((codes[a:b], none.astype(np.uint64), none, none.astype(bool)))
                    for keys, of, looks in _segment_keys(doc[own] - a, hashes[own], sizes[a:b], percent, common.value):
                        held.append((none, keys, of + before, looks))
                        n += len(keys)
                    before += b - a
                    seen = np.concatenate((seen, codes[a:b]))
        if held:
            yield keyed(held)

    def matched(blobs: list[bytes]) -> pa.RecordBatch:
        keys, sets, looks = [], [], []
        for table, low, high, of in map(unpacked, blobs):
            of = np.cumsum(of, dtype=np.uint16)
            keys.append(low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32)))
            sets.append(table[of & 0x7FFF])
            looks.append(of >> 15 > 0)
        keys, sets, looks = np.concatenate(keys), np.concatenate(sets), np.concatenate(looks)
        order, begins = grouped(mixed(keys))
        sizes = np.diff(np.append(begins, len(order)))
        order = order[np.repeat(sizes > 1, sizes)]
        keys, sets, looks = keys[order], sets[order], looks[order]
        order = np.lexsort((~looks, sets, keys))  # one row for each key and set
        keys, sets, looks = keys[order], sets[order], looks[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
        keys, sets, looks = keys[new], sets[new], looks[new]
        order = np.lexsort((~looks, keys))  # those that look first, the smallest of them in front
        keys, sets, looks = keys[order], sets[order], looks[order]
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(begins, len(keys)))
        if len(begins):
            code = np.add.reduceat(mixed(sets.view(np.uint64) * np.uint64(2) + looks), begins)
            keep = np.zeros(len(begins), bool)
            keep[np.unique(code, return_index=True)[1]] = True  # the same sets meet in many segments
            keep &= (sizes > 1) & looks[begins]
            of = np.flatnonzero(np.repeat(keep, sizes))
            group = np.repeat(np.arange(len(begins)), sizes)[of]
        else:
            of = group = code = np.zeros(0, np.int64)
        bucket = pa.array(code[group].astype(np.uint64).view(np.int64), mask=sizes[group] < 3)
        return pa.RecordBatch.from_arrays([pa.array(sets[begins[group]]), pa.array(sets[of]), bucket], names=["a", "b", "bucket"])

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blobs = None, []
        for batch in batches:
            for p, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if p != part and blobs:
                    yield matched(blobs)
                    blobs = []
                part = p
                blobs.append(blob)
        if blobs:
            yield matched(blobs)

    found = (texts.mapInArrow(send, "part int, held binary").repartition(parts, "part").sortWithinPartitions("part")
             .mapInArrow(receive, "a long, b long, bucket long"))
    return found.where("a <> b or bucket is not null").distinct()


def _near(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose parities differ in no more cells than similar sets can differ in shingles; all others are too far apart.

    ``pairs`` has ``n_shingles`` and ``parity`` of both sets, those of the second with the prefix ``other_``.
    """
    apart = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(16)), F.lit(0))
    return pairs.where(apart * (100 + percent) <= (F.col("n_shingles") + F.col("other_n_shingles")) * (100 - percent))


def rows_perhaps_in(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """All rows whose ``key`` is in ``wanted``, and few others, so that a join need not shuffle the rest.

    The keys are marked in a bitmap of 32 bits or more a key, up to 32 MB; beyond that more of the others remain.
    """
    bits = 1 << min(28, max(15, (32 * wanted.count()).bit_length()))
    place = F.pmod(F.xxhash64(*key), F.lit(bits)) + 1
    marks = (wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks")))
    columns = rows.columns
    rows = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).withColumn("_bit", F.bitmap_bit_position(place))
    marked = "shiftright(cast(conv(hex(substring(_marks, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int), cast(_bit % 8 as int)) & 1 = 1"
    return rows.join(F.broadcast(marks), "_bucket").where(marked).select(*columns)


def _with_text(rows: DataFrame, code: str, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows`` with the ``text`` of one document that has the set in the column ``code``.

    Documents are named by ``id`` and ``text_code``. The names are joined to ``rows`` first, so that each text is shuffled
    once, however many rows want it.
    """
    name = ["id", "text_code"]
    wanted = (sets.withColumnRenamed("set_code", code).join(rows.select(code).distinct(), code, "left_semi").groupBy(code)
              .agg(F.min(F.struct(*name)).alias("first")).select(code, "first.*")).checkpoint()
    return rows_perhaps_in(texts, wanted, name).dropDuplicates(name).join(rows.join(wanted, code), name).select(*rows.columns, "text")


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose sets are similar enough; ``sets`` tells which of the ``texts`` have a set."""
    groups = pairs.groupBy("a").agg(F.count("*").alias("n")).withColumn("n", F.ceil(F.col("n") / MEMBERS_A_TASK).cast("int"))
    members = pairs.join(groups, "a").select("a", "b", F.pmod(F.xxhash64("b"), "n").cast("int").alias("share"))
    firsts = groups.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("share"))
    rows = _with_text(members.union(firsts), "b", sets, texts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b, share = (batch.column(k).to_pylist() for k in range(3))
            linked = []
            for first, doc, hashes, sizes in distinct_shingles(batch.column(3), size):
                ends = np.cumsum(sizes)
                for i, (end, n) in enumerate(zip(ends.tolist(), sizes.tolist(), strict=True), first):
                    if (a[i], share[i]) != group:
                        group, own = (a[i], share[i]), hashes[end - n : end]  # its first row is the text of a itself
                        continue
                    both = np.concatenate((own, hashes[end - n : end]))
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    if 100 * common >= percent * (len(both) - common):
                        linked.append(i)
            yield batch.take(pa.array(linked, pa.int64())).select([0, 1])

    return (rows.repartition("a", "share").sortWithinPartitions("a", "share", F.col("a") != F.col("b"))
            .mapInArrow(compare, "a long, b long"))


def join_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                       percent: int = 75) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``size`` words in lower case (A-Z only), or all its words as one run if there
    are fewer; NULL and blank texts have an empty set and link with nothing. Two texts link when their common shingles
    are at least ``percent`` % of the shingles of either. ``component_id`` is the smallest id that can be reached by
    links, the row's own included. No link between two different sets is lost that would join two components. Rows that
    share an id are judged each by its own text; rows without an id get no component and link with nothing.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("text_code", F.xxhash64("text"))  # tells the texts of one id apart

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes, parity = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 16), np.int64)]
            for _, doc, hashes, n in distinct_shingles(batch.column(1), size):
                sizes.append(n)
                codes.append(_set_codes(doc, hashes, n))
                parity.append(_parities(doc, hashes, len(n)))
            cells = pa.ListArray.from_arrays(pa.array(np.arange(0, 16 * batch.num_rows + 1, 16, dtype=np.int32)), pa.array(np.concatenate(parity).reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(codes)), cells],
                                             names=["id", "text_code", "n_shingles", "set_code", "parity"])

    sets = rows.mapInArrow(profile, "id long, text_code long, n_shingles long, set_code long, parity array<long>").checkpoint()
    known = rows.where("id is not null")
    first = sets.where("id is not null and n_shingles > 0").groupBy("set_code").agg(F.min("id").alias("first_id"))
    common = spark.sparkContext.broadcast(_common_shingles(known.select("text"), size))
    found = _candidates(known.select("text"), size, percent, common).checkpoint()
    known_sets = sets.where("id is not null and n_shingles > 0").select("set_code", "n_shingles", "parity").dropDuplicates(["set_code"])
    other_sets = known_sets.select(F.col("set_code").alias("b"), *[F.col(c).alias(f"other_{c}") for c in ("n_shingles", "parity")])
    pairs = found.where("a <> b").select("a", "b").distinct().join(known_sets.withColumnRenamed("set_code", "a"), "a").join(other_sets, "b")
    pairs = _near(pairs, percent).select("a", "b").checkpoint()

    named = sets.where("id is not null").select("set_code", "id", "text_code")

    def in_several(members: DataFrame, key: str) -> DataFrame:
        """Members whose key is shared by more than one component."""
        mixed_up = members.groupBy(key).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        return members.join(mixed_up.select(key), key, "left_semi")

    links = _verified(pairs, named, known, size, percent).checkpoint()
    groups = connected_components(links)
    # Where more than two sets met, those not compared with each other may still join two components.
    members = (found.where("bucket is not null").select("bucket", F.col("b").alias("node")).distinct()
               .join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component")))
    left = in_several(members, "bucket").select(F.col("node").alias("set_code"), "component").distinct().checkpoint()
    keyed = in_several(_rarest(_with_text(left.select("set_code"), "set_code", named, known), size, percent, common).join(left, "set_code"), "shingle")
    keyed = keyed.join(known_sets, "set_code").checkpoint()
    other = keyed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("set_code", "component", "n_shingles", "parity")])
    rest = (_near(keyed.join(other, "shingle").where("component < other_component"), percent)
            .select(F.col("set_code").alias("a"), F.col("other_set_code").alias("b")).distinct())
    compared = pairs.union(pairs.select("b", "a"))
    rest = rest.join(compared, ["a", "b"], "left_anti").checkpoint()
    if not rest.isEmpty():
        links = links.union(_verified(rest, named, known, size, percent))
    by_id = (links.join(first.select(F.col("set_code").alias("a"), F.col("first_id").alias("x")), "a")
             .join(first.select(F.col("set_code").alias("b"), F.col("first_id").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    groups = connected_components(by_id).select(F.col("node").alias("first_id"), "component")
    by_set = first.join(groups, "first_id", "left").select("set_code", F.coalesce("component", "first_id").alias("component"))
    out = sets.join(by_set, "set_code", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    return out
