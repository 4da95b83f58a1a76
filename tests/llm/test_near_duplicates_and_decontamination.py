"""Near-duplicate classes and benchmark hits over small made-up texts."""

import random

from tablesync.llm import near_duplicates
from tablesync.llm.components import components
from tablesync.llm.decontamination import benchmark_hits, without_benchmark
from tablesync.llm.near_duplicates import (
    near_duplicate_classes,
    rare_groups,
    shingle_sets,
    shingle_weights,
    weighted_jaccard,
    without_near_duplicates,
)

SCHEMA = "doc_id long, text string, hub string, bucket int"


def words(rnd, n):
    return ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_near_copies_share_a_class(spark):
    rnd = random.Random(1)
    texts, expected = [], []
    for group in range(30):
        base = words(rnd, 200)
        for copy in range(rnd.randint(1, 8)):
            edited = list(base)
            if copy % 2:
                edited[rnd.randrange(200)] = "edited"
            texts.append(" ".join(edited))
            expected.append(group)
    texts += [None, None, "", "", " ", "short text", "short text", "short word", "long " * 20000]
    n = len(expected)
    expected += [100, 101, 102, 102, 103, 104, 104, 105, 106]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()}
    first = {}
    for i, group in enumerate(expected):
        first.setdefault(group, i)
    assert got == {i: first[g] for i, g in enumerate(expected)}
    kept = without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(first.values())
    assert near_duplicate_classes(frame.limit(0)).count() == 0
    assert n > 60


def test_a_large_group_of_edited_copies_is_one_class(spark):
    """Made-up copies of one text, each with six of its 200 words changed, and texts that share a passage or nothing."""
    rnd = random.Random(11)
    base, texts = words(rnd, 200), []
    for _ in range(25):
        copy = list(base)
        for at in rnd.sample(range(200), 6):
            copy[at] = words(rnd, 1)[0]
        texts.append(" ".join(copy))
    texts += [" ".join(base[:50] + words(rnd, 150)) for _ in range(20)]
    texts += [" ".join(words(rnd, 200)) for _ in range(150)]
    frame = spark.createDataFrame([*enumerate([" ".join(base), *texts])], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()}
    assert got == {i: 0 if i <= 25 else i for i in range(196)}


def test_repeated_rows_and_missing_ids(spark):
    rnd = random.Random(6)
    a, b, c, d = (" ".join(words(rnd, 60)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, a), (None, d + " end"), (4, d), (5, None), (5, None)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).coalesce(1)
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(frame).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (None, c), (4, d), (5, None)], key=str)


def test_buckets_of_unlike_texts_keep_every_class(spark):
    """With one sample for each band, unlike texts share buckets and the smallest id matches few of them."""
    rnd = random.Random(3)
    line = words(rnd, 400)
    chain = [" ".join(line[4 * i : 4 * i + 120]) for i in range(40)]
    half = [" ".join(line[:60] + words(rnd, 60)) for _ in range(40)]
    order = list(enumerate(chain + half))
    rnd.shuffle(order)
    frame = spark.createDataFrame([(new, text) for new, (_, text) in enumerate(order)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame, bands=24, rows=1).collect()}
    first = min(new for new, (old, _) in enumerate(order) if old < 40)
    assert got == {new: first if old < 40 else new for new, (old, _) in enumerate(order)}


def test_similar_texts_share_a_rare_shingle(spark):
    """Made-up texts with more or less in common, all pairs compared."""
    rnd = random.Random(8)
    base, rows = words(rnd, 80), []
    for i in range(60):
        text = list(base)
        for _ in range(rnd.randrange(6)):
            text[rnd.randrange(80)] = rnd.choice(["x", "y", "edited"])
        rows.append((i, " ".join(text[: rnd.choice([60, 80])])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    idf = spark.sparkContext.broadcast(shingle_weights(docs))
    sets = shingle_sets(docs, idf, 5)
    held = {r.doc_id: (bytes(r.shingles), bytes(r.weights)) for r in sets.collect()}
    groups = {}
    for r in rare_groups(sets, idf, 0.8).collect():
        groups.setdefault(r.doc_id, {})[r.bucket] = (r.weight, r.early)
    near = [(a, b) for a in held for b in held if a < b and weighted_jaccard(*held[a], *held[b]) >= 0.8]
    assert len(near) > 50 and all(any(min(groups[a][k], groups[b][k])[1] for k in groups[a].keys() & groups[b].keys()) for a, b in near if groups[a] != groups[b])


def test_a_bucket_in_parts_joins_the_same_classes(spark, monkeypatch):
    """Made-up texts of one bucket each step away from the next; sets move once for each part that they meet, not for each pair."""
    rnd = random.Random(5)
    line = words(rnd, 900)
    docs = spark.createDataFrame([(i, " ".join(line[20 * i : 20 * i + 100])) for i in range(40)], "doc_id long, text string")
    idf = spark.sparkContext.broadcast(shingle_weights(docs))
    sets = near_duplicates.shingle_sets(docs, idf, 5)
    members = docs.selectExpr("7L as bucket", "doc_id", "doc_id as class", "0L as largest")
    compare = near_duplicates.similar_classes
    for weight in (1 << 18, 1000):
        monkeypatch.setattr(near_duplicates, "PART_WEIGHT", weight)
        links = near_duplicates._rest(members, sets, idf, 0.5).collect()
        assert {frozenset(r) for r in links} == {frozenset((i, i + 1)) for i in range(39)}
    held = sets.selectExpr("doc_id as class", "shingles", "weights").toArrow()
    assert compare(held, held.slice(0, 0), 0.5).num_rows == compare(held.slice(0, 0), held, 0.5).num_rows == 0
    assert compare(held, held, 0.5).num_rows == 78


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_reordered_items_are_found(spark):
    rnd = random.Random(2)
    items = [words(rnd, 40) for _ in range(7)]
    other = lambda n: words(rnd, n)
    texts = [
        " ".join(other(30) + items[0] + other(10)),
        " ".join(other(5) + items[1][20:] + other(9) + items[1][:20]).upper(),
        ", ".join(items[2][:12] + other(20)),
        " ".join(other(300)),
        None,
        "",
        " ".join(items[3] + items[4]),
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([*enumerate(map(" ".join, items)), (50, None), (51, ""), (52, "two words")], "item_id long, text string")
    expected = {(0, 0): 1.0, (1, 1): 1.0, (6, 3): 1.0, (6, 4): 1.0}
    for at_once in (3, 1000):
        got = {(r.doc_id, r.item_id): r.coverage for r in benchmark_hits(docs, bench, at_once=at_once).collect()}
        assert got == expected
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == {2, 3, 4, 5}
    odd = [(None, texts[0]), (None, "fine"), (9, texts[1]), (9, "fine too"), (9, None)]
    odd = spark.createDataFrame([(i, t, "x", 1) for i, t in odd], SCHEMA)
    assert {(r.doc_id, r.text) for r in without_benchmark(odd, bench).collect()} == {(None, "fine"), (9, "fine too"), (9, None)}
    assert benchmark_hits(docs.limit(0), bench).count() == benchmark_hits(docs, bench.limit(0)).count() == 0
