"""Near-duplicate documents by weighted MinHash over TF-IDF word shingles.

1. Documents with equal texts are one text from here on.
2. Improved consistent weighted sampling draws samples from each text's
   shingles; a shingle weighs its count times its inverse document frequency.
3. Texts that agree in all samples of a band share a bucket.  A bucket's smallest
   id is its hub, and every member is compared with the hub by exact weighted
   Jaccard similarity.  Members of other classes then meet the text nearest to the hub:
   in a group of edited copies that is one with few edits, close to most others.
4. What is left in several classes is compared with all others in its bucket, so no
   class is left unjoined for want of a comparison.  Texts that can't match are spared:
   with shingles in one order from rare to common, two texts that reach the similarity
   share one of the first, up to the weight that each may lack: half of the heavier text
   and a third of the lighter one at 0.5.  So texts with no more than a common passage
   don't meet again.
5. Links join texts into classes.

A changed word changes each of the five shingles that hold it.  Two copies with one word
in twelve changed between them have about half of their shingles in common, which is the
similarity that links texts.

Null texts and texts without a word are in a class of their own, unless equal.
Texts shorter than a shingle are one shingle.

A row delivered more than once, with equal id and text, is one document, and one
of its rows stays.  A document without an id takes part by its text: it gets an
id above the usual ones made from the text's hash, so that a near copy with an id
of its own stays in its place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.tables import hashed_counts, numbered_copies, read_table, saved
from tablesync.llm.words import Words, mix, pieces, runs, whole_runs

SHINGLE = 5
SIMILARITY = 0.5
BANDS, ROWS = 16, 4
CELLS = 1 << 20
#: Weight of the texts that are compared with others at once, about one or two for each shingle. It bounds a task's memory.
PART_WEIGHT = 1 << 18
_TABLE = 1 << 13
_HASH = np.uint64((1 << 40) - 1)


def _shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: number of the text, 40-bit hash, count."""
    words = Words(texts)
    hashes = words.hashes()
    at = whole_runs(words.first, length)
    owner, prints = words.owner()[at], runs(hashes, length)[at] if len(at) else np.empty(0, np.uint64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        whole = [runs(hashes[words.first[i] : words.first[i + 1]], int(words.counts[i]))[0] for i in short]
        owner, prints = np.append(owner, short), np.append(prints, np.array(whole, np.uint64))
    key = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (prints & _HASH))
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    count = np.diff(np.append(begin, len(key)))
    return (key[begin] >> np.uint64(40)).astype(np.int64), key[begin] & _HASH, count


def shingle_weights(docs: DataFrame, length: int = SHINGLE, cells: int = CELLS) -> np.ndarray:
    """Inverse document frequencies, from 1 (in every text) to 2 (in one), by hash cell.

    Rare shingles share cells; the mean load of a cell is taken off its count.
    """

    def count(batches):
        for piece in pieces(batches):
            _, prints, _ = _shingles(piece.column("text"), length)
            yield np.bincount((prints % np.uint64(cells)).astype(np.int64), minlength=cells)

    counts = hashed_counts(docs.select("text"), count, cells)
    total = max(docs.count(), 2)
    usual = np.median(counts) + 4 * np.sqrt(np.median(counts))
    frequency = np.clip(counts - usual, 1, total)
    return (1 + np.log(total / frequency) / np.log(total)).astype(np.float32)


def _weights(prints: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return count * idf[(prints % np.uint64(len(idf))).astype(np.int64)]


def _gamma_quantiles() -> np.ndarray:
    """Equally likely values of the Gamma(2, 1) distribution, whose share below x is 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 25, 1 << 18)
    share = 1 - (1 + x) * np.exp(-x)
    return np.interp((np.arange(_TABLE) + 0.5) / _TABLE, share, x)


def signatures(owner, prints, weights, texts: int, bands: int, rows: int) -> np.ndarray:
    """For each text and band, a hash of its samples; texts without shingles get arbitrary ones."""
    gamma = _gamma_quantiles()
    r_table, log_c = gamma.astype(np.float32), np.log(gamma).astype(np.float32)
    log_weight = np.log(weights).astype(np.float32)
    begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    out = np.zeros((texts, bands), np.uint64)
    element = mix(prints)
    for k in range(bands * rows):
        draw = element * np.uint64((0xD1342543DE82EF95 + 0x9E3779B97F4A7C16 * k) & (2**64 - 1) | 1)
        r = r_table[(draw >> np.uint64(51)).astype(np.int64)]
        c = log_c[((draw >> np.uint64(38)) & np.uint64(_TABLE - 1)).astype(np.int64)]
        beta = ((draw >> np.uint64(14)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
        t = np.floor(log_weight / r + beta)
        rank = (c - r * (t - beta + 1)).astype(np.float32).view(np.int32)
        rank = (rank ^ ((rank >> 31) & 0x7FFFFFFF)).astype(np.int64)
        sample = (element & np.uint64(0xFFFFFFFF)).astype(np.int64) ^ (t.astype(np.int64) & 0xFF)
        least = np.minimum.reduceat((rank << 32) | sample, begin) & 0xFFFFFFFF
        band = k // rows
        out[owner[begin], band] = mix(out[owner[begin], band] * np.uint64(31) + least.astype(np.uint64) + np.uint64(k + 1))
    return out


def buckets(docs: DataFrame, idf, length: int, bands: int, rows: int) -> DataFrame:
    """``bucket, doc_id`` for each text and band."""

    def sketch(batches):
        for piece in pieces(batches):
            owner, prints, count = _shingles(piece.column("text"), length)
            if not len(owner):
                continue
            made = signatures(owner, prints, _weights(prints, count, idf.value), piece.num_rows, bands, rows)
            some = np.unique(owner)
            ids = piece.column("doc_id").take(pa.array(np.repeat(some, bands)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[some].view(np.int64).ravel()), ids],
                ["bucket", "doc_id"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "bucket long, doc_id long")


def shingle_sets(docs: DataFrame, idf, length: int) -> DataFrame:
    """``doc_id, shingles, weights, total``: each text's shingle hashes in order, packed, their weights and the sum of these."""

    def packed(batches):
        for piece in pieces(batches):
            owner, prints, count = _shingles(piece.column("text"), length)
            cut = np.searchsorted(owner, np.arange(piece.num_rows + 1))
            weights = _weights(prints, count, idf.value).astype(np.float32)
            parts = list(zip(cut, cut[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array([prints[a:b].tobytes() for a, b in parts], pa.binary()),
                    pa.array([weights[a:b].tobytes() for a, b in parts], pa.binary()),
                    pa.array(np.bincount(owner, weights, piece.num_rows)),
                ],
                ["doc_id", "shingles", "weights", "total"],
            )

    return docs.select("doc_id", "text").mapInArrow(packed, "doc_id long, shingles binary, weights binary, total double")


def rare_groups(texts: DataFrame, idf, similarity: float) -> DataFrame:
    """``bucket, doc_id, weight, early``: the rare shingles of each of ``texts``, of which similar texts share one.

    The lighter of two similar texts has that shingle ``early``: what it may lack beside a
    text at least as heavy weighs less.
    """

    def rare(batches):
        for batch in batches:
            prints, owners, early, total = [], [], [], np.zeros(batch.num_rows)
            for i, (shingles, weights) in enumerate(zip(batch.column("shingles").to_pylist(), batch.column("weights").to_pylist())):
                own, weight = np.frombuffer(shingles, np.uint64), np.frombuffer(weights, np.float32).astype(np.float64)
                order = np.lexsort((own, -idf.value[(own % np.uint64(len(idf.value))).astype(np.int64)]))
                total[i] = weight.sum()
                # What is left from each shingle on must weigh enough for the similarity.
                left = weight[order][::-1].cumsum()[::-1] / max(total[i], 1e-9) * (1 + 1e-6)
                first = left >= similarity
                prints.append(own[order[first]])
                early.append(left[first] >= 2 * similarity / (1 + similarity))
                owners.append(np.full(int(first.sum()), i))
            if prints:
                at = np.concatenate(owners)
                columns = [np.concatenate(prints).view(np.int64), total[at], np.concatenate(early)]
                bucket, weight, early = map(pa.array, columns)
                ids = batch.column("doc_id").take(pa.array(at))
                yield pa.RecordBatch.from_arrays([bucket, ids, weight, early], ["bucket", "doc_id", "weight", "early"])

    schema = "bucket long, doc_id long, weight double, early boolean"
    return texts.select("doc_id", "shingles", "weights").mapInArrow(rare, schema)


def _different(members: DataFrame) -> DataFrame:
    """``members`` of one bucket only for buckets with the same ones, and of none with a single one."""
    rest = [c for c in members.columns if c != "bucket"]
    groups = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*rest).cast("decimal(38,0)")).alias("members")
    )
    groups = groups.where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
    return members.join(groups.select("bucket"), "bucket")


def weighted_jaccard(a: bytes, wa: bytes, b: bytes, wb: bytes) -> float:
    """Sum of smaller weights over sum of larger ones, of two sorted packed sets."""
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    wa, wb = np.frombuffer(wa, np.float32), np.frombuffer(wb, np.float32)
    if not len(a) or not len(b):
        return 0.0
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    same = b[at] == a
    shared = float(np.minimum(wa[same], wb[at[same]]).sum(dtype=np.float64))
    return shared / (float(wa.sum(dtype=np.float64)) + float(wb.sum(dtype=np.float64)) - shared)


def similar_classes(texts: pa.Table, others: pa.Table, similarity: float) -> pa.Table:
    """``a, b``: the pairs of different classes of which ``texts`` and ``others`` hold similar texts.

    Each text meets all others at once, through their shingles in one sorted list.
    """
    found = set()
    if texts.num_rows and others.num_rows:
        packed = others["shingles"].to_pylist()
        owner = np.repeat(np.arange(len(packed)), [len(p) // 8 for p in packed])
        shingles = np.frombuffer(b"".join(packed), np.uint64)
        weights = np.frombuffer(b"".join(others["weights"].to_pylist()), np.float32).astype(np.float64)
        total, classes = np.bincount(owner, weights, len(packed)), others["class"].to_numpy()
        order = np.argsort(shingles)
        shingles, weights, owner = shingles[order], weights[order], owner[order]
        for own_class, own, weight in zip(*(texts[c].to_pylist() for c in ("class", "shingles", "weights"))):
            own, weight = np.frombuffer(own, np.uint64), np.frombuffer(weight, np.float32).astype(np.float64)
            low = np.searchsorted(shingles, own)
            n = np.searchsorted(shingles, own, "right") - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owner[at], np.minimum(weights[at], np.repeat(weight, n)), len(total))
            near = shared / (total + weight.sum() - shared) >= similarity
            found.update((own_class, c) for c in np.unique(classes[near]).tolist() if c != own_class)
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _similarities(pairs: DataFrame) -> DataFrame:
    """``doc_id, hub, similarity`` for pairs with both texts' sets: ``shingles, weights`` and ``hs, hw``."""

    def compared(batches):
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(2, 6)]
            values = [weighted_jaccard(*row) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values, pa.float64())], ["doc_id", "hub", "similarity"]
            )

    return pairs.select("doc_id", "hub", "shingles", "weights", "hs", "hw").mapInArrow(
        compared, "doc_id long, hub long, similarity double"
    )


def _met(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id, hub, similarity`` for the distinct ones of ``pairs``."""
    hubs = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hs"), F.col("weights").alias("hw"))
    pairs = saved(pairs.select("doc_id", "hub").distinct(), "near-pairs")
    return saved(_similarities(pairs.join(sets, "doc_id").join(hubs, "hub")), "near-scores")


def near_links(docs: DataFrame, ids: DataFrame, similarity: float, length: int, bands: int, rows: int) -> DataFrame:
    """``a, b``: links that join into classes the texts of ``ids`` with at least this similarity and a bucket in common.

    Buckets are made straight from the scan of ``docs``; only their short rows are shuffled to pick ``ids``.
    """
    spark = docs.sparkSession
    idf = spark.sparkContext.broadcast(shingle_weights(docs, length))
    rows_of = saved(buckets(docs, idf, length, bands, rows).join(ids, "doc_id", "left_semi"), "near-buckets")
    members = saved(_different(rows_of), "near-members")
    # Spark knows the size of saved ids and pairs, so that it needn't shuffle texts or sets to join them with few.
    wanted = docs.join(saved(members.select("doc_id").distinct(), "near-ids"), "doc_id", "left_semi")
    sets = saved(shingle_sets(wanted, idf, length), "near-sets")
    # First each bucket's smallest id meets all members.
    hubs = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"))
    scored = _met(members.join(hubs, "bucket").where("doc_id > hub"), sets)
    links, members = _in_several_classes(members, _linked(scored, similarity))
    # Then the member nearest to it meets those of other classes.
    judged = members.join(hubs, "bucket").join(scored, ["doc_id", "hub"])
    nearest = judged.groupBy("bucket").agg(F.max(F.struct("similarity", F.col("doc_id").alias("hub"), "class")).alias("top"))
    nearest = nearest.select("bucket", "top.hub", F.col("top.class").alias("hub_class"))
    scored = _met(members.join(nearest, "bucket").where("class <> hub_class"), sets)
    links, members = _in_several_classes(members, links.unionByName(_linked(scored, similarity)))
    # At last members outside a bucket's largest class meet all that are in other classes.
    return links.unionByName(_rest(members, sets, idf, similarity))


def _rest(members: DataFrame, sets: DataFrame, idf, similarity: float) -> DataFrame:
    """``a, b``: the classes that hold similar texts which share a bucket, from all pairs of ``members`` that may be similar.

    A bucket's texts are dealt into parts of bounded weight, and each part meets each one of texts
    outside the largest class as a whole.  So sets travel once for each part that they meet, not for each pair.
    """
    classes = saved(members.select("doc_id", "class").distinct(), "near-ids")
    grouped = saved(rare_groups(sets.join(classes, "doc_id", "left_semi"), idf, similarity).join(classes, "doc_id"), "near-rare")
    # A text that has the shingle late needs a lighter one that has it early.
    lightest = F.min(F.when(F.col("early"), F.col("weight"))) * (1 - 1e-6)
    shared = grouped.groupBy("bucket").agg(lightest.alias("lightest"), F.min("class").alias("least"), F.max("class").alias("most"))
    useful = grouped.join(shared.where("least < most"), "bucket").where("lightest is not null and (early or weight >= lightest)")
    able = saved(useful.select("doc_id", "weight").distinct(), "near-ids")
    members = members.join(able, "doc_id").withColumn("other", F.col("class") != F.col("largest"))
    members = saved(members, "near-left")
    parts = members.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / PART_WEIGHT).alias("parts"),
        F.ceil(F.sum(F.when(F.col("other"), F.col("weight"))) / PART_WEIGHT).alias("other_parts"),
    )
    members = members.join(parts.where("other_parts > 0"), "bucket")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    texts = members.select("bucket", "doc_id", "class", own("parts").alias("part"), each("other_parts").alias("other_part"))
    others = members.where("other").select("bucket", "doc_id", "class", own("other_parts").alias("other_part"), each("parts").alias("part"))
    columns = ["bucket", "part", "other_part", "class", "shingles", "weights"]
    # toDF gives both sides columns of their own.
    texts, others = (df.join(sets, "doc_id").select(columns).toDF(*columns).groupBy(columns[:3]) for df in (texts, others))
    met = texts.cogroup(others).applyInArrow(lambda a, b: similar_classes(a, b, similarity), "a long, b long")
    return saved(met.distinct(), "near-links")


def _linked(scored: DataFrame, similarity: float) -> DataFrame:
    near = scored.where(F.col("similarity") >= similarity)
    return near.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))


def _in_several_classes(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One link ``a, b`` from each text to its class, which stand for ``links``, and what these leave to compare.

    That is ``bucket, doc_id, class, largest`` for the buckets with texts of several classes.
    """
    classes = components(links)
    named = members.select("bucket", "doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = named.select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    sizes = named.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("top"), F.count("*").alias("classes"))
    unjoined = largest.where("classes > 1").select("bucket", F.col("top.class").alias("largest"))
    links = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return links, saved(named.join(unjoined, "bucket"), "near-members")


def _with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id from 2**62 on, made from the text, where ``doc_id`` is null."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, length: int = SHINGLE, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``doc_id, class_id, copies``: the class of every document, named by its smallest id, and how many share its text."""
    docs = _with_ids(docs.select("doc_id", "text"))
    keyed = docs.select("doc_id", F.coalesce(F.sha2("text", 256), F.col("doc_id").cast("string")).alias("key"))
    same = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    keyed = saved(keyed.join(same, "key").select("doc_id", "first", "copies"), "near-texts")
    links = near_links(docs, keyed.where("doc_id = first").select("doc_id"), similarity, length, bands, rows)
    classes = components(links).select(F.col("node").alias("first"), "component")
    return keyed.join(classes, "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"), "copies"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each class, and one row of it."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    own = _with_ids(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")).join(kept, "doc_id", "left_semi")
    return numbered_copies(own, ["doc_id", "text"]).where("copy = 0").select("doc.*")


def document_classes(spark, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
