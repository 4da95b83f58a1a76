"""Mixing of sources to target weights, in DataFrame operations only.

Each source's words are laid end to end and cut into blocks of fixed length.
The mix has as many slots as blocks fit in it.  A pseudorandom permutation deals
the slots of all sources over the output shards, so that each shard's counts are
multinomial draws, given totals that meet the targets.  A slot's number within
its source maps, through a permutation of that source's own, to a block; a source
that is due more often than it has blocks goes through them again.

Null texts have no words.  Documents with a null source form a source of their
own.  Repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.tables import numbered_copies, read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
MOST = 3
#: Documents in each group over which offsets are summed.
GROUP = 2000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST) -> DataFrame:
    """``source, source_size, weight, target`` from ``source, source_size``.

    Sources in code-point order weigh ``weights`` in turn.  Together they keep the
    total size; none gets over ``most`` times its size, and the rest goes to the
    others by weight.  Sorted by size over weight, the sources that reach their
    limit come first, so one running sum finds them all.
    """
    named = sizes.groupBy().agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull(), "source", "source_size"))).alias("all"))
    each = named.select(F.posexplode("all").alias("place", "x")).select(
        "x.source",
        "x.source_size",
        F.element_at(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights))).cast("int") + 1).alias("weight"),
    )
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    share = (F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    capped = each.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") > most * F.col("source_size"))
    rate = F.max(F.when(~F.col("full"), F.col("share"))).over(whole)
    target = F.when(F.col("full"), most * F.col("source_size")).otherwise(rate * F.col("weight"))
    return capped.select("source", "source_size", "weight", target.cast("double").alias("target"))


def permuted(x: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to n - 1, for n below 2**42; each step maps that range onto itself."""
    power = F.pow(F.lit(2.0), F.floor(F.log2(n.cast("double") + 0.5))).cast("long")
    out = x
    for prime, k in ((1048573, 1), (1048571, 2), (1048559, 3)):
        factor = F.when(n % prime == 0, F.lit(1)).otherwise(F.lit(prime))
        out = (out * factor + F.pmod(F.xxhash64(seed, F.lit(k)), n)) % n
        if k < 3:
            half = F.pmod(F.xxhash64(F.floor(out / F.lit(4096)), seed, F.lit(k)), F.lit(4096))
            whole = F.floor(n / F.lit(4096)) * 4096
            out = F.when((out < whole) & (power >= 4096), out.bitwiseXOR(half)).otherwise(out)
    return out


def document_offsets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size, begin``: its words, and those of its source before it. Groups keep a large source spread."""
    named = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count() // GROUP))))
    same = [F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNull().alias("none")]
    named = named.select("*", *same)
    totals = named.groupBy("s", "none", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("s", "none").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("s", "none", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("s", "none", "part").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    inner = named.withColumn("inner", F.coalesce(F.sum("size").over(own), F.lit(0)))
    return inner.join(totals, ["s", "none", "part"]).withColumn("begin", F.col("earlier") + F.col("inner")).drop(
        "part", "earlier", "inner"
    )


def mix_plan(docs: DataFrame, weights=(1, 2, 3), block: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in their source, and the blocks the mix takes.

    The first has ``doc_id, row, source, s, none, size, begin, source_size, target``;
    the second ``slot, shard, s, none, pass, block`` with one row for each slot.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", "row", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    placed = saved(document_offsets(saved(sized, "mix-sizes")), "mix-places")
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    blocks = F.ceil(F.col("source_size") / F.lit(block))
    # The last block of a source is shorter; the mean length turns its target into slots.
    slots = F.least(F.round(F.col("target") * blocks / F.nullif("source_size", F.lit(0))).cast("long"), MOST * blocks)
    targets = targets.withColumn("blocks", blocks).withColumn("slots", F.coalesce(slots, F.lit(0)))
    up_to = Window.orderBy(F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    targets = targets.withColumn("last", F.sum("slots").over(up_to)).select(
        "*", F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNull().alias("none")
    )
    targets = saved(targets, "mix-targets")
    total = targets.agg(F.max("last")).first()[0] or 0
    slot = spark.range(total).select(F.col("id").alias("slot"), F.floor(F.col("id") / SHARD_SLOTS).alias("shard"))
    slot = slot.withColumn("dealt", permuted(F.col("slot"), F.lit(max(total, 1)).cast("long"), F.lit(seed)))
    # Ranges of slots meet their source by the stretches of SHARD_SLOTS numbers that they touch.
    stretch = F.floor(F.col("dealt") / SHARD_SLOTS)
    ranges = targets.where("slots > 0").select(
        "s", "none", "blocks", "slots", "last",
        F.explode(F.sequence(F.floor((F.col("last") - F.col("slots")) / SHARD_SLOTS), F.floor((F.col("last") - 1) / SHARD_SLOTS))).alias("stretch"),
    )
    met = slot.withColumn("stretch", stretch).join(ranges, "stretch")
    met = met.where((F.col("dealt") < F.col("last")) & (F.col("dealt") >= F.col("last") - F.col("slots")))
    number = F.col("dealt") - F.col("last") + F.col("slots")
    taken = met.select(
        "slot", "shard", "s", "none",
        F.floor(number / F.col("blocks")).alias("pass"),
        permuted(number % F.col("blocks"), F.col("blocks"), F.xxhash64("s", "none", F.lit(seed))).alias("block"),
    )
    documents = placed.join(targets.select("s", "none", "source_size", "target"), ["s", "none"])
    return documents, taken


def mixed_pieces(docs: DataFrame, weights=(1, 2, 3), block: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents of :func:`mix_plan`, and ``row, slot, shard, pass, first, n``: which words of which row fill each slot."""
    documents, taken = mix_plan(docs, weights, block, seed)
    spans = documents.where("size > 0").select(
        "s", "none", "row", "begin", "size",
        F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))).alias("block"),
    )
    joined = spans.join(taken, ["s", "none", "block"])
    first = F.greatest(F.col("begin"), F.col("block") * block)
    last = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block)
    return documents, joined.select("row", "slot", "shard", "pass", (first - F.col("begin")).alias("first"), (last - first).alias("n"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a number of its own for each row, copies included, that depends on content alone."""
    own = F.xxhash64("doc_id", "source", "text")
    numbered = numbered_copies(docs, ["doc_id", "source", "text"])
    return numbered.withColumn("row", F.when(F.col("copy") == 0, own).otherwise(F.xxhash64(own, "copy"))).drop("copy")


def mix_report(docs: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mix takes, repeats counted."""
    docs = _numbered(docs.select(F.col("doc_id").cast("long"), "source", "text"))
    documents, parts = mixed_pieces(docs, weights)
    taken = parts.groupBy("row").agg(F.sum("n").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """The mix as documents: one row for each document and pass, with the words taken in that pass in their order.

    A document taken whole keeps its text as it is.  Other columns stay.
    """
    columns = docs.columns
    own = _numbered(docs.select(F.struct(*columns).alias("doc"), F.col("doc_id").cast("long"), "source", "text"))
    documents, parts = mixed_pieces(own.select("doc_id", "source", "text", "row"), weights)
    passes = parts.groupBy("row", "pass").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("first", "n"))).alias("spans")
    )
    passes = passes.join(documents.select("row", "size"), "row")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    chosen = F.flatten(F.transform("spans", lambda s: F.slice("words", (s.first + 1).cast("int"), s.n.cast("int"))))
    # The text travels once, inside ``doc``.
    joined = own.select("doc", "row").join(passes, "row").withColumn("text", F.col("doc.text")).withColumn("words", F.when(F.col("n") < F.col("size"), words))
    text = F.when(F.col("n") < F.col("size"), F.array_join(chosen, " ")).otherwise(F.col("text"))
    out = joined.select("doc", text.alias("mixed_text"))
    fields = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text").cast("long")}
    return out.select(*(fields.get(c, F.col("doc")[c]).alias(c) for c in columns))


def source_mix(spark, folder: str) -> DataFrame:
    """How many words the mix of all documents takes from each."""
    return mix_report(read_table(spark, folder, "documents"))
