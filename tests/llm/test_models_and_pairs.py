"""Classifiers by held-out accuracy, vector search by brute force, preference pairs by their rules."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tablesync.llm.languages import fit, in_known_language, predicted, with_languages
from tablesync.llm.nearest import nearest
from tablesync.llm.preferences import preference_pairs
from tablesync.llm.tables import read_table
from tablesync.llm.toxicity import CONTEMPT, INSULTS, scored, toxic_documents, train


def test_languages_of_held_out_documents(spark, sf):
    docs = read_table(spark, sf, "documents")
    odd = [(-1, None, "en", "clash"), (-2, "", "en", "c"), (-3, "12 !? 34", "en", "c"), (-4, "the of and", None, "c")]
    more = docs.select("doc_id", "text", "lang", F.lit("c").alias("score")).union(
        spark.createDataFrame(odd, "doc_id long, text string, lang string, score string")
    )
    got = with_languages(more)
    assert got.count() == docs.count() + 4
    rows = got.where("held_out").join(docs, "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("ok"))
    assert rows.agg(F.avg("ok")).first()[0] > 0.95
    assert {r.doc_id for r in got.where("lang_pred = 'und'").collect()} == {-1, -2, -3}
    assert in_known_language(more).columns == more.columns
    assert with_languages(more.limit(0)).count() == 0


def test_texts_in_no_learnt_language_go(spark, sf):
    """The added texts are made up: Russian, random letters and encoded random bytes."""
    rng = np.random.default_rng(5)
    odd = [
        "Вчера все пошли на реку ловить рыбу, а потом поздно вернулись домой.",
        "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz    "), 500)),
        rng.bytes(200).hex(),
    ]
    docs = read_table(spark, sf, "documents").select("doc_id", "text", "lang")
    more = docs.union(spark.createDataFrame([(-i - 1, t, None) for i, t in enumerate(odd)], docs.schema))
    good = docs.select("text").first().text
    more = more.union(spark.createDataFrame([(None, odd[0], None), (None, good, None), (1, odd[1], None)], docs.schema))
    kept = [(r.doc_id, r.text) for r in in_known_language(more).select("doc_id", "text").collect()]
    assert sorted(kept, key=str) == sorted([(r.doc_id, r.text) for r in docs.collect()] + [(None, good)], key=str)


def test_training_rows_stay_compressed(spark):
    """Made-up texts in two made-up languages; their vectors together would take 26 MB."""
    rnd = np.random.default_rng(3)
    rows = [(i, " ".join("".join(rnd.choice(list(("abcde", "vwxyz")[i % 2]), 5)) for _ in range(12)), "pq"[i % 2]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        assert fit(docs).names == ["p", "q"]
        assert tracemalloc.get_traced_memory()[1] < 15e6
    finally:
        tracemalloc.stop()


def test_rare_languages_are_learnt(spark):
    """Made-up languages, one of them with 3 of 4,003 documents."""
    rng = np.random.default_rng(2)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(30))
    rows = [(i, text("abcde" if i % 4 else "fghij"), "common" if i % 4 else "other") for i in range(4000)]
    rows += [(i, text("klmno"), "rare") for i in range(4000, 4003)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_rows=60)
    assert model.names == ["common", "other", "rare"]
    new = spark.createDataFrame([(i, text(x)) for i, x in enumerate(["abcde", "fghij", "klmno"])], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in predicted(new, model).collect()} == dict(enumerate(model.names))


def test_toxicity_agrees_with_labels(spark, sf):
    got = toxic_documents(spark, sf)
    labels = read_table(spark, sf, "labels").select("doc_id", F.col("toxic").alias("label"))
    ok = got.join(labels, "doc_id").agg(F.avg((F.col("is_toxic") == (F.col("label") == 1)).cast("int"))).first()[0]
    assert ok > 0.93
    rows = [(i, t, y) for i, (t, y) in enumerate([("you idiot", 1), ("a day", 0), ("idiot they", 1), ("a walk", 0), (None, 1), ("", 0)] * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    out = {r.doc_id: r.bad for r in scored(docs, train(docs, ["bad"]), ["bad"]).collect()}
    assert out[0] > 0.5 > out[1] and out[4] == out[5] == 0 and len(out) == 54
    assert scored(docs, train(docs.limit(0), ["bad"]), ["bad"]).where("bad = 0").count() == 54


def test_toxicity_of_unseen_texts_beats_the_word_list(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labelled = read_table(spark, folder, "documents").join(read_table(spark, folder, "labels"), "doc_id").select("doc_id", "text", "toxic")
    seen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    unseen = labelled.where(~seen)
    named = F.lower("text").rlike(r"\b(" + "|".join(INSULTS + CONTEMPT) + r")\b").alias("named")
    found = scored(unseen, train(labelled.where(seen), ["toxic"]), ["toxic"]).select("doc_id", (F.col("toxic") >= 0.5).alias("found"))
    rows = unseen.select("doc_id", "toxic", named).join(found, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    caught = sum(r.found for r in toxic)
    assert caught >= 0.7 * len(toxic) and caught > sum(bool(r.named) for r in toxic)
    assert sum(r.found for r in rows if not r.toxic) <= 0.05 * caught


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    data[1000:1100] = data[0]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)]
    rows += [(4000, None, 1), (4020, [0.0] * 16, 1), (4040, [float("nan")] * 16, 1), (4060, [None] * 16, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        products = data @ data[q]
        best = [i for i in np.lexsort((np.arange(3000), -products)) if i != q][:10]
        hits += len(set(best) & set(found[q]))
        assert len(found[q]) == 10
    assert len(found) == 150 and hits >= 0.9 * 1500
    few = vectors.where("vec_id < 3")
    assert nearest(few, few.where("vec_id = 0")).count() == 2
    assert nearest(few.limit(0), few).count() == 0


def test_pairs_share_their_prompt_once(spark):
    # Made-up chat turns.
    schema = "pair_id long, turn long, role string, text string, shared int"
    start = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "hello", 0), (1, 2, "user", None, 0)]
    chosen = start + [(1, 3, "assistant", "good", 0), (2, 0, "user", "same", 0), (3, 0, "user", "alone", 0)]
    rejected = start + [(1, 3, "assistant", "bad", 0), (1, 4, "user", "why", 0), (2, 0, "user", "same", 0)]
    got = {r.pair_id: r for r in preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert one.shared == 3 and one.prompt == "<|start|>user\nhi<|end|>\n<|start|>assistant\nhello<|end|>\n<|start|>user\n<|end|>\n"
    assert "".join(s.text for s in one.chosen) == "<|start|>assistant\ngood<|end|>\n"
    assert [s.text for s in one.chosen if s.learn] == ["good<|end|>"]
    assert [s.text for s in one.rejected if s.learn] == ["bad<|end|>"]
    assert got[2].chosen == got[2].rejected == []
