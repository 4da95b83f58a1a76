"""Token files by an exact round trip, and the mix against its rules, over small made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablesync.llm import token_files
from tablesync.llm.mixing import mix_report, mixed_documents, permuted, source_targets
from tablesync.llm.token_files import tokenized

SCHEMA = "doc_id long, text string, source string, part int, size string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 3, "x") for i, t, s in rows], SCHEMA)


def test_token_files_round_trip(spark, monkeypatch):
    texts = ["Hello World's  best", None, "", "Ünïcode ΑΣ 漢字 é <|endoftext|>!", "a\x0bb c d", "x " * 3000, "same", "same"]
    texts += ["".join(random.Random(i).choices("ab c'1!é ", k=200)) for i in range(60)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    start, expected = 0, {}
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected[i * 3] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = [(i * 3, t, None) for i, t in enumerate(texts)]
    got = tokenized(frame(spark, rows).repartition(6)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(rows)
    assert tokenized(frame(spark, [])).count() == 0


def test_words_encoded_together_keep_their_own_ids():
    """Made-up texts of plain words, which are encoded together, also where one of them has several parts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    encoder, tokenizer, sizes = token_files._Encoder(path), Tokenizer.from_file(path), []
    encode = encoder._encoded
    encoder._encoded = lambda texts: sizes.append(len(texts)) or encode(texts)
    rnd = random.Random(4)
    plain = ["".join(rnd.choices("abcdeéßж漢", k=rnd.randint(1, 9))) for _ in range(2000)]
    for texts in ([" ".join(plain)], ["İstanbul ﬁn ªb", "don't stop, 12 x²"], ["ΑΣ \u1112\u1161\u11ab <|endoftext|>", "İİ a b"]):
        ids, counts = encoder.encode(pa.array(texts))
        expected = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [*map(len, expected)]
    assert max(sizes) < 20


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    """Made-up texts of words with marks, also where a mark belongs to a special token, a contraction or a sign."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    encoder, tokenizer, seen = token_files._Encoder(path), Tokenizer.from_file(path), []
    encode = encoder._encoded
    encoder._encoded = lambda texts: seen.extend(" ".join(texts).split()) or encode(texts)
    encoder.encode(pa.array(["Wörter wörté дом"]))
    seen.clear()
    encoder.encode(pa.array(["Wörter, wörté; (дом. дом, Wörter;"]))
    assert not {"Wörter,", "Wörter", "wörté;", "дом.", "дом,"} & set(seen)
    rnd = random.Random(9)
    parts = ["a", "Б", "é", "×", "÷", "e\u0301", "—", "漢", "1", "²", ",", ".", "'s", "'", "|", "<|endoftext|>", "<", "=", "\u0338", "!", " ", " "]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 60))) for _ in range(600)]
    expected = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [*map(len, expected)]


def test_words_that_share_a_place_keep_their_ids(monkeypatch):
    monkeypatch.setattr(token_files, "PLACES", 8)
    monkeypatch.setattr(token_files, "REMEMBERED", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    encoder, tokenizer, rnd = token_files._Encoder(path), Tokenizer.from_file(path), random.Random(2)
    for _ in range(30):
        text = " ".join("".join(rnd.choices("abc", k=3)) for _ in range(50))
        assert encoder.encode(pa.array([text]))[0].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_starts_of_repeated_ids_match_the_files(spark, tmp_path):
    texts = ["one", "two words here", None, "and three more words", "", "é"]
    docs = frame(spark, [(i % 3 if i % 7 else None, texts[i % 6], None) for i in range(60)]).repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "t"), os.environ["TOKENIZER_DIR"])
    files = spark.read.orc(str(tmp_path / "t")).orderBy("part", "row").collect()
    start, expected = 0, []
    for r in files:
        expected.append((r.doc_id, start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())))
        start += len(r.ids)
    assert sorted(map(tuple, token_files.token_index(spark, str(tmp_path / "t")).collect()), key=str) == sorted(expected, key=str)


def test_permutation_is_one(spark):
    for n in (1, 2, 5, 4095, 4096, 4097, 10000, 65536, 1048573):
        out = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5)).alias("x"))
        assert out.agg(F.count_distinct("x"), F.min("x"), F.max("x")).first()[:] == (n, 0, n - 1)


def test_targets_share_the_total(spark):
    sizes = {"a": 600, "b": 10, "c": 100, "d": 0, None: 90}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame([*sizes.items()], "source string, source_size long")).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], (1, 2, 3, 1, 2)))
    target, full = {}, set()
    while True:
        free = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else free * w / total for s, w in weight.items()}
        more = {s for s in weight if target[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    assert all(abs(got[s] - target[s]) < 1e-6 for s in target)


def test_mix_meets_targets(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 400)), rnd.choice(["a", "a", "a", "b", "c", None, ""])) for i in range(500)]
    rows += [(900, None, "a"), (901, "", "z"), (902, "w " * 20000, "b")]
    docs = frame(spark, rows)
    got = mix_report(docs).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    source = {i: s for i, _, s in rows}
    taken, target = {}, {}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 500 else dict((a, b) for a, b, _ in rows)[r.doc_id] or "").split())
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    for s in target:
        assert abs(taken[s] - target[s]) <= max(130, 0.02 * target[s]), s
    assert sorted(map(tuple, mix_report(docs.repartition(7)).collect())) == sorted(map(tuple, got))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0))))).first()[0]
    assert words == sum(r.taken for r in got)
    assert mix_report(docs.limit(0)).count() == 0


def test_repeated_rows_are_documents_of_their_own(spark):
    """Made-up texts; some rows are delivered two or forty times."""
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.randint(1, 300)), rnd.choice(["a", "a", "b", "c"])) for i in range(150)]
    rows += rows[:40] + [rows[50]] * 39 + [(None, "x y", None)] * 2
    docs = frame(spark, rows)
    got = mix_report(docs).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    source = {i: s for i, _, s in rows}
    taken, target = {}, {}
    for r in got:
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= max(130, 0.02 * target[s]) for s in target)
    words = F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0)))
    mixed = {r.source: r.n for r in mixed_documents(docs).groupBy("source").agg(F.sum(words).alias("n")).collect()}
    assert mixed == taken
