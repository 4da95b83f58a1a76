"""Passage removal and licence spans against plain Python over small made-up texts."""

import hashlib
import random
import re

import numpy as np

from tablesync.llm import repeats
from tablesync.llm.licences import PHRASES, licence_spans
from tablesync.llm.repeats import without_repeats


def texts():
    rnd = random.Random(5)
    word = lambda: rnd.choice("the of and é mit license apache general public version x y z".split())
    shared = " ".join(word() for _ in range(40))
    out = ["", None, "  ", "one", shared, shared, "a " + shared, shared[:90] + " b " + shared[50:], shared + "\t" + shared]
    out += [" ".join(word() for _ in range(rnd.randint(1, 60))) for _ in range(30)]
    out += ["MIT License", "x The Apache\nLicense. GNU General-Public license", "Licensed under CC BY-NC 4.0.", "word " * 5000]
    return list(enumerate(out))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, starts string, a int")


def test_repeats_match_brute_force(spark):
    rows = texts()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    for cells in (1 << 31, 1 << 17):
        got = without_repeats(frame(spark, rows).repartition(5), max_cells=cells).collect()
        assert {r[0]: (r[1], r[2], hashlib.sha256(r[3].encode()).hexdigest()) for r in got} == expected
        assert len(got) == len(rows)
    assert without_repeats(frame(spark, [])).count() == 0


def test_licences_match_brute_force(spark):
    rows = texts()
    got = {r.doc_id: r for r in licence_spans(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(w), len(places)), t
        assert r.first_word == min((k for k, _ in places), default=None)
        assert r.last_word == max((k for k, _ in places), default=None)
        base = {x for _, x in places}
        assert r.base_labels == ",".join(sorted(base)) and base <= set(r.labels.split(","))  | (set() if base else {""})
        assert 0 <= r.score <= 1
    assert got[len(rows) - 2].labels == "cc-by-nc"
    assert licence_spans(frame(spark, [])).count() == 0


def test_later_parts_of_licences_are_found(spark):
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO'
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    clause = "Neither the name of the University nor the names of its contributors may be used to endorse or promote products"
    rows = [(0, "one two " + warranty + " three"), (1, isc), (2, "// " + clause), (3, "a walk in the park with or without a dog")]
    got = {r.doc_id: r for r in licence_spans(frame(spark, rows)).collect()}
    assert [got[i].labels for i in range(4)] == ["mit", "isc", "bsd", ""]
    assert [tuple(x) for x in got[0].spans] == [("mit", 2, 21)]
    assert got[3].spans == []


def test_sorted_cells_survive_packing():
    steps = np.array([0, 0, 1, 254, 255, 256, 510, 60000])
    data, ends = repeats._packed(steps)
    assert repeats._unpacked(data).tolist() == np.cumsum(steps).tolist()
    assert ends[-1] == len(data)
    assert repeats._unpacked(repeats._packed(np.empty(0, np.int64))[0]).tolist() == []


def test_common_passages_send_few_rows():
    # 100 texts hold the same 50 windows; text 7 has the smallest id and text 9 holds another window between them.
    ids = np.roll(np.arange(7, 107), 30)
    prints = np.tile(np.arange(50, dtype=np.uint64), 100)
    doc_id, at = np.repeat(ids, 50), np.tile(np.arange(50, dtype=np.int32), 100)
    prints[(doc_id == 9) & (at == 20)] = 1000
    rows = repeats._compared(prints, np.zeros(5000, np.uint32), doc_id, at).to_pylist()
    assert len({(r["a"], r["b"]) for r in rows if r["known"]}) == 100
    assert sorted((r["doc_id"], r["at"]) for r in rows if not r["known"]) == [(7, k) for k in range(50)] + [(9, 20)]
    assert sorted((r["doc_id"], r["at"], r["known"]) for r in rows if r["known"]) == sorted(
        [(i, 0, 50) for i in ids if i not in (7, 9)] + [(9, 0, 20), (9, 21, 29)]
    )
