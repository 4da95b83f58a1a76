"""Language identification from character n-grams.

A sparse multinomial logistic regression reads each text's TF-IDF vector of
hashed character n-grams.  Follow-the-regularised-leader with an elastic-net
penalty trains it, and keeps most weights at zero; one temperature, fitted on
rows kept out of training, then makes its probabilities honest.

Document frequencies cover all training documents.  The weights are fitted on at
most ``fit_rows`` of them.  The languages share these evenly, each with the
smallest hashes of ids; a rare language gives all its documents, and the others
share what it leaves.

Probabilities only compare the languages learnt, and are near 1 for many texts in
none of them.  So a text also needs evidence: the language's score before it is
turned into a probability, which is near 0 where few n-grams are known.
:func:`in_known_language` asks for a quarter of the least evidence that a held-back
row with a right prediction has.  Texts of fewer than 20 letters say too little and
stay; a text in another language with the same letters can pass too, above all
with few training rows.

Texts that are null or hold no letter get ``und`` and score 0.  Without any
training row every text does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import hashed_counts, hashed_sample, read_table, row_mark
from tablesync.llm.words import pieces

CELLS = 1 << 13
SIZES = (1, 2, 3)
FIT_ROWS = 3000
UNKNOWN = "und"


def ngram_counts(texts: list[str]) -> np.ndarray:
    """How often each hashed n-gram of characters occurs in each text."""
    out = np.zeros((len(texts), CELLS), np.float32)
    for row, text in zip(out, texts):
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        run = np.zeros(len(chars), np.uint32)
        for n in range(1, max(SIZES) + 1):
            if len(chars) < n:
                break
            run = run[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1 :] + np.uint32(n)
            if n in SIZES:
                row += np.bincount((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13), minlength=CELLS)
    return out


def vectors(damped: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 from the logarithms of counts, in their place."""
    damped *= idf
    damped /= np.maximum(np.sqrt(np.einsum("ij,ij->i", damped, damped)), 1e-9)[:, None]
    return damped


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_ftrl(x, y, rows, classes: int, rounds=12, batch=32, alpha=2.0, beta=1.0, l1=0.002, l2=0.001) -> np.ndarray:
    """Weights learnt from ``rows`` by follow-the-regularised-leader; ``x`` gives the vectors of some rows.

    Each weight has a learning rate of its own, and L1 and L2 penalties.
    """
    z = np.zeros((CELLS, classes), np.float32)
    n = np.zeros_like(z)
    w = np.zeros_like(z)
    order = np.random.default_rng(11)
    target = np.eye(classes, dtype=np.float32)[y]
    for _ in range(rounds):
        for at in np.array_split(order.permutation(rows), max(1, len(rows) // batch)):
            some = x(at)
            gradient = some.T @ (softmax(some @ w) - target[at]) / np.float32(len(at))
            more = n + gradient * gradient
            z += gradient - (np.sqrt(more) - np.sqrt(n)) / np.float32(alpha) * w
            n = more
            w = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2)).astype(np.float32)
    return w


def temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature at which held-back rows are most likely."""
    tried = np.geomspace(0.02, 5, 80)
    loss = [-np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


class LanguageModel:
    def __init__(self, names: list[str], idf: np.ndarray, weights: np.ndarray, heat: float, least: float):
        self.names, self.idf, self.weights, self.heat, self.least = names, idf, weights, heat, least

    def evidence(self, texts: list[str]) -> np.ndarray:
        return vectors(np.log1p(ngram_counts(texts)), self.idf) @ self.weights


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel | None:
    """A model from ``doc_id, text, lang``; rows without text or language don't count."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def count(batches):
        for piece in pieces(batches):
            texts = piece.column("text").to_pylist()
            for i in range(0, len(texts), 64):
                yield (ngram_counts(texts[i : i + 64]) > 0).sum(axis=0)

    chosen = hashed_sample(labelled, fit_rows, "lang")

    def counted(batches):
        for piece in pieces(batches):
            found = np.log1p(ngram_counts(piece.column("text").to_pylist())).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [piece.column("lang"), pa.array([pa.compress(r, "zstd", asbytes=True) for r in found], pa.binary())],
                ["lang", "damped"],
            )

    rows = chosen.mapInArrow(counted, "lang string, damped binary").collect()
    if not rows:
        return None
    frequency = hashed_counts(labelled.select("text"), count, CELLS)
    idf = (np.log((1 + frequency.max()) / (1 + frequency)) + 1).astype(np.float32)
    names = sorted({r.lang for r in rows})
    y = np.array([names.index(r.lang) for r in rows])
    packed = [bytes(r.damped) for r in rows]
    del rows

    def x(at: np.ndarray) -> np.ndarray:
        # Rows stay compressed, a thirtieth of their size, until they are due.
        out = np.empty((len(at), CELLS), np.float32)
        for row, i in zip(out, at):
            row[:] = np.frombuffer(pa.decompress(packed[i], 2 * CELLS, "zstd", asbytes=True), np.float16)
        return vectors(out, idf)

    # Every fifth row of each language is held back, so that a rare one keeps some to learn from.
    back = np.zeros(len(y), bool)
    for k in range(len(names)):
        back[np.flatnonzero(y == k)[4::5]] = True
    weights = train_ftrl(x, y, np.flatnonzero(~back), len(names))
    logits = x(np.flatnonzero(back)) @ weights
    heat = temperature(logits, y[back]) if back.any() else 1.0
    right = logits.max(axis=1)[logits.argmax(axis=1) == y[back]]
    return LanguageModel(names, idf, weights, heat, float(right.min()) / 4 if len(right) else 0.0)


def predicted(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, known`` from the whole text alone; ``known`` says whether the evidence is enough."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = sent.value
        for piece in pieces(batches):
            texts = piece.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
            short = pc.invert(pc.fill_null(pc.match_substring_regex(texts, r"(\pL\PL*){20}"), False)).to_pylist()
            texts = texts.to_pylist()
            rows = [i for i, known in enumerate(letters) if known and model]
            names, scores, enough = [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
            for k in range(0, len(rows), 64):
                part = rows[k : k + 64]
                evidence = model.evidence([texts[i] for i in part])
                for i, e, p in zip(part, evidence, softmax(evidence / model.heat)):
                    names[i], scores[i] = model.names[int(p.argmax())], min(1.0, float(p.max()))
                    enough[i] = short[i] or bool(e.max() >= model.least)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(names), pa.array(scores), pa.array(enough)],
                ["doc_id", "lang_pred", "score", "known"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double, known boolean")


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learnt from the documents that aren't held out."""
    model = fit(docs.where(~held_out()))
    return predicted(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no recognisable language.

    Each row is judged by its own text, so missing and repeated ids make no difference.
    """
    marked = docs.select(F.struct(*docs.columns).alias("doc"), row_mark("text").alias("doc_id"), "text")
    rejected = predicted(marked, fit(docs.where(~held_out()))).where("not known").select("doc_id").distinct()
    return marked.join(rejected, "doc_id", "left_anti").select("doc.*")


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document."""
    return with_languages(read_table(spark, folder, "documents"))
