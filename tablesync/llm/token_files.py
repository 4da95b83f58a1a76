"""Token ids in ORC files: encoded texts in document order, with indexes for reading parts.

ORC keeps the ids with its integer run-length encoding, a row index with minima
and maxima for every few thousand rows, and a Bloom filter on ``doc_id``.  A
reader takes single stripes, and a filter on ``doc_id`` skips the others.

Each file covers a range of ids; rows within it ascend and are numbered.  Null texts
count as empty and hold the end id alone.  Repeated ids keep all their rows, in the
order in which the file has them.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.tables import read_table
from tablesync.llm.words import Words, pieces
from tablesync.session import new_run_dir

END = 1
VOCABULARY = "word_bpe_49k.json"
#: Places for words whose ids a worker remembers, a power of 2. It only affects speed.
PLACES = 1 << 22
#: Ids that a worker remembers; beyond it the worker starts afresh. It only affects speed.
REMEMBERED = 20_000_000
#: Words that are encoded as one text. It only affects speed.
TOGETHER = 256

#: Last bytes of a letter: A-Z and a-z, or the second byte of one whose first byte is in ``_TWO_BYTES``.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: First bytes of two-byte characters that are all letters, but for the signs of multiplication and division.
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[[0xC3, 0xC4, 0xC5, 0xD0, 0xD1]] = True
#: ASCII punctuation, but for what special tokens consist of.
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"]] = True


def after_letters(data: np.ndarray) -> np.ndarray:
    """Where a punctuation mark follows a letter.  The tokenizer always parts a word there."""
    at = np.flatnonzero(_MARK[data])
    at = at[at > 0]
    last, lead = data[at - 1], data[np.maximum(at - 2, 0)]
    sign = (lead == 0xC3) & ((last == 0x97) | (last == 0xB7))
    return at[_LETTER[last] | ((last >= 0x80) & (last < 0xC0) & _TWO_BYTES[lead] & ~sign)]


class _Encoder:
    """Encodes texts word by word, each different word once.

    The tokenizer drops white space and never joins characters across it, nor a letter
    and the punctuation mark behind it.  So a text's ids are those of its words, and a
    word is the same with a comma behind it and without.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token ends a word, by its id.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        # No word's hash has the number of another place at its end, so these places are free.
        self.hashes = np.arange(1, PLACES + 1, dtype=np.uint64)
        self.begin = np.zeros(PLACES, np.int32)
        self.size = np.zeros(PLACES, np.int32)
        self.ids = np.full(1 << 16, END, np.int32)
        #: How many of ``ids`` are in use. The first is the end id.
        self.used = 1

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` one after another, and where a token ends a word. Longer texts take less time for each word."""
        lists = self._encoded([" ".join(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)])
        ids = np.fromiter(chain.from_iterable(lists), np.int32)
        return ids, np.flatnonzero(self.last[ids])

    def _learn(self, hashes: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each of ``words`` begin, and how many they are. A word may take another's place."""
        size, begin = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        joined = np.flatnonzero(letters)
        new, ends = self._joined([words[i] for i in joined.tolist()])
        if len(ends) != len(joined):
            # Some word has several parts, so the ends don't tell the words.
            joined, new, ends, letters = joined[:0], new[:0], ends[:0], np.zeros(len(words), bool)
        size[joined] = np.diff(ends, prepend=-1)
        begin[joined] = ends + 1 - size[joined]
        single = np.flatnonzero(~letters)
        lists = self._encoded([words[i] for i in single.tolist()])
        size[single] = np.fromiter(map(len, lists), np.int64, len(lists))
        begin[single] = len(new) + np.cumsum(size[single]) - size[single]
        new = np.append(new, np.fromiter(chain.from_iterable(lists), np.int32, int(size[single].sum())))
        begin += self.used
        if self.used + len(new) > len(self.ids):
            self.ids = np.append(self.ids, np.empty(len(self.ids) + len(new), np.int32))
        self.ids[self.used : self.used + len(new)] = new
        self.used += len(new)
        # Of words for one place the last is written, in each of the three tables.
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        self.hashes[place], self.begin[place], self.size[place] = hashes, begin, size
        return begin, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, with the end id after each text, and the number of ids of each text."""
        if self.used > REMEMBERED:
            self.forget()
        words = Words(texts, cuts=after_letters)
        hashes = words.hashes()
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        begin, size = self.begin[place].astype(np.int64), self.size[place].astype(np.int64)
        new = np.flatnonzero(self.hashes[place] != hashes)
        if len(new):
            distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            data, first = words.data.tobytes(), new[first]
            spans = zip(words.start[first].tolist(), words.end[first].tolist())
            learnt = self._learn(distinct, [data[a:b].decode() for a, b in spans])
            begin[new], size[new] = (x[which] for x in learnt)
        # An end id stands behind the words of each text.
        begin = np.insert(begin, words.first[1:], 0)
        size = np.insert(size, words.first[1:], 1)
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]
        last = ends[words.first[1:] + np.arange(len(texts))]
        return ids, np.diff(last, prepend=0)


_encoders: dict[str, _Encoder] = {}


def encoded(docs: DataFrame, tokenizer_dir: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text, with the end id."""
    path = os.path.join(tokenizer_dir, vocabulary)

    def encode(batches):
        encoder = _encoders.get(path) or _encoders.setdefault(path, _Encoder(path))
        for piece in pieces(batches):
            ids, counts = encoder.encode(piece.column("text"))
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))],
                ["doc_id", "ids"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(encode, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str) -> None:
    """Writes ``part, row, doc_id, ids`` to ORC files at ``path`` that follow each other by ``part``, then ``row``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    number = F.monotonically_increasing_id()
    out = encoded(ordered, tokenizer_dir).select(F.spark_partition_id().alias("part"), number.alias("row"), "doc_id", "ids")
    options = {
        "orc.bloom.filter.columns": "doc_id",
        "orc.row.index.stride": "4096",
        "orc.stripe.size": str(64 << 20),
        "compression": "zstd",
    }
    out.write.options(**options).orc(path)


def token_index(spark, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` from the files: where each document's ids lie in the whole sequence."""

    def digest(batches):
        for batch in batches:
            lists = batch.column("ids")
            at = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("part", "row", "doc_id")), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                ["part", "row", "doc_id", "n_tokens", "ids_crc32"],
            )

    schema = "part int, row long, doc_id long, n_tokens long, ids_crc32 long"
    files = spark.read.schema("part int, row long, doc_id long, ids array<int>").orc(path)
    sizes = files.select("part", F.size("ids").cast("long").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = files.mapInArrow(digest, schema).withColumn("inner", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return rows.join(sizes, "part").select("doc_id", (F.col("offset") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes token files to the shared work folder and returns their index."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-ids")
    write_token_files(docs, path, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return token_index(spark, path)


def document_tokens(spark, folder: str) -> DataFrame:
    """Where every document's token ids lie, with a checksum of them."""
    return tokenized(read_table(spark, folder, "documents"))
