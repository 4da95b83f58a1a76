"""From raw documents to token files: the stages of a training corpus, in order.

Each stage reads what the one before kept.  ``run`` writes every stage's result
and reads it back, so a later failure repeats no earlier stage.

1. ``languages`` drops documents in no recognisable language.
2. ``near_duplicates`` keeps one document of each class of near copies.
3. ``decontaminate`` drops documents that hold benchmark items.
4. ``mix`` takes words from each source up to its target; a repeated document comes once for each pass.
5. ``tokens`` writes token files and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.llm.decontamination import without_benchmark
from tablesync.llm.languages import in_known_language
from tablesync.llm.mixing import mixed_documents
from tablesync.llm.near_duplicates import without_near_duplicates
from tablesync.llm.tables import read_table, saved
from tablesync.llm.token_files import tokenized


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return tokenized(docs)


STAGES = [
    ("languages", languages),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
