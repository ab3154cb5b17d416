"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns the documents it
lets through, with the columns of `documents`; the last one returns their token
ids. `run` stores each stage's result as Parquet in the session's shared folder and
reads it again for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, language, near_duplicates, personal_data
from strata.llm.carry import packed, unpacked
from strata.session import new_work_path, read_table


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _those(found: DataFrame, docs: DataFrame, stays: Callable[..., Column]) -> DataFrame:
    """Documents that pass a test of the columns that `found` has after theirs; names may repeat."""
    names = [f"c{k}" for k in range(len(found.columns))]
    n = len(docs.columns)
    return found.toDF(*names).where(stays(*map(F.col, names[n:]))).select(*names[:n]).toDF(*docs.columns)


def _in_small_batches(stage: Callable) -> Callable:
    """Hand texts to Python a few megabytes at a time: whole documents are much longer than the rows Spark's default is made for.

    The setting counts when the stage's result is written, so it is `run` that puts the old one back.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set(BATCH_BYTES, str(4 << 20))
        return stage(spark, docs, data_dir)
    return run_stage


@_in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no learned language describes better than raw bytes."""
    held_out = F.coalesce(language.is_held_out(F.col("doc_id")), F.lit(False))
    found = language.identify(docs, language.learn(docs.where(~held_out)), keep=docs.columns)
    return _those(found, docs, lambda lang, score, bits: (lang != language.UNKNOWN) & (bits < language.UNIFORM))


@_in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and one of rows that repeat an id with its text.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    kept = near_duplicates.one_of_each_group(docs).toDF("kept_id", "kept_hash")
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"]), "left_semi")
    copies = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return _those(left.select("*", F.row_number().over(copies)), docs, lambda copy: copy == 1)


@_in_small_batches
def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least one word in twenty is benchmark text."""
    found = decontaminate.benchmark_words(docs, read_table(spark, data_dir, "benchmark"), keep=docs.columns)
    return _those(found, docs, lambda words, hit: ~decontaminate.is_contaminated(hit, words))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; `n_chars`, if there, follows the text."""
    found = personal_data.with_personal_data(packed(docs, docs.columns), personal_data.learn(personal_data.labelled_texts(spark)))
    spans = F.concat("base", "added")
    clean = found.select("row", personal_data.redacted(F.col("text"), spans).alias("text"), (F.size(spans) > 0).alias("changed"))
    columns = unpacked(clean, docs.columns, F.when(F.col("changed"), F.length("text")).alias("new_length"))
    names = [f"c{k}" for k in range(len(docs.columns))]
    out = columns.toDF(*names, "new_length")
    return out.select(*(F.coalesce(F.col("new_length").cast(docs.schema[c].dataType), F.col(n)).alias(c) if c == "n_chars" else F.col(n).alias(c)
                        for n, c in zip(names, docs.columns, strict=True)))


@_in_small_batches
def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text, and decode the ids again: `doc_id, n_tokens, ids, text`.

    The rank file `byte_bpe_multi_50k.tiktoken` is taken from the folder TOKENIZER_DIR.
    """
    rank_file = bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = bpe.encode(docs, rank_file, decoded=True)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("personal data redaction", without_personal_data),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take `documents` through all stages and return the last one's result."""
    docs, before = read_table(spark, data_dir, "documents"), spark.conf.get(BATCH_BYTES)
    try:
        for _, stage in STAGES:
            path = new_work_path(spark, "corpus")
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return docs
