"""One function per corpus job over a folder of tables: `fn(spark, data_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, embedding_links, language, main_text, personal_data, phrases, quality, repeated_passages, training_order
from strata.llm import near_duplicates as near
from strata.session import new_work_path, read_table


def _rank_file(path: str | None) -> bytes:
    return bpe.read_rank_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are benchmark text, from which items, and whether that is too much.

    A document is contaminated if at least one word in twenty is. `items_sha256`
    names the items: the digest of their ids as text, sorted and joined by commas.
    """
    hits = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(ids, 256).alias("items_sha256"), decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of three quarters of them.

    `held_out` marks the quarter that is never learned from, so accuracy can be measured on it.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(language.is_held_out(F.col("doc_id")), F.lit(False))
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, the digest of the rule-based spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.with_personal_data(docs.select("doc_id", "text"), personal_data.learn(personal_data.labelled_texts(spark)))
    counts = [personal_data.count_of("base", k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.as_text(F.concat("base", "added")).alias("spans"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document with a BPE tokenizer and decode it again: token counts and digests of ids and bytes.

    `tokenizer` is a rank file; by default `byte_bpe_multi_50k.tiktoken` in the folder TOKENIZER_DIR.
    """
    rank_file = _rank_file(tokenizer)
    found = bpe.encode(read_table(spark, data_dir, "documents"), rank_file, decoded=True)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and the like."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates, its group, and whether it is the one that stays."""
    return embedding_links.embedding_links(read_table(spark, data_dir, "embeddings"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is passages that occur more than once, and the digest of what is left."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def training_order_records(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids in training order to flat files of fixed-size records, and read all records back."""
    path = new_work_path(spark, "training-order")
    training_order.write_training_order(read_table(spark, data_dir, "documents"), _rank_file(tokenizer), path)
    return training_order.read_training_order(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them.

    `held_out` marks the fifth that is never learned from. `predicted` is 1 from a score
    of 0.3 on: a good document lost costs more than a bad one kept.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = quality.with_quality(docs, quality.learn(docs.where(~held_out), read_table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def typical_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that are most typical of each language."""
    return phrases.phrases(read_table(spark, data_dir, "documents"))
