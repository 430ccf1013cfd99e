"""Corpus jobs over a table folder, with the parameters they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlane.llm import (
    fill_in_middle,
    language,
    lexicon,
    line_dedup,
    line_quality,
    mixing,
    neighbours,
    rules,
    simhash,
    token_files,
    toxicity,
    vectors,
)
from fleetlane.llm.corpus import fold
from fleetlane.sources.tables import new_snapshot_path, table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its good and bad lines; a quarter of the labels is held out."""
    docs, held_out = _read(spark, tables_dir, "documents"), fold(4) == 2
    model = line_quality.train(docs, _read(spark, tables_dir, "labels"), ~held_out)
    return line_quality.score_documents(docs, model).withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs, held_out = _read(spark, tables_dir, "documents"), fold(3) == 1
    model = toxicity.train(docs, _read(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score_documents(docs, model).withColumn("held_out", held_out)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    return rules.judge(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and sum up each document's ids."""
    path = new_snapshot_path(spark, "token_files")
    token_files.write(_read(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, exactly or nearly."""
    return line_dedup.deduplicate(_read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the known ones is held out."""
    docs, held_out = _read(spark, tables_dir, "documents"), fold(3) == 1
    return language.predict(docs, language.train(docs.where(~held_out))).withColumn("held_out", held_out)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose three-word SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many documents as there are, with large sources thinned out and small ones repeated."""
    docs = _read(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs, power=0.5))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of equal label with a cosine of 0.93 or more."""
    return vectors.near_duplicates(_read(spark, tables_dir, "embeddings"), cosine=0.93)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and sum up both."""
    return lexicon.encode(_read(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, to see what the corpus holds around it."""
    rows = _read(spark, tables_dir, "embeddings")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document to fill in its middle, restore it, and sum up both texts."""
    moved = fill_in_middle.rearrange(_read(spark, tables_dir, "documents"))
    digest = [F.sha2(t.cast("binary"), 256) for t in (F.col("text"), fill_in_middle.restore(F.col("text"), F.col("form")))]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest[0].alias("output_sha256"),
                        digest[1].alias("restored_sha256"))
