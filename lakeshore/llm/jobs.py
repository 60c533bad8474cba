"""Ready-made corpus jobs over a folder of tables: documents, embeddings, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import contamination, language, lines, packing, periods, pieces, pseudonyms, sharding, similarity, substrings, toxicity, vectors
from lakeshore.operators.privacy import mask_key
from lakeshore.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held = language.held_out(F.col("doc_id"))
    profiles = language.fit_profiles(docs.where(~held))
    rows = docs.select("doc_id", held.alias("held_out"), "text")
    return language.identify_languages(rows, profiles, keep=["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held = language.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held))
    scored = toxicity.score_toxicity(docs.select("doc_id", held.alias("held_out"), "text"), model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    from lakeshore.llm.common import numbered

    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), {s: 1.0 for s in range(shards)}).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), {s: 1.0 for s in range(shards + 1)}).alias("grown_shard"),
    )
    return numbered(placed, "shard", "slot", "sharding").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 4,096 tokens.

    ``tokenizer`` is a tokenizer file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer, ids=False)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similarity.similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.similar_vectors(read_table(spark, data_dir, "embeddings"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many values that changed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, mask_key(spark))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document has."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited ones included, with the alignment's score."""
    return contamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones: sizes and a digest."""
    kept = substrings.drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece tokens, and the digest of the text they decode to.

    ``model`` is a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_pieces(read_table(spark, data_dir, "documents"), model, keep=["doc_id"])
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of words per document: their number, the longest one, and digests of the runs and of the text without repeats."""
    found = periods.collapse_runs(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(listed, lambda r: F.concat(r, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
