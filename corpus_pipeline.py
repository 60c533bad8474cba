"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns the documents it keeps,
with the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import contamination, language, lines, packing, similarity
from lakeshore.llm.common import staged
from lakeshore.sources.tables import read_table

SURE = 0.3  # a language score from which a text is taken not to be in the language it is filed under


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a recognisable language, and those clearly in another language than they are filed under."""
    found = language.language_of(F.col("text"), language.fit_profiles(docs))
    other = (found["lang_pred"] != F.col("lang")) & (found["score"] >= SURE)
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & ~F.coalesce(other, F.lit(False)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out blocks of lines that an earlier document has; documents with nothing left go."""
    # all other columns travel as one, so that none is taken for a column that the operator adds
    found = lines.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("before")))
    left = found.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return left.select(*[(new[c] if c in new else F.col("before")[c]).alias(c) for c in docs.columns])


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return similarity.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    found = contamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 4,096 tokens; TOKENIZER_DIR names the tokenizer's folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("language", keep_known_language),
    ("lines", drop_repeated_lines),
    ("similar", keep_first_of_similar),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each keeps is written to the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
