"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as
Parquet and read back as the next stage's documents. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.line_rules import clean_lines
from skytrack.llm.overlap_join import near_duplicate_groups
from skytrack.llm.packing import default_tokenizer, pack_pieces, token_pieces
from skytrack.llm.repeated_text import remove_repeats
from skytrack.llm.source_mix import cycled_weights, first_words, mix_sources
from skytrack.session import stored
from skytrack.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(rows: DataFrame, text) -> DataFrame:
    """The columns of documents, with a new text and its length."""
    new = rows.withColumn("new_text", text)
    return new.select(*[F.col("new_text").alias("text") if c == "text" else
                        F.char_length("new_text").cast("long").alias("n_chars") if c == "n_chars" else
                        F.col(f"row.{c}") for c in COLUMNS])


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failed lines, and documents that fail as a whole."""
    return _with_text(clean_lines(docs.select(COLUMNS)).where("kept"), F.col("clean_text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and all without an id."""
    groups = near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    docs = docs.select(COLUMNS)
    return docs.join(first, "doc_id", "left_semi").union(docs.where("doc_id is null"))


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds; documents left without a word go."""
    left = remove_repeats(docs.select(COLUMNS))
    return _with_text(left.where(F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")), F.col("kept_text"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share; documents of small sources come again, those beyond a share go."""
    mixed = mix_sources(docs.select(COLUMNS), cycled_weights(docs)).where("words > 0")
    text = F.col("row.text")
    return _with_text(mixed, F.when(F.col("words") < F.col("size"), first_words(text, F.col("words"))).otherwise(text))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences."""
    return pack_pieces(token_pieces(docs, default_tokenizer(), with_tokens=True))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
