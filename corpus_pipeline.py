"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage, which is materialized
as Parquet in between. Every stage except the last preserves its input columns. See the operators' docstrings for
how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language_id import LanguageIdentifier, drop_unidentified
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_chunks
from tillroll.llm.personal_data import redact_personal_data
from tillroll.llm.queries import (
    LAYOUT_COLUMNS,
    SEQUENCE_TOKENS,
    read_table,
    training_pieces,
)
from tillroll.llm.tasks import workspace
from tillroll.session import keep


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled rows and drop documents with no letters or no matching language."""
    return drop_unidentified(docs, LanguageIdentifier.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. No rows are dropped."""
    redacted_df = redact_personal_data(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence and its token ids."""
    return pack_chunks(training_pieces(docs), SEQUENCE_TOKENS).select(
        *LAYOUT_COLUMNS, "ids"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(STAGES[-1][1](spark, docs, sf_dir))
