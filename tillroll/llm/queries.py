"""Queries that run each operator on a corpus with production settings and return a per-row summary.

The source folder holds the `documents`, `benchmark`, `embeddings` and `pages` tables as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import measure_contamination
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.language_model import LanguageModel
from tillroll.llm.near_duplicates import find_near_duplicates
from tillroll.llm.neighbours import NeighbourIndex
from tillroll.llm.packing import tokenise_and_chunk, pack_chunks
from tillroll.llm.personal_data import PII_KINDS, find_personal_data
from tillroll.llm.repeated_passages import remove_repeated_passages
from tillroll.llm.token_store import TokenStore
from tillroll.llm.warc import extract_pages, read_archives, write_archives

SEQUENCE_TOKENS = 2048
LAYOUT_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a trigram model trained on a 90% split, and with a unigram baseline."""
    model, scores = LanguageModel.fit_and_score(
        read_table(spark, source, "documents"), _in_fold(0, 10)
    )
    train_tokens = (
        F.lit(model.vocabulary.spectrum.tokens).cast("long").alias("train_tokens")
    )
    base_score = F.col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, base_score, "score"
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count and hash each document's unobfuscated PII spans, and list all spans, including obfuscated ones."""

    def format_spans_sql(column_name: str) -> str:
        return f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = find_personal_data(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return pii_df.withColumn(
        "plain", F.expr("filter(spans, span -> NOT span.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"cast(size(filter(plain, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0")
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, replacing each chunk's token ids with a checksum."""
    return pack_chunks(
        training_pieces(read_table(spark, source, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    ).select(LAYOUT_COLUMNS)


def training_pieces(docs: DataFrame) -> DataFrame:
    return tokenise_and_chunk(docs, SEQUENCE_TOKENS, end_id=0).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes and hash each document's remaining bytes."""
    return remove_repeated_passages(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "cast(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and read them back."""
    pages = extract_pages(
        read_archives(write_archives(read_table(spark, source, "pages")))
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_store_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Store all documents as directly addressable token ids, and checksum each one as it is read back."""
    stored_docs = TokenStore.write(
        read_table(spark, source, "documents"), end_id=1
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark."""
    contamination = measure_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    components = find_near_duplicates(read_table(spark, source, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is held out. A null id gives null, so the document is scored but not trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
