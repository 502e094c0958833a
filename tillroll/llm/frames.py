"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ids may be null or duplicated, so results are joined back to rows on both the id and the text hash.
# Rows that match on both are duplicates and get the same result.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def valid_utf8_text() -> Column:
    """Return the `text` column with malformed UTF-8 replaced, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and the text as bytes. Dropping the other columns also avoids name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
        text_bytes().alias("text"),
    )


def join_by_document(
    df: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on the document key, using null-safe equality for ids."""
    renamed = results.withColumnsRenamed(
        {"doc_id": "other_id", "text_hash": "other_hash"}
    )
    same_document = F.expr("doc_id <=> other_id AND text_hash = other_hash")
    return df.join(renamed, same_document, how).drop("other_id", "other_hash")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on the document key, preserving all columns of `docs`."""
    keys = excluded.select(*DOCUMENT_KEY).alias("unwanted")
    same_text = F.xxhash64(text_bytes("docs.text")) == F.col("unwanted.text_hash")
    return docs.alias("docs").join(
        keys, F.expr("docs.doc_id <=> unwanted.doc_id") & same_text, "left_anti"
    )


def deterministic_rand(*columns: str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1), so that task retries produce the same value."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within_group(
    df: DataFrame, group_column: str, *id_columns: str, largest: int
) -> DataFrame:
    """Return (`row` struct, `rank`), with zero-based ranks per group in an order determined by `id_columns`.

    Groups of up to `largest` rows are salted into partitions of a few thousand rows, and only their counts are combined.
    `df` is read twice.
    """
    salt = F.pmod(F.xxhash64(*id_columns), F.lit(max(32, largest // 4096)))
    salted = df.select(
        F.struct("*").alias("row"),
        F.col(group_column).alias("group"),
        salt.alias("salt"),
    )
    running_total = F.sum("count").over(Window.partitionBy("group").orderBy("salt"))
    offsets = (
        salted.groupBy("group", "salt")
        .count()
        .select("group", "salt", (running_total - F.col("count")).alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("group", "salt").orderBy(
            *(F.col("row")[name] for name in id_columns)
        )
    )
    ranked = salted.withColumn("place", local_rank).join(offsets, ["group", "salt"])
    return ranked.selectExpr("row", "before + place - 1 AS rank")
