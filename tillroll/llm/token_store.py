"""Random-access storage for a tokenized corpus, using directly addressable codes (DACs).

A store is a folder of `.dac` files and a Parquet `manifest` with each file's offset in the token stream.
Only files listed in the manifest are read, so orphan files from failed or retried tasks are harmless.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import to_binary_array, sizes_to_offsets, slices
from tillroll.llm.files import (
    mmap_arrays,
    flatten_with_prefixes,
    select_by_prefix,
    write_arrays,
)
from tillroll.llm.frames import select_keyed_texts, get_shuffle_partitions
from tillroll.llm.succinct import DirectCodes
from tillroll.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    split_batches,
    coalesce_batches,
    iter_groups,
    map_batches,
    create_output_folder,
    workspace,
)
from tillroll.llm.tokens import encoder_for, broadcast_tokenizer

# Bucket size in tokens. Positions are matched to files by an equi-join on the bucket number.
_STRETCH = 1 << 20
_TOKENS_PER_READ = 1 << 18


class TokenStore:
    """The token ids of a corpus, in ascending order of `doc_id`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.manifest = spark.read.parquet(f"{folder}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        end_id: int,
        tokenizer: str | None = None,
        file_tokens: int = 1 << 21,
    ) -> TokenStore:
        """Encode each `text`, append `end_id` and write files of about `file_tokens` ids into a new folder.

        Every row, including duplicates, is one document and never spans files. Null text is treated as empty.
        Null ids sort last, and ties on id are broken by text hash. Empty input produces a store with no token files.
        """
        spark = docs.sparkSession
        folder = create_output_folder(spark, folder, "tokens")
        sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
        sorted_docs = (
            select_keyed_texts(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        writer_args = (
            folder,
            broadcast_tokenizer(spark, tokenizer),
            end_id,
            file_tokens,
        )
        schema = "part long, number long, file string, n_tokens long, n_bytes long"
        with workspace(spark) as save:
            files = save(map_batches(sorted_docs, _write_files, schema, *writer_args))
            _with_token_offsets(files).write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return (`doc_id`, `start`, `n_tokens`, `ids`) per document, with `ids` packed as little-endian uint32."""
        files = self.manifest.repartition(get_shuffle_partitions(self.manifest), "file")
        return map_batches(
            files,
            _read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
            self.folder,
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return (`position`, `token_id`) for each in-range `position`, decoding only the requested tokens."""
        buckets = F.expr(
            f"explode(sequence(first_token div {_STRETCH}, (first_token + n_tokens) div {_STRETCH}))"
        )
        requested = positions.selectExpr(
            "cast(position AS long) AS position", f"position div {_STRETCH} AS stretch"
        )
        matched = requested.join(
            self.manifest.withColumn("stretch", buckets), "stretch"
        )
        matched = matched.filter(
            "position >= first_token AND position < first_token + n_tokens"
        )
        by_file = matched.hint("rebalance", "first_token").sortWithinPartitions(
            "first_token"
        )
        return map_batches(
            by_file, _read_tokens, "position long, token_id long", self.folder
        )


def _with_token_offsets(files: DataFrame) -> DataFrame:
    """Compute file offsets with a two-level prefix sum, so the single-task window sees only one row per partition."""
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number"))
    first_token = (F.col("before") + running_total - F.col("n_tokens")).alias(
        "first_token"
    )
    return files.join(partition_offsets, "part").select(
        "file", first_token, "n_tokens", "n_bytes"
    )


def _encode(
    batches: Batches, tokenizer: Broadcast[str], end_id: int, block_bytes: int
) -> Batches:
    for batch in split_batches(batches, limit=block_bytes):
        ids, sizes = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), ids),
            }
        )


def _write_files(
    batches: Batches,
    folder: str,
    tokenizer: Broadcast[str],
    end_id: int,
    file_tokens: int,
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    encoded = _encode(batches, tokenizer, end_id, min(BLOCK_BYTES, 2 * file_tokens))
    for file_index, docs in enumerate(coalesce_batches(encoded, 4 * file_tokens)):
        name = f"tokens-{partition_id:06d}-{file_index:04d}-{attempt_id}.dac"
        ids = docs["ids"].flatten().to_numpy()
        arrays = {
            "doc_ids": docs["doc_id"].fill_null(0).to_numpy(),
            "without_id": docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
            "starts": sizes_to_offsets(docs["ids"].value_lengths().to_numpy()),
            **flatten_with_prefixes(ids=DirectCodes.build(ids)),
        }
        size = write_arrays(f"{folder}/{name}", arrays)
        yield pa.RecordBatch.from_pylist(
            [
                dict(
                    part=partition_id,
                    number=file_index,
                    file=name,
                    n_tokens=len(ids),
                    n_bytes=size,
                )
            ]
        )


def _read_documents(batches: Batches, folder: str) -> Batches:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        arrays = mmap_arrays(f"{folder}/{manifest_entry['file']}")
        codes = DirectCodes(select_by_prefix(arrays, "ids"))
        starts = arrays["starts"]
        sizes = np.diff(starts)
        for doc_slice in slices(sizes, _TOKENS_PER_READ):
            ids = codes.between(starts[doc_slice.start], starts[doc_slice.stop]).astype(
                "<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        arrays["doc_ids"][doc_slice],
                        mask=arrays["without_id"][doc_slice],
                    ),
                    "start": starts[doc_slice] + manifest_entry["first_token"],
                    "n_tokens": sizes[doc_slice],
                    "ids": to_binary_array(ids, sizes[doc_slice]),
                }
            )


def _read_tokens(batches: Batches, folder: str) -> Batches:
    for first_token, chunks in iter_groups(batches, "first_token"):
        for batch in coalesce_batches(chunks, 16 << 20):
            codes = DirectCodes(
                select_by_prefix(mmap_arrays(f"{folder}/{batch['file'][0]}"), "ids")
            )
            positions = batch["position"].to_numpy()
            yield pa.record_batch(
                {"position": positions, "token_id": codes[positions - first_token]}
            )
