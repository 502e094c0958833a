"""Text scoring with an unpruned trigram model of the whole corpus, stored as Elias-Fano trie shards.

The model grows with the corpus, so it is never broadcast: trigrams are shuffled to their shard for counting or
scoring, and a task memory-maps one shard file at a time. All trigrams that a block of documents sends to a shard
are packed into one binary *message* (the `parcel` column), which costs about seven bytes per trigram.

To handle skew, a middle word frequent enough to fill two shards is *split* into partitions by the preceding word.
Its bigram counts are aggregated across all partitions, so shard size does not affect the estimates. A partition
stores the bigrams its own trigrams need, plus its share of all the word's bigrams, assigned by the following word.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    distinct,
    from_varints,
    sizes_to_offsets,
    concat_ranges,
    runs,
    segment_sums,
    to_varints,
)
from tillroll.llm.files import mmap_arrays, write_arrays
from tillroll.llm.ngram_trie import Bigrams, Trie, deduplicate_children
from tillroll.llm.tasks import (
    Batches,
    split_batches,
    coalesce_batches,
    iter_groups,
    map_batches,
    map_groups,
    create_output_folder,
    workspace,
)
from tillroll.llm.vocabulary import UNKNOWN_ID, FrequencySpectrum, Vocabulary
from tillroll.session import Save, keep
from tillroll.sources.folder import Folder

_MESSAGE_SCHEMA = "address long, parcel binary"
_ID_BYTES_PER_BLOCK = 1 << 20
_MESSAGE_BYTES_PER_BLOCK = 2 << 20
# Scores are summed as fixed-point integers at this scale, so the result is independent of summation order.
_SCORE_SCALE = 100_000
_ROWS_PER_SCORE_BUCKET = 1024
# Trigram kinds: unsplit middle word, split middle word, and hot context of a split word.
_WHOLE, _SPLIT, _BUSY = range(3)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Kneser-Ney `discount`, additive unigram smoothing (`added_count`) and target shard size (`shard_tokens`)."""

    discount: float = 0.75
    added_count: float = 0.1
    shard_tokens: int = 1 << 19


@dataclass(frozen=True)
class _ShardLayout:
    """Model metadata that tasks need to route trigrams and locate shard files."""

    folder: str
    spectrum: FrequencySpectrum
    end_id: int
    settings: LanguageModelConfig

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        pseudocount = self.settings.added_count
        return (self.spectrum.count(ids) + pseudocount) / (
            self.spectrum.tokens + pseudocount * (self.spectrum.words + 1)
        )

    def heads(
        self, before: np.ndarray, middle: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Return range-partitioning keys. Each middle word spans a range as wide as its count, to balance the shards.

        A split word is partitioned by the preceding word. If that is unknown, only the bigram matters, so the
        following word is used instead. Key 0 is reserved for unknown words.
        """
        words, word_indices = distinct(middle)
        n_partitions = np.maximum(
            self.spectrum.count(words) // self.settings.shard_tokens, 1
        )
        heads = (self.spectrum.tokens_before(words) + (words != UNKNOWN_ID))[
            word_indices
        ]
        split_indices = np.flatnonzero((n_partitions > 1)[word_indices])
        salt = np.where(
            before[split_indices] == UNKNOWN_ID,
            after[split_indices],
            before[split_indices],
        )
        heads[split_indices] += (
            salt
            % n_partitions[word_indices[split_indices]]
            * self.settings.shard_tokens
        )
        return heads

    def shards(
        self, before: np.ndarray, middle: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        return self.heads(before, middle, after) // self.settings.shard_tokens

    def has_bigram_apart(self, before: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """Return a mask of the trigrams that need a separate bigram request because their shard may lack the bigram."""
        return (
            (middle <= self.split_words)
            & (middle != UNKNOWN_ID)
            & (before != UNKNOWN_ID)
        )

    @property
    def split_words(self) -> int:
        """The highest split word id. Ids from 1 through this one have multiple partitions."""
        return self.spectrum.words_above(2 * self.settings.shard_tokens - 1)

    @property
    def busy_words(self) -> int:
        """The highest hot word id. A context of two hot words could exceed the size of several shards."""
        return self.spectrum.words_above(4 * self.settings.shard_tokens)

    def file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.trie"


class LanguageModel:
    """An interpolated Kneser-Ney trigram model over words, stored in a folder.

    Each row is scored as its own document, even if its id is null or duplicated; other columns are ignored.
    A null text is treated as empty and has only an end token. Training on no documents gives an empty vocabulary.
    """

    def __init__(self, spark: SparkSession, folder: str):
        model_dir = Folder(spark, folder)
        self.folder = model_dir.uri()
        self.settings = LanguageModelConfig(
            **json.loads(model_dir.read_text("settings.json"))
        )
        self.vocabulary = Vocabulary(spark, model_dir.path("vocabulary"))
        layout = _ShardLayout(
            self.folder, self.vocabulary.spectrum, self.vocabulary.end_id, self.settings
        )
        self._layout = spark.sparkContext.broadcast(layout)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        settings: LanguageModelConfig = LanguageModelConfig(),
    ) -> LanguageModel:
        """Train on every `text` and save the model to a new folder."""
        model = cls._with_vocabulary(docs, folder, settings)
        with workspace(docs.sparkSession) as save:
            model._write_shards(
                model.vocabulary.encode(_select_labelled_texts(docs), save)
            )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, and the text's log10 probability as `unigram_score` and `score`."""
        with workspace(docs.sparkSession) as save:
            return keep(
                self._score(self.vocabulary.encode(_select_labelled_texts(docs), save))
            )

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        held_out: Column,
        folder: str | None = None,
        settings: LanguageModelConfig = LanguageModelConfig(),
    ) -> tuple[LanguageModel, DataFrame]:
        """Train on documents where `held_out` is false and score all documents, encoding the corpus only once."""
        model = cls._with_vocabulary(docs.filter(~held_out), folder, settings)
        with workspace(docs.sparkSession) as save:
            encoded = model.vocabulary.encode(
                _select_labelled_texts(docs, held_out.alias("held_out")), save
            )
            model._write_shards(encoded.filter("NOT label.held_out"))
            return model, keep(model._score(encoded))

    @classmethod
    def _with_vocabulary(
        cls, docs: DataFrame, folder: str | None, settings: LanguageModelConfig
    ) -> LanguageModel:
        model_dir = Folder(
            docs.sparkSession,
            create_output_folder(docs.sparkSession, folder, "language-model"),
        )
        Vocabulary.write(docs, model_dir.path("vocabulary"))
        model_dir.publish_text("settings.json", json.dumps(asdict(settings)))
        return cls(docs.sparkSession, model_dir.root)

    def _write_shards(self, encoded: DataFrame) -> None:
        """Write every shard, including empty ones, so that a missing file is always an error."""
        ids = encoded.select("ids")
        n_shards = self.vocabulary.spectrum.tokens // self.settings.shard_tokens + 1
        empty_messages = encoded.sparkSession.range(n_shards).select("id", F.lit(b""))
        messages = map_batches(
            ids, _send_counts, _MESSAGE_SCHEMA, self._layout, _WHOLE
        ).union(empty_messages)
        messages = messages.withColumn("bigrams", F.lit(b""))
        with workspace(encoded.sparkSession) as save:
            if self._layout.value.split_words:
                split_messages = save(self._split_trigrams(ids))
                bigrams = self._summed_bigrams(split_messages, save).select(
                    "address", F.lit(b""), "parcel"
                )
                messages = messages.union(
                    split_messages.withColumn("bigrams", F.lit(b""))
                ).union(bigrams)
            shards = map_groups(
                messages,
                "address",
                _build_shards,
                "shard long, n_bytes long",
                self._layout,
            )
            shards.write.parquet(f"{self.folder}/manifest")

    def _split_trigrams(self, ids: DataFrame) -> DataFrame:
        """Return the trigram count messages for split words.

        A single context cannot span shards, so trigrams of hot contexts are pre-aggregated across the cluster.
        """
        messages = map_batches(ids, _send_counts, _MESSAGE_SCHEMA, self._layout, _SPLIT)
        if self._layout.value.busy_words:
            hot_counts = map_batches(
                ids,
                _count_busy,
                "middle long, before long, after long, count long",
                self._layout,
            )
            aggregated = hot_counts.groupBy("middle", "before", "after").sum("count")
            messages = messages.union(
                map_batches(aggregated, _send_summed, _MESSAGE_SCHEMA, self._layout)
            )
        return messages

    def _summed_bigrams(self, split_messages: DataFrame, save: Save) -> DataFrame:
        """Sum split words' continuation counts across partitions; return messages for the partitions that store them."""
        schema = "middle long, before long, after long, count long"
        partial_counts = save(
            map_groups(
                split_messages, "address", _count_continuations, schema, self._layout
            )
        )
        bigrams = save(
            partial_counts.groupBy("middle", "after").agg(F.sum("count").alias("count"))
        )
        agg_exprs = map(
            F.expr,
            ("sum(count) AS total", "count(*) AS size", "min(after) AS first_follower"),
        )
        totals = save(bigrams.groupBy("middle").agg(*agg_exprs))
        assigned_bigrams = bigrams.select("middle", F.lit(UNKNOWN_ID), "after")
        # Every partition needs the word's backoff weight, so each gets at least one bigram.
        explode_partitions = (
            f"explode(sequence(1L, occurrences div {self.settings.shard_tokens}))"
        )
        split_words = self.vocabulary.words.filter(
            F.col("id") <= self._layout.value.split_words
        )
        first_bigrams = totals.join(split_words, F.expr("middle = id")).selectExpr(
            "middle", explode_partitions, "first_follower"
        )
        required_bigrams = (
            partial_counts.drop("count").union(assigned_bigrams).union(first_bigrams)
        )
        with_counts = required_bigrams.join(bigrams, ["middle", "after"]).join(
            totals, "middle"
        )
        rows = with_counts.select("middle", "before", "after", "count", "total", "size")
        return map_batches(rows, _send_summed, _MESSAGE_SCHEMA, self._layout)

    def _score(self, encoded: DataFrame) -> DataFrame:
        ids = encoded.select("row", "ids")
        requests = map_batches(ids, _send_questions, _MESSAGE_SCHEMA, self._layout)
        # Any task can memory-map any shard, so requests for a hot shard can be spread across tasks.
        by_shard = requests.hint("rebalance", "address").sortWithinPartitions("address")
        partial_scores = map_batches(
            by_shard, _answer_questions, _MESSAGE_SCHEMA, self._layout
        )
        scores = map_groups(
            partial_scores, "address", _sum_partial_scores, "row long, score double"
        )
        label_type = encoded.schema["label"].dataType.simpleString()
        schema = f"row long, label {label_type}, n_tokens long, n_known long, unigram_score double"
        unigram_stats = map_batches(encoded, _score_unigrams, schema, self._layout)
        return unigram_stats.join(scores, "row").select(
            "label.*", "n_tokens", "n_known", "unigram_score", "score"
        )


def _select_labelled_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), *extra_cols).alias(
            "label"
        ),
        "text",
    )


def _encode_messages(
    addresses: np.ndarray, sorted_keys: np.ndarray, *value_cols: np.ndarray
) -> pa.RecordBatch:
    """Pack integer rows into one message per address. `sorted_keys` is delta-encoded and must be non-decreasing."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
    )
    addresses = addresses[order]
    sorted_keys = sorted_keys[order]
    starts, sizes = runs(addresses)
    deltas = np.diff(sorted_keys, prepend=0)
    deltas[starts] = sorted_keys[starts]
    rows = np.column_stack([deltas, *(column[order] for column in value_cols)])
    return pa.record_batch(
        {
            "address": addresses[starts],
            "parcel": to_varints(rows.ravel(), sizes * rows.shape[1]),
        }
    )


def _decode_messages(
    messages: pa.RecordBatch, n_cols: int, payload_col: str = "parcel"
) -> np.ndarray:
    """Decode a batch of messages into `n_cols` integer columns."""
    values, sizes = from_varints(messages[payload_col])
    columns = np.ascontiguousarray(values.reshape(-1, n_cols).T)
    sizes = sizes // n_cols
    prefix_sums = sizes_to_offsets(columns[0])
    columns[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
    )
    return columns


def _trigrams(block: pa.RecordBatch, end_id: int) -> tuple[np.ndarray, ...]:
    """Return each token with its two-token context, and token counts per text. Texts are left-padded with end tokens."""
    after, sizes = from_varints(block["ids"])
    middle = np.roll(after, 1)
    before = np.roll(after, 2)
    before[concat_ranges(sizes_to_offsets(sizes)[:-1], np.minimum(sizes, 2))] = end_id
    return middle, before, after, sizes


def _sum_trigram_counts(
    middle: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return the distinct trigrams and their counts, sorted by middle word."""
    words, word_indices = distinct(middle)
    context_middle, context_before, context_indices = deduplicate_children(
        word_indices, before
    )
    context_indices, after, trigram_indices = deduplicate_children(
        context_indices, after
    )
    totals = np.bincount(trigram_indices, counts).astype(np.int64)
    return np.stack(
        [
            words[context_middle[context_indices]],
            context_before[context_indices],
            after,
            totals,
        ]
    )


def _count_trigrams_per_block(
    batches: Batches, layout: _ShardLayout, kind: int
) -> Iterator[np.ndarray]:
    """Yield per-block counts of the trigrams of the given kind."""
    for block in split_batches(batches, "ids", _ID_BYTES_PER_BLOCK):
        middle, before, after, _ = _trigrams(block, layout.end_id)
        kinds = np.add(
            middle <= layout.split_words,
            np.maximum(middle, before) <= layout.busy_words,
            dtype=np.int8,
        )
        if len(indices := np.flatnonzero(kinds == kind)):
            yield _sum_trigram_counts(middle[indices], before[indices], after[indices])


def _send_counts(
    batches: Batches, layout: Broadcast[_ShardLayout], kind: int
) -> Batches:
    for middle, before, after, counts in _count_trigrams_per_block(
        batches, layout.value, kind
    ):
        yield _encode_messages(
            layout.value.shards(before, middle, after), middle, before, after, counts
        )


def _count_busy(batches: Batches, layout: Broadcast[_ShardLayout]) -> Batches:
    for columns in _count_trigrams_per_block(batches, layout.value, _BUSY):
        yield pa.record_batch(
            list(columns), names=["middle", "before", "after", "count"]
        )


def _send_summed(batches: Batches, layout: Broadcast[_ShardLayout]) -> Batches:
    for batch in batches:
        middle, before, after, *counts = (
            column.to_numpy() for column in batch.sort_by("middle").columns
        )
        yield _encode_messages(
            layout.value.shards(before, middle, after), middle, before, after, *counts
        )


def _merge_shard_counts(
    messages: Iterable[pa.RecordBatch], layout: _ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return one shard's trigram and aggregated bigram columns, combining trigram counts whenever the buffer fills."""
    trigrams = np.zeros((4, 0), np.int64)
    bigrams = np.zeros((6, 0), np.int64)
    max_buffered = 2 * layout.settings.shard_tokens
    for batch in coalesce_batches(messages, _MESSAGE_BYTES_PER_BLOCK):
        trigrams = np.hstack([trigrams, _decode_messages(batch, 4)])
        if "bigrams" in batch.column_names:
            bigrams = np.hstack([bigrams, _decode_messages(batch, 6, "bigrams")])
        if trigrams.shape[1] > max_buffered:
            trigrams = _sum_trigram_counts(*trigrams)
            max_buffered = max(max_buffered, 2 * trigrams.shape[1])
    return trigrams, bigrams


def _count_continuations(batches: Batches, layout: Broadcast[_ShardLayout]) -> Batches:
    """Count distinct preceding words per bigram and partition. One is kept to route the totals back to the partition."""
    for _, messages in iter_groups(batches, "address"):
        middle, before, after, _ = _sum_trigram_counts(
            *_merge_shard_counts(messages, layout.value)[0]
        )
        middle, after, bigram_indices = deduplicate_children(middle, after)
        routing_words = np.empty_like(middle)
        routing_words[bigram_indices] = before
        yield pa.record_batch(
            {
                "middle": middle,
                "before": routing_words,
                "after": after,
                "count": np.bincount(bigram_indices),
            }
        )


def _build_shards(batches: Batches, shared: Broadcast[_ShardLayout]) -> Batches:
    layout = shared.value
    for shard, messages in iter_groups(batches, "address"):
        trigrams, (middle, before, after, *bigram_stats) = _merge_shard_counts(
            messages, layout
        )
        aggregated_bigrams = Bigrams(
            layout.heads(before, middle, after), after, *bigram_stats
        )
        middle, before, after, counts = trigrams
        heads = layout.heads(before, middle, after)
        trie = Trie.build(
            heads,
            before,
            after,
            counts,
            layout.unigrams,
            layout.settings.discount,
            aggregated_bigrams,
        )
        yield pa.record_batch(
            {"shard": [shard], "n_bytes": [write_arrays(layout.file(shard), trie)]}
        )


def _send_questions(batches: Batches, shared: Broadcast[_ShardLayout]) -> Batches:
    layout = shared.value
    for block in split_batches(
        (batch.sort_by("row") for batch in batches), "ids", _ID_BYTES_PER_BLOCK
    ):
        middle, before, after, sizes = _trigrams(block, layout.end_id)
        row_ids = np.repeat(block["row"].to_numpy(), sizes)
        yield _encode_messages(
            layout.shards(before, middle, after), row_ids, middle, before, after
        )
        if len(indices := np.flatnonzero(layout.has_bigram_apart(before, middle))):
            row_ids = row_ids[indices]
            middle = middle[indices]
            before = np.full(len(indices), UNKNOWN_ID)
            after = after[indices]
            yield _encode_messages(
                layout.shards(before, middle, after), row_ids, middle, before, after
            )


def _answer_questions(batches: Batches, shared: Broadcast[_ShardLayout]) -> Batches:
    layout = shared.value
    for shard, messages in iter_groups(batches, "address"):
        trie = Trie(mmap_arrays(layout.file(shard)))
        for batch in coalesce_batches(
            split_batches(messages, "parcel", _MESSAGE_BYTES_PER_BLOCK),
            _MESSAGE_BYTES_PER_BLOCK // 2,
        ):
            row_ids, middle, before, after = _decode_messages(batch, 4)
            heads = layout.heads(before, middle, after)
            has_separate_bigram = layout.has_bigram_apart(before, middle)
            log_probs = trie.log_probabilities(
                heads, before, after, layout.unigrams, relative=has_separate_bigram
            )
            unique_row_ids, row_indices = distinct(row_ids)
            costs = np.bincount(row_indices, np.rint(-log_probs * _SCORE_SCALE)).astype(
                np.int64
            )
            # A cost that excludes its bigram's cost can be negative, so the lowest bit stores the sign.
            encoded_costs = np.abs(costs) << 1 | (costs < 0)
            yield _encode_messages(
                unique_row_ids // _ROWS_PER_SCORE_BUCKET,
                unique_row_ids % _ROWS_PER_SCORE_BUCKET,
                encoded_costs,
            )


def _sum_partial_scores(batches: Batches) -> Batches:
    for address, messages in iter_groups(batches, "address"):
        totals = np.zeros(_ROWS_PER_SCORE_BUCKET)
        has_score = np.zeros(_ROWS_PER_SCORE_BUCKET, bool)
        for batch in messages:
            row_offsets, encoded_costs = _decode_messages(batch, 2)
            costs = (encoded_costs >> 1) * (1 - 2 * (encoded_costs & 1))
            totals -= np.bincount(row_offsets, costs, _ROWS_PER_SCORE_BUCKET)
            has_score[row_offsets] = True
        row_ids = np.flatnonzero(has_score) + address * _ROWS_PER_SCORE_BUCKET
        yield pa.record_batch(
            {"row": row_ids, "score": totals[has_score] / _SCORE_SCALE}
        )


def _score_unigrams(batches: Batches, layout: Broadcast[_ShardLayout]) -> Batches:
    for block in split_batches(batches, "ids", _ID_BYTES_PER_BLOCK):
        ids, sizes = from_varints(block["ids"])
        stats = {
            "n_tokens": sizes,
            "n_known": segment_sums(ids != UNKNOWN_ID, sizes),
            "unigram_score": segment_sums(np.log10(layout.value.unigrams(ids)), sizes),
        }
        yield pa.record_batch({"row": block["row"], "label": block["label"], **stats})
