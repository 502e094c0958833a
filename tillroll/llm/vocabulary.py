"""A corpus vocabulary in which each word's id is its frequency rank.

The word table grows with the corpus and stays distributed. Only two bounded parts are broadcast: the most
frequent words, which would be hot keys in a join, and the frequency spectrum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    from_varints,
    to_list_array,
    sizes_to_offsets,
    segment_sums,
    to_varints,
)
from tillroll.llm.frames import rank_within_group, text_bytes
from tillroll.llm.tasks import (
    Batches,
    split_batches,
    coalesce_batches,
    map_batches,
    workspace,
)
from tillroll.llm.words import Words, split_words
from tillroll.session import Save, create_local_dataframe

# The id for out-of-vocabulary words.
UNKNOWN_ID = 0
# The end-of-text token. Words are never empty, so it cannot collide with one.
END = b""


class FrequencySpectrum:
    """The number of words at each frequency, from which the count for any word id can be derived.

    N tokens have fewer than sqrt(2N) distinct frequencies: at most a few million for 10^13 tokens.
    """

    def __init__(self, words: DataFrame):
        histogram = (
            words.groupBy("occurrences")
            .count()
            .toArrow()
            .sort_by([("occurrences", "descending")])
        )
        self.counts = np.append(0, histogram["occurrences"].to_numpy())
        band_sizes = np.append(1, histogram["count"].to_numpy())
        self.first_ids, self._tokens_before = sizes_to_offsets(
            band_sizes
        ), sizes_to_offsets(self.counts * band_sizes)
        self.words, self.tokens = int(self.first_ids[-1]) - 1, int(
            self._tokens_before[-1]
        )

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self._band(ids)]

    def words_above(self, count: int) -> int:
        """Return the number of words that occur more than `count` times."""
        return int(self.first_ids[1 + np.count_nonzero(self.counts > count)]) - 1

    def tokens_before(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each id, the cumulative frequency of all words with smaller ids."""
        band = self._band(ids)
        return (
            self._tokens_before[band] + (ids - self.first_ids[band]) * self.counts[band]
        )

    def _band(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, "right") - 1


class Vocabulary:
    """A stored table of (`word`, 1-based `id`, `occurrences`). Words are whitespace-delimited and ASCII-lowercased."""

    def __init__(self, spark: SparkSession, path: str):
        self.words = spark.read.parquet(path)
        self.spectrum = FrequencySpectrum(self.words)
        self.end_id = (
            self.words.filter(F.length("word") == 0).agg(F.min("id")).first()[0]
            or UNKNOWN_ID
        )

    @staticmethod
    def write(docs: DataFrame, path: str) -> None:
        """Count all tokens, including end-of-text tokens, assign ids by frequency rank and write them to `path`."""
        spark = docs.sparkSession
        texts = docs.select(text_bytes().alias("text"))
        with workspace(spark) as save:
            partial_counts = map_batches(
                texts, _count_words, "word binary, occurrences long"
            )
            words = save(
                partial_counts.groupBy("word").agg(
                    F.sum("occurrences").alias("occurrences")
                )
            )
            spectrum = FrequencySpectrum(words)
            bands = create_local_dataframe(
                spark,
                zip(spectrum.counts.tolist(), spectrum.first_ids.tolist()),
                "n long, first long",
            )
            ranked = rank_within_group(
                words,
                "occurrences",
                "word",
                largest=int(np.diff(spectrum.first_ids).max()),
            )
            with_offsets = ranked.join(
                F.broadcast(bands), F.expr("row.occurrences = n")
            )
            with_offsets.selectExpr(
                "row.word", "first + rank AS id", "row.occurrences"
            ).write.parquet(path)

    def encode(
        self, docs: DataFrame, save: Save, broadcast_words: int = 1 << 19
    ) -> DataFrame:
        """Encode (`label`, `text`) rows and save them as (`row`, `label`, `ids`), with a unique `row` and varint `ids`.

        Of the `broadcast_words` most frequent words, those of up to 32 bytes are resolved by a broadcast lookup.
        All others are resolved by a join, so the limit does not affect the result.
        """
        spark = docs.sparkSession
        frequent = self.words.filter(
            (F.col("id") <= broadcast_words) & (F.length("word") <= 32)
        ).select("word", "id")
        frequent_broadcast = spark.sparkContext.broadcast(
            frequent.toArrow().combine_chunks()
        )
        base_schema = (
            f"label {docs.schema['label'].dataType.simpleString()}, ids binary"
        )
        with workspace(spark) as save_temp:
            texts = docs.select("label", text_bytes().alias("text"))
            partially_encoded = map_batches(
                texts,
                _encode_frequent,
                f"{base_schema}, rare array<binary>",
                frequent_broadcast,
            )
            partially_encoded = save_temp(
                partially_encoded.withColumn("row", F.monotonically_increasing_id())
            )
            frequent_broadcast.destroy()
            rare_words = partially_encoded.selectExpr(
                "row", "posexplode(rare) AS (place, word)"
            ).join(self.words, "word", "left")
            ordered_ids = F.expr(
                f"sort_array(collect_list(struct(place, coalesce(id, {UNKNOWN_ID}) AS id))).id"
            )
            with_rare_ids = partially_encoded.drop("rare").join(
                rare_words.groupBy("row").agg(ordered_ids.alias("rare_ids")),
                "row",
                "left",
            )
            return save(
                map_batches(with_rare_ids, _fill_in_rare, f"row long, {base_schema}")
            )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(texts)
    codes = np.insert(words.codes, np.cumsum(words.sizes), len(words.distinct))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END])]), codes, words.sizes + 1
    )


def _count_words(batches: Batches) -> Batches:
    tokenized = (_tokenize(text_batch["text"]) for text_batch in split_batches(batches))
    counts = (
        pa.record_batch({"word": tokens.distinct, "n": np.bincount(tokens.codes)})
        for tokens in tokenized
    )
    for batch in coalesce_batches(counts, 24 << 20):
        totals = (
            pa.table(batch)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.select(["word", "n_sum"]).rename_columns(
            ["word", "occurrences"]
        ).to_batches(1 << 16)


def _encode_frequent(batches: Batches, frequent: Broadcast[pa.Table]) -> Batches:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        codes = (
            pc.index_in(frequent.value["word"], tokens.distinct)
            .fill_null(-1)
            .to_numpy()
        )
        code_to_id = np.full(len(tokens.distinct), UNKNOWN_ID)
        code_to_id[codes[codes >= 0]] = frequent.value["id"].to_numpy()[codes >= 0]
        ids = code_to_id[tokens.codes]
        is_rare = ids == UNKNOWN_ID
        rare_words = to_list_array(
            tokens.distinct.take(tokens.codes[is_rare]),
            segment_sums(is_rare, tokens.sizes),
        )
        yield pa.record_batch(
            {
                "label": batch["label"],
                "ids": to_varints(ids, tokens.sizes),
                "rare": rare_words,
            }
        )


def _fill_in_rare(batches: Batches) -> Batches:
    for batch in split_batches(batches, "ids", 1 << 19):
        ids, sizes = from_varints(batch["ids"])
        ids[ids == UNKNOWN_ID] = batch["rare_ids"].flatten().to_numpy()
        yield pa.record_batch(
            {
                "row": batch["row"],
                "label": batch["label"],
                "ids": to_varints(ids, sizes),
            }
        )
