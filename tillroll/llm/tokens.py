"""Encode batches of text as token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tillroll.llm.arrays import get_bytes_and_sizes, to_list_array, slices, segment_sums
from tillroll.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_REMEMBERED_WORDS = 1_000_000
_WORD_CACHE_BYTES = 20 << 20
_BYTES_PER_CALL = 1 << 13
_WHITESPACE_PROBE = " It's  a\ttest, 12 \n\n3 ( né )\r\nEND.\v\f "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a `tokenizers` JSON file, so executors need no local copy. Defaults to the one in `$TOKENIZER_DIR`."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """A tokenizer wrapper that adds no special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct
    word is then encoded once and cached, which is several times faster than encoding every occurrence.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = list(
            chain.from_iterable(map(self._ids, _WHITESPACE_PROBE.split()))
        )
        self._by_word = (
            not self._ids(" \t\n") and self._ids(_WHITESPACE_PROBE) == per_word_ids
        )
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending `end_id` to each. Return the concatenated ids and the token count per text."""
        ids, sizes = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return (
            np.insert(ids, np.cumsum(sizes), end_id).astype("<u4", copy=False),
            sizes + 1,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        encoded = pa.array([self._ids(text) for text in decoded], self._word_ids.type)
        return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy().astype(
            np.int64
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, lower=False)
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _WORD_CACHE_BYTES
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        codes = pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._remember(words.distinct.take(cache_misses))
        encoded = self._word_ids.take(cache_indices).take(words.codes)
        return encoded.flatten().to_numpy(), segment_sums(
            encoded.value_lengths().to_numpy().astype(np.int64), words.sizes
        )

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache words in newline-delimited batches, which is much faster than one call per word."""
        encoded = [self._word_ids]
        newline_id = self._tokenizer.token_to_id("\n")
        for word_slice in slices(get_bytes_and_sizes(words)[1], _BYTES_PER_CALL):
            data, sizes = get_bytes_and_sizes(words[word_slice])
            lines = np.insert(data, np.cumsum(sizes), ord("\n")).tobytes()
            ids = np.array(self._ids(lines.decode(errors="replace")), np.uint32)
            encoded.append(
                to_list_array(
                    ids[ids != newline_id],
                    np.diff(np.flatnonzero(ids == newline_id), prepend=-1) - 1,
                )
            )
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
