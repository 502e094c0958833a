"""Split a batch of texts into dictionary-encoded words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    to_binary_array,
    get_bytes_and_sizes,
    splitmix64_mix,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)

# Sets of word separator bytes. All are ASCII, so multi-byte UTF-8 characters are never split.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())


class Words(NamedTuple):
    """Dictionary-encoded words in text order. `codes` indexes into `distinct`; `sizes` is the word count per text."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    sizes: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts on runs of `separators`, lowercasing ASCII letters if `lower` is true."""
    data, sizes = get_bytes_and_sizes(texts)
    content = data.tobytes()
    text_offsets = sizes_to_offsets(sizes)
    in_word = np.frombuffer(
        content.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = content.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    encoded = to_binary_array(
        np.frombuffer(word_bytes, np.uint8), word_ends - word_starts + 1
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(word_starts, text_offsets)),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    data, sizes = get_bytes_and_sizes(words)
    return splitmix64_mix(
        segment_sums(splitmix64_mix(concat_ranges(0, sizes) << 8 | data), sizes)
    )
