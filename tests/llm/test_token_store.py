from __future__ import annotations

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_rows,
    documents,
    create_docs_df,
    ids_crc32,
    encode_reference_ids,
    generate_text,
    tokenizer_path,
)
from tillroll.llm import tokens
from tillroll.llm.queries import token_store_round_trip
from tillroll.llm.token_store import TokenStore


def test_round_trip_preserves_token_ids_in_doc_id_order(spark, tables):
    stored = sorted(
        token_store_round_trip(spark, tables).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, encode_reference_ids(text, 1)) for doc_id, text in documents(tables)
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored
    ) == Counter((doc_id, len(ids), ids_crc32(ids)) for doc_id, ids in encoded)
    assert stored == sorted(
        stored, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]


def test_supports_random_access_and_ignores_orphaned_files(spark, tmp_path):
    texts = [generate_text(i, 5 + i) for i in range(40)]
    TokenStore.write(
        create_docs_df(spark, reversed(list(enumerate(texts)))),
        str(tmp_path / "store"),
        end_id=1,
        file_tokens=100,
    )
    assert len(list((tmp_path / "store").glob("*.dac"))) > 5
    (tmp_path / "store" / "tokens-000000-0000-lost.dac").write_bytes(
        b"what a lost task might leave"
    )
    stream = [token for text in texts for token in encode_reference_ids(text, 1)]
    positions = spark.range(-3, len(stream) + 3).toDF("position")
    assert_rows(
        TokenStore(spark, str(tmp_path / "store")).tokens_at(positions),
        enumerate(stream),
    )


def test_write_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TokenStore.write(create_docs_df(spark, []), str(tmp_path), end_id=1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_do_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = tokens.Encoder(Path(tokenizer_path(name)).read_text())
    for seed in range(6):
        texts = [
            generate_text(seed, 70, "fr"),
            "",
            "   x\u0085y 'S İ ΑΣ\n",
            f" {generate_text(seed // 2, 70)}\t",
        ]
        ids, sizes = encoder.encode(pa.array(texts, pa.binary()), 7)
        expected = [encode_reference_ids(text, 7, name) for text in texts]
        assert (ids.tolist(), sizes.tolist()) == (
            sum(expected, []),
            [len(token_ids) for token_ids in expected],
        )
