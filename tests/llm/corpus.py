"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillroll.llm.tokens import DEFAULT_TOKENIZER
from tillroll.session import create_local_dataframe

Document = tuple[int | None, str | None]

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "wh", "ed", "ly", "st", "ea"],
    "de": ["sch", "ung", "ei", "ü", "ch", "keit", "zu", "au", "ß", "er"],
    "fr": ["eau", "é", "oi", "ment", "ç", "eux", "ai", "è", "le", "on"],
}

# Extra input columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = "text_hash row label ids node group key start end rank offset spans prediction doc vector payload digest"

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_docs_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def documents(folder: str) -> list[Document]:
    return read_rows(folder, "documents", "doc_id", "text")


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_counts = Counter(map(tuple, actual_df.collect()))
    expected_counts = Counter(map(tuple, expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def assign_fold(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_reference_ids(
    text: str | None, eos_token_id: int, name: str = DEFAULT_TOKENIZER
) -> list[int]:
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def ids_crc32(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all four tables as Parquet with `CONFLICTING_COLUMNS` appended. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
        for column in CONFLICTING_COLUMNS.split():
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_odd_tables(folder: Path) -> str:
    """Write edge-case tables: nulls in every column, duplicate rows and ids, ties, and empty and very long values."""
    base_text = generate_text("base", 300)
    passage = generate_text("passage", 90)
    benchmark_text = generate_text("item", 40)
    texts = [
        None,
        "",
        " \t\r\n",
        "12345 !!!",
        "one",
        "One Two\x0bTHREE",
        "one two three",
        "ÉCOLE École école ́x ΟΔΟΣ 漢字 😀 it's <|endoftext|> \x00\x1f",
        "a" * 3000,
        "ab " * 700,
        generate_text("long", 30_000),
        base_text,
        base_text,
        base_text.upper(),
        apply_random_edits(base_text, 1, 3),
        apply_random_edits(base_text, 2, 30),
        f"{generate_text(1, 50)} {passage} {generate_text(2, 50)}",
        f"{passage}\n{generate_text(3, 200)}\n{passage}",
        f"{generate_text(4, 20)} {benchmark_text.title()}!",
        f"{generate_text(5, 2000)} {benchmark_text}",
        "Write to ann.lee@mail.example.org or call +1 (555) 010-2030, card 4111 1111 1111 1111, host 10.0.0.300",
    ]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    rows += [
        (100 + n, generate_text(n, 60, lang), lang if n % 7 else None)
        for n, lang in enumerate(list(SYLLABLES) * 12)
    ]
    rows += [
        (None, generate_text(6, 120), "en"),
        (None, base_text, None),
        (None, None, None),
        (-5, generate_text(7, 9), "en"),
    ]
    rows += [(200, generate_text(8, 150), "en")] * 3 + [
        (201, generate_text(9, 80), "en"),
        (201, generate_text(10, 80), "en"),
        rows[1],
    ]

    vectors = np.random.default_rng(0).normal(size=(220, 8)).tolist()
    embeddings = [
        *enumerate(vectors),
        *((300 + n, vectors[0]) for n in range(12)),
        (5, vectors[5]),
        (6, vectors[100]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 7,
        [None] + [1.0] * 7,
        [np.nan] + [1.0] * 7,
        [-np.inf] + [1.0] * 7,
    ]
    embeddings += [
        *((400 + 100 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, vectors[1]),
    ]

    html = f"<html>{base_text} é</html>"
    bodies = [
        html,
        html,
        html,
        None,
        "",
        *["x" * 999, "é" * 500] * 2,
        "WARC/1.1\r\n\r\n\r\n",
        base_text * 400,
    ]
    pages = [
        (page_id, f"https://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages += [
        pages[0],
        pages[2],
        (None, None, html),
        (None, "", "y" * 2000),
        (50, "http://é/a b\r\nX: y", "z"),
    ]
    return write_tables(
        folder,
        documents=[(*row, len(row[1]) if row[1] is not None else None) for row in rows],
        benchmark=[
            (9, benchmark_text),
            (10, benchmark_text),
            (10, benchmark_text),
            (2, "two three"),
            (3, None),
            (4, "?!"),
            (None, passage),
        ],
        embeddings=embeddings,
        pages=pages,
    )
