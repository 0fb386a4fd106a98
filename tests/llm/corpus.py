"""Helpers for building small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakeshape.sql import load_equivalent_sql
from tests.support import assert_rows

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "ra", "so", "pi"],
    "bb": ["sch", "ür", "ung", "zwe", "ich", "öl", "pf", "eit"],
    "cc": ["жо", "ра", "ми", "ст", "ве", "ну", "ко", "ль"],
}

# Column names that the operators add or use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    score predicted size draw copies target shard slot row added bucket digest key fingerprint component held_out
    lang_pred n_words kept ids seed count weight a.b
""".split()

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {"n_chars": pa.int64()}
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "score": pa.string(),
    },
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    def generate_sentence(length: int) -> str:
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
            for _ in range(length)
        )
        return " ".join(words).capitalize() + rng.choice([". ", ".\n"])

    return "".join(
        generate_sentence(min(8, remaining)) for remaining in range(num_words, 0, -8)
    ).strip()


def generate_clean_documents(count: int, seed: int = 0) -> list[dict]:
    rng, langs = random.Random(seed), list(SYLLABLES)
    return [
        {
            "doc_id": n,
            "text": generate_text(rng, rng.randint(12, 90), langs[n % 3]),
            "lang": langs[n % 3],
        }
        | {"source": rng.choice(["hot", "hot", "Web", "books", "é"])}
        for n in range(count)
    ]


def generate_edge_case_documents() -> list[dict]:
    """Generate clean documents plus nulls, blank, junk and very long texts, and duplicate texts and rows."""
    rng, rows = random.Random(1), generate_clean_documents(60)
    long_text = generate_text(rng, 130_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "12 345 6,7 " * 9,
        "a\xa0b\u2003c\x1c! \x85 ÀB 😀\0",
    ]
    texts += [
        "spam " * 40,
        "one line of it\n" * 5 + generate_text(rng, 200),
        "x" * 3_000,
        "<|endoftext|> it's\n\n  ▁ so",
    ]
    texts += [
        long_text,
        long_text.replace(" ", "  ", 1) + " tail",
        rows[0]["text"],
        rows[0]["text"].upper(),
    ]
    rows += [
        {"doc_id": 100 + n, "text": text, "lang": "aa", "source": "hot"}
        for n, text in enumerate(texts)
    ]
    rows += [
        {"doc_id": -7, "text": generate_text(rng, 30)},
        {"text": generate_text(rng, 30), "source": "Web"},
        {},
    ]
    return [
        row | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for row in [*rows, rows[1], rows[1]]
    ]


def as_table(rows: Sequence[Mapping], name: str = "documents") -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def as_frame(
    spark: SparkSession, rows: Sequence[Mapping], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(as_table(rows, name))


def as_tuples(rows: Sequence[Mapping]) -> list[tuple]:
    return [tuple(row.values()) for row in as_table(rows).to_pylist()]


def write_source(folder: Path, **table_rows: Sequence[Mapping]) -> str:
    """Write each table as three Parquet files. Tables with no given rows are written empty."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                as_table(table_rows.get(name, [])[part::3], name),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, source: str, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{source}/{table}.parquet"))
        expected = connection.sql(load_equivalent_sql(query)).to_arrow_table()
    result = query(spark, source)
    assert result.columns == expected.column_names
    assert_rows(result, (tuple(row.values()) for row in expected.to_pylist()))
