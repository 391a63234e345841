"""Small test corpora and reference implementations of shared steps. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from snowtrawl.llm.subwords import read_tokenizer
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba be di do fu ga ke li lo ma ne or pi ra se ta un vo".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded synthetic text in which short words recur often, as in natural language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        for _ in range(num_words)
    )


# Null, empty, blank and long texts, unusual characters, duplicate rows, and null and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "Ünïcode ΣΑΣ İ 日本語。  x  y \x1c\x00 😀's <|endoftext|>\n\n  end \n"),
    (6, generate_text(6, 30_000)),
    (7, "z" * 20_000),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (8, generate_text(9, 60)),
    (-9, generate_text(8, 60).upper()),
    (None, generate_text(10, 40)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus some that collide with operators' internal columns."""
    internal_names = (
        "_result",
        "doc_rank",
        "doc_hash",
        "document",
        "label",
        "part",
        "a.b",
    )
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, *internal_names))
    )


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def query_sample_rows(sample_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the sample documents and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        return sort_rows(connection.sql(sql).fetchall())


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None) -> list[int]:
    """Return the token IDs from encoding the whole text directly with the tokenizer."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
