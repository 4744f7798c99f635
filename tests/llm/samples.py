"""Sample texts and test helpers. All texts are synthetic, including toxic and corrupted ones."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 ... !?",
    "ÉCOLE École İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003em\x1cseparator\x00null",
    "日本語のテキスト 🙂👩‍👩‍👧 𝛼𝛽",
    "  it's   spaced \n\n out  ",
    "a" * 70_000,
]

# One row per edge-case text, plus a duplicate row and a row with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9_000),
    (9_003, "x"),
    (None, "a row without an id"),
]


def random_text(rng: random.Random, n_words: int, alphabet: str = "adeilnorst") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of tuples to a multiset for order-independent comparison."""
    return Counter(to_tuples(rows) if hasattr(rows, "columns") else rows)


def read(folder: str, table: str):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
