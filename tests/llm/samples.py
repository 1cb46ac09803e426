"""Small synthetic corpora and pure-Python reference helpers for testing the text operators."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "Kept",
    "score",
    "size",
    "text_key",
    "node",
    "spans",
    "ids",
    "_0",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "co",
        "der",
        "é",
        "fi",
        "ga",
        "ho",
        "ing",
        "lo",
        "mü",
        "re",
        "the",
    ]
    words = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate IDs and duplicate rows."""
    long_text = generate_text(900, 30_000)
    duplicate_text = generate_text(901, 60)
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\r\n", None),
        (None, duplicate_text, "books"),
        (None, None, None),
        (None, generate_text(902, 50), "web"),
        (7, duplicate_text, "books"),
        (7, duplicate_text, "books"),
        (7, generate_text(903, 40), "web"),
        (5, duplicate_text.replace(" ", "\n \x0b", 3), "Web"),
        (8, long_text, "books"),
        (9, long_text + " more", "web"),
        (10, "x" * 200_000, "web"),
        (-4, "Ünï cödé 😀\0  text\u0085", ""),
        (2**63 - 1, "one", "web"),
    ]


def documents(records, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns to test for column name collisions."""
    extra_columns = (
        lit(index).alias(name) for index, name in enumerate(CONFLICTING_COLUMNS)
    )
    return (
        make_df(DOCUMENT_SCHEMA, *records)
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )


def read_column_by_id(path: Path, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by `doc_id`."""
    return {row["doc_id"]: row[column] for row in pq.read_table(path).to_pylist()}


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
