"""Synthetic document generators and brute-force reference implementations."""

from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "row row_key row_no digest node root group size score kept copy rate length weight evidence "
    "document rank position unit vector values places label pair side a.b"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that clash with internal names."""
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def words(seed: int, count: int) -> list[str]:
    """Generate random words; each seed yields a different sequence."""
    rng = Random(seed)
    letters = "bcdfghjkpqvwxzéß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(original: list[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    edited = list(original)
    for index in Random(seed).sample(range(len(edited)), num_edits):
        edited[index] = f"edit{seed}"
    return " ".join(edited)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + 5])
        for n in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def similar(one: set, other: set) -> bool:
    return bool(one) and 4 * len(one & other) >= 3 * len(one | other)


def brute_force_components(items: Mapping, is_linked: Callable) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    components = {key: {key} for key in items}
    for left, right in combinations(items, 2):
        if right not in components[left] and is_linked(items[left], items[right]):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def run_duckdb_query(sql: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL query in DuckDB with the given DataFrames registered as tables."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return pa.table(connection.sql(sql))
