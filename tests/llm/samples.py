"""Synthetic texts, vectors and edge-case rows for the tests."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanweave.sources.tables import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "id",
    "bytes",
    "n_rows",
    "node",
    "root",
    "cuts",
    "_salt",
    "place",
    "best",
    "vector",
    "order",
)
# Vectors that cannot be normalized: null, empty, all zeros, or containing null or non-finite values.
INVALID_VECTORS = (
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
)


def generate_text(seed: int, n_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate sentences of random words from a seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def replace_words(text: str, *positions: int, suffix: str = "x") -> str:
    """Return the text with `suffix` appended to the words at the given positions."""
    return " ".join(
        word + suffix * (i in positions) for i, word in enumerate(text.split(" "))
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a two-partition (doc_id, text) DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string").coalesce(2)
    )
