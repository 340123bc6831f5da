"""Synthetic corpus data and shared test helpers."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept digest words key bucket node start ids toxic fold scan host path rule license containment item_id "
    "n_tokens place amount section total row _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two  spaces\r\n",
    "Éclair ÉCLAIR naïve İstanbul ΟΔΟΣ straße",
    "漢字かな 🙂 \x00    ",
    "it's 3.14, isn't it?... <|endoftext|> </s>",
    "x" * 30_000,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding extra columns to expose name collisions in operators."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {
        name: F.lit("unrelated")
        for name in CONFLICTING_COLUMNS
        if name not in column_types
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
