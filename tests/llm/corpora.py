"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "count",
    "size",
    "start",
    "end",
    "length",
    "label",
    "score",
    "words",
    "spans",
    "kept",
    "term",
    "depth",
)

_SYLLABLES = "ba ke li mo nu ra se ti vo zu än él ño да но".split()


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return words


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    ).coalesce(3)


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def edge_case_documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame with extra rows and columns that must not affect results.

    Adds an exact duplicate row, a duplicate ID with null text, a row with a null ID, and columns whose names
    collide with the operators' internal columns.
    """
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    edge_case_rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text)),
        (doc_id, None, None, None, None),
        (None, text, None, None, None),
    ]
    docs_df = documents(spark, texts).union(
        make_df(spark, edge_case_rows, DOCUMENT_SCHEMA).coalesce(1)
    )
    return docs_df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_NAMES))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect columns into a dict keyed by ``doc_id``, which must be unique.

    Values are scalars if a single column is requested and tuples otherwise.
    """
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
