"""Builders for small synthetic text corpora."""

from importlib.resources import files
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row count size start length rank root first copies anchor digest set_id n_shingles lot"
    " toxic language edited seed host paths prefix position item_id value signal n_words"
).split()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of up to two partitions, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build English documents from a single source, numbered from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in zip(ids, texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CLASHING_COLUMNS, "a.b"])
    )


def words(rng: Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(rng, num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[position] = word
    return " ".join(tokens)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the package's reference SQL files in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        statement = (files("degreewatch.llm") / f"{name}.sql").read_text("utf-8")
        return connection.sql(statement).to_arrow_table()
