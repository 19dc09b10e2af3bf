"""Builders for small test inputs. Times are given in seconds since the epoch."""

import json
import uuid
from collections import namedtuple
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from degreewatch.sources.tables import SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

Record = namedtuple("Record", "record_key payload ts partition_id record_offset")

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds):
    return EPOCH + timedelta(seconds=seconds)


def make_record(offset, seconds, temperature, key="a", partition=0):
    """Build a record with a valid payload, or use a non-numeric ``temperature`` as the raw payload."""
    is_number = isinstance(temperature, int | float)
    payload = (
        json.dumps({"temperature": temperature, "humidity": 40})
        if is_number
        else temperature
    )
    return Record(key, payload, at(seconds), partition, offset)


def make_arrow_table(rows, schema):
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(columns)
        }
    )


def make_df(spark, rows, schema=SCHEMAS["sensor_records"]):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def add_parquet_file(directory, rows, schema=SCHEMAS["sensor_records"]):
    """Add a Parquet file to a directory atomically, as a streaming file source requires."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), Path(directory, f".{filename}"))
    Path(directory, f".{filename}").rename(Path(directory, filename))
    return str(directory)


def write_data_dir(data_dir, **tables):
    """Write a data directory with the given rows per table. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        add_parquet_file(table_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns):
    """Collect columns (default: all) as sorted tuples, nulls first, with times in epoch seconds."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    return (value - EPOCH).total_seconds() if isinstance(value, datetime) else value
