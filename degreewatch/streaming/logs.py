"""Trace logs of the input stream: one line per raw record, and one per valid reading."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from degreewatch.functions.messages import format_raw_record, format_reading
from degreewatch.operators.decoding import POSITION_COLUMNS, decode
from degreewatch.plans.inputs import stream_for_decoding
from degreewatch.session import new_work_dir
from degreewatch.sources.tables import stream_table
from degreewatch.streaming.job import StreamJob

RAW_LINE_SCHEMA = "partition_id BIGINT, record_offset BIGINT, line STRING"
READING_LINE_SCHEMA = (
    "partition_id BIGINT, record_offset BIGINT, record_key STRING, ts TIMESTAMP, temperature INT,"
    " line STRING"
)


def format_raw_lines(records: DataFrame) -> DataFrame:
    """Format each record's key and payload as a log line."""
    return records.select(*POSITION_COLUMNS, format_raw_record().alias("line"))


def format_reading_lines(decoded: DataFrame) -> DataFrame:
    """Return each valid record's temperature and a log line with its temperature and humidity.

    Records with a null key are included.
    """
    valid = decoded.where("is_valid")
    return valid.select(
        *POSITION_COLUMNS,
        "record_key",
        "ts",
        "temperature",
        format_reading().alias("line"),
    )


class _LineLog(StreamJob):
    """A stateless job that appends to ``log`` through Spark's exactly-once file sink."""

    schema: str

    @abstractmethod
    def lines(self, records: DataFrame) -> DataFrame:
        """Return the log rows to append."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        sink = self.lines(records).writeStream.format("parquet")
        return sink.option("path", f"{self.folder}/log")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/log")


class RawRecordLog(_LineLog):
    """Logs every record as it arrives, before any decoding."""

    schema = RAW_LINE_SCHEMA

    def lines(self, records: DataFrame) -> DataFrame:
        return format_raw_lines(records)


class ReadingLog(_LineLog):
    """Logs the measurements of every valid record."""

    schema = READING_LINE_SCHEMA

    def lines(self, records: DataFrame) -> DataFrame:
        return format_reading_lines(decode(records))


def raw_record_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``sensor_records`` into a log of ``key => payload`` lines and return it."""
    job = RawRecordLog(spark, new_work_dir(spark, "raw-log"))
    return job.drain(stream_table(spark, data_dir, "sensor_records"))


def reading_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``sensor_records`` into a log of decoded readings and return it."""
    job = ReadingLog(spark, new_work_dir(spark, "reading-log"))
    return job.drain(stream_for_decoding(spark, data_dir))
