"""Tests for the Kafka source and for replaying stored records."""

import random

import pytest

from degreewatch.sources.broker import Subscription, as_wire_records, as_text_records
from degreewatch.sources.replay import Replay
from degreewatch.sources.tables import RECORD_SCHEMA, stream_files
from tests.awkward import generate_edge_case_records
from tests.builders import at, make_df, make_record, collect_sorted_rows

KAFKA_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def test_subscription_defaults_to_earliest_offsets():
    assert Subscription(max_batch_records=1000).source_options() == {
        "kafka.bootstrap.servers": "localhost:9092",
        "subscribe": "temperatures",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_truststore_enables_tls_and_repr_omits_password():
    # Dummy password for testing only.
    subscription = Subscription(truststore="trust.jks", truststore_password="made-up")
    options = subscription.source_options()
    assert options["kafka.security.protocol"] == "SSL"
    assert options["kafka.ssl.truststore.location"] == "trust.jks"
    assert options["kafka.ssl.truststore.password"] == "made-up"
    assert "made-up" not in repr(subscription)


def test_kafka_rows_are_filtered_by_exact_topic_and_decoded(spark):
    topics = ["temperatures", "Temperatures", "temperatures-2"]
    rows = [(b"", None, topic, 3, 7, at(1)) for topic in topics]
    records = as_text_records(
        as_wire_records(make_df(spark, rows, KAFKA_SCHEMA)), "temperatures"
    )
    assert records.dtypes == make_df(spark, []).dtypes
    assert collect_sorted_rows(records) == [("", None, 1, 3, 7)]


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    # Synthetic keys, sampled from the boundary values of the valid UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "41 80 8f 90 9f a0 bf c0 c2 e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    rng = random.Random(5)
    keys = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(1, 6))) for _ in range(5000)
    ]
    rows = [(key, key, "t", 0, offset, at(0)) for offset, key in enumerate(keys)]
    records = as_text_records(as_wire_records(make_df(spark, rows, KAFKA_SCHEMA)), "t")
    expected = [
        (offset, key.decode(errors="replace")) for offset, key in enumerate(keys)
    ]
    assert collect_sorted_rows(records, "record_offset", "record_key") == expected


def test_stream_files_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_files(spark, str(tmp_path / "missing"), RECORD_SCHEMA)


def collect_replay_batches(replay, tmp_path, *columns):
    batches = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df, *columns))
    )
    with replay:
        replay.play(writer.option("checkpointLocation", str(tmp_path)).start())
    return batches


def test_offset_order_replay_delivers_all_records_in_order_per_partition(
    spark, tmp_path
):
    records = generate_edge_case_records()
    replay = Replay.in_offset_order(make_df(spark, records), min_slices=4)
    batches = collect_replay_batches(replay, tmp_path, "partition_id", "record_offset")
    by_partition = sorted(
        (row for batch in batches for row in batch), key=lambda row: row[0]
    )
    assert len(batches) == 4
    assert by_partition == sorted(record[3:] for record in records)


def test_time_order_replay_delivers_batches_in_timestamp_order(spark, tmp_path):
    records = make_df(spark, generate_edge_case_records())
    batches = collect_replay_batches(
        Replay.in_time_order(records, min_slices=3), tmp_path, "ts"
    )
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        records, "ts"
    )


def test_replay_batches_are_evenly_sized_despite_offset_gap(spark, tmp_path):
    records = [make_record(n + 10**12 * (n >= 390), 0, 1) for n in range(400)]
    batches = collect_replay_batches(
        Replay.in_offset_order(make_df(spark, records), 4), tmp_path, "ts"
    )
    assert [len(batch) for batch in batches] == [100] * 4
