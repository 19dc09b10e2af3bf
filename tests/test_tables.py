"""Tests that table writes are atomic and idempotent across retries and failures."""

import pytest

from degreewatch.sinks.tables import BatchLog, DeduplicatedLog, VersionedTable
from tests.builders import make_df, collect_sorted_rows

SCHEMA = "name STRING, value INT"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_batch_log_append_is_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    log.append(rows(("a", 1)), 0)
    log.append(rows(("a", 1)), 0)
    log.append(rows(("b", 2)), 1)
    assert collect_sorted_rows(log.read()) == [("a", 1, 0), ("b", 2, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(log.read())


def test_failed_write_exposes_no_partial_data(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS name", "int(6 DIV (3 - id)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        log.append(failing_df, 0)
    log.append(rows(("a", 1)), 0)
    assert collect_sorted_rows(log.read()) == [("a", 1, 0)]


@pytest.mark.parametrize("max_changes", [0, 1, 100])
def test_upsert_inserts_updates_and_deletes_rows(spark, tmp_path, rows, max_changes):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"], max_changes)
    table.upsert(
        rows(("kept", 1), ("changed", 1), ("deleted", 1), ("revived", 1), (None, 1))
    )
    table.upsert(
        rows(("changed", 2), ("deleted", 0), ("revived", 0)), delete_where="value = 0"
    )
    table.upsert(rows(("changed", None), ("revived", 3), ("new", 3), (None, 3)))
    current_rows = collect_sorted_rows(table.read())
    assert current_rows == [
        (None, 3),
        ("changed", None),
        ("kept", 1),
        ("new", 3),
        ("revived", 3),
    ]


def test_versions_are_immutable_and_previous_version_stays_readable(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.replace(rows(("a", 1)), 0)
    assert table.replace(rows(("b", 2)), 1)
    assert not table.replace(rows(("c", 3)), 1)
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]


@pytest.mark.parametrize(
    ("max_changes", "held"), [(100, [("c", 2)]), (0, [("a", 1), ("c", 2)])]
)
def test_read_version_returns_only_rows_stored_in_that_version(
    spark, tmp_path, rows, max_changes, held
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"], max_changes)
    table.upsert(rows(("a", 1), ("b", 1)))
    table.upsert(rows(("b", 0), ("c", 2)), delete_where="value = 0")
    rows_by_version = [
        collect_sorted_rows(table.read_version(version)) for version in range(3)
    ]
    assert rows_by_version == [[("a", 1), ("b", 1)], held, []]


def test_cleanup_removes_only_versions_written_by_same_instance(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not the table's")
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(rows())
    reopened_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for _ in range(3):
        reopened_table.replace(rows())
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == [
        "0000000000-full",
        "0000000002-full",
        "0000000003-full",
        "notes.txt",
    ]


def test_deduplicated_log_drops_duplicates_across_batches(spark, tmp_path, rows):
    batches = [[("a", 1), ("a", 1)], [("bb", 2)], [], [("a", 1), ("c", 3)]]
    for batch_id, batch in enumerate(batches):
        log = DeduplicatedLog(
            spark, str(tmp_path / "log"), SCHEMA, ["name"], "length(name)", "value"
        )
        log.append(rows(*batch), batch_id)
    assert collect_sorted_rows(log.read()) == [("a", 1, 0), ("bb", 2, 1), ("c", 3, 3)]


def test_deduplicated_log_skips_reading_non_overlapping_batches(spark, tmp_path, rows):
    log = DeduplicatedLog(spark, str(tmp_path / "log"), SCHEMA, ["value"], "0", "value")
    log.append(rows(("a", 1), ("a", 2)), 0)
    log.append(rows(("a", 3), ("a", 4)), 1)
    for file in (tmp_path / "log" / "batch_id=0").glob("*.parquet"):
        file.write_text("made unreadable for the test")
    log.append(rows(("a", 4), ("a", 5)), 2)
    assert collect_sorted_rows(log.read_batches(2)) == [("a", 5)]
