"""Tests for the output tables of batch jobs, including after reruns and interruptions."""

from datetime import date

import pytest

from degreewatch import Rules
from degreewatch.jobs.backfill import Backfill
from degreewatch.jobs.consolidate import Consolidation
from degreewatch.jobs.incremental import IncrementalTotals
from degreewatch.jobs.reconcile import Reconciliation
from degreewatch.jobs.repair import PayloadRepair
from degreewatch.jobs.retention import RetainedHistory
from degreewatch.jobs.strict import StrictRun
from degreewatch.jobs.takeover import Takeover
from degreewatch.sources.tables import SCHEMAS
from tests.builders import at, make_df, make_record, collect_sorted_rows


def read_totals(table):
    return collect_sorted_rows(
        table.read(), "record_key", "temperature_sum", "reading_count"
    )


def fail(*_):
    raise OSError("disk full")


def test_backfill_overwrites_its_tables(spark, tmp_path):
    common_records = [make_record(0, 0, 20, "cool"), make_record(1, 0, "?")]
    Backfill(spark, str(tmp_path)).run(
        make_df(spark, [*common_records, make_record(2, 0, 30, "gone")])
    )
    job = Backfill(spark, str(tmp_path))
    job.run(make_df(spark, [*common_records, make_record(2, 0, 40, "hot")]))

    assert read_totals(job.averages) == [("cool", 20, 1), ("hot", 40, 1)]
    assert collect_sorted_rows(job.alerts.read(), "record_key") == [("hot",)]
    assert collect_sorted_rows(job.quarantine.read(), "payload") == [("?",)]


@pytest.mark.parametrize("job", [IncrementalTotals, PayloadRepair, Takeover])
@pytest.mark.parametrize(
    "change", [{"window_seconds": 7}, {"threshold": -3}, {"exact_mean": True}]
)
def test_resuming_with_different_rules_is_rejected(spark, tmp_path, job, change):
    job(spark, str(tmp_path))
    job(spark, str(tmp_path))
    with pytest.raises(
        ValueError, match="window 60s grace 60s threshold 23 truncated mean"
    ):
        job(spark, str(tmp_path), Rules(**change))


def test_reconciliation_requires_rules_of_latest_backfill(spark, tmp_path):
    for rules in (Rules(), Rules(grace_seconds=5)):
        Backfill(spark, str(tmp_path), rules).run(
            make_df(spark, [make_record(0, 0, 20)])
        )
    Reconciliation(spark, str(tmp_path), Rules(grace_seconds=5))
    for rules in (Rules(), Rules(grace_seconds=5, threshold=30)):
        with pytest.raises(ValueError, match="grace 5s threshold 23"):
            Reconciliation(spark, str(tmp_path), rules)


def test_changed_input_with_same_row_count_is_reprocessed(spark, tmp_path):
    def make_records_df(temperature):
        return make_df(
            spark,
            [
                make_record(0, 0, temperature),
                make_record(1, 500, 0, "b"),
                make_record(2, 0, 10),
            ],
        )

    Backfill(spark, str(tmp_path / "late")).run(make_records_df(20))
    report_df = Reconciliation(spark, str(tmp_path / "late")).run(make_records_df(40))
    assert collect_sorted_rows(report_df, "live_avg", "full_avg") == [(40.0, 25.0)]

    repair = PayloadRepair(spark, str(tmp_path / "repair"))
    for temperature in (20, 40):
        repair.run(
            make_records_df(temperature), make_df(spark, [], SCHEMAS["payload_fixes"])
        )
    assert read_totals(repair.totals) == [("a", 50, 2), ("b", 0, 1)]


def test_late_readings_are_merged_once(spark, tmp_path):
    on_time = [
        (0, 20, "missed"),
        (0, 30, "false"),
        (0, 30, "untouched"),
        (500, 1, "clock"),
    ]
    late = [(0, 40, "missed"), (0, 10, "false"), (0, 5, "only late")]
    records_df = make_df(
        spark,
        [
            make_record(offset, *reading)
            for offset, reading in enumerate(on_time + late)
        ],
    )
    Backfill(spark, str(tmp_path)).run(records_df)

    for _ in range(2):
        job = Reconciliation(spark, str(tmp_path))
        assert collect_sorted_rows(
            job.run(records_df), "record_key", "live_avg", "full_avg", "outcome"
        ) == [
            ("false", 30.0, 20.0, "false_alert"),
            ("missed", 20.0, 30.0, "missed_alert"),
            ("only late", None, 5.0, "same"),
        ]
    assert read_totals(job.stored.averages) == [
        ("clock", 1, 1),
        ("false", 40, 2),
        ("missed", 60, 2),
        ("only late", 5, 1),
        ("untouched", 30, 1),
    ]
    assert collect_sorted_rows(job.stored.alerts.read(), "record_key") == [
        ("missed",),
        ("untouched",),
    ]
    assert collect_sorted_rows(job.late_readings.read(), "record_offset") == [
        (4,),
        (5,),
        (6,),
    ]


def test_reconciliation_ingests_records_added_after_backfill(spark, tmp_path):
    records = [make_record(0, 0, 1)]
    Backfill(spark, str(tmp_path)).run(make_df(spark, records))
    records += [
        make_record(1, 0, 10),
        make_record(2, 500, 0, "clock"),
        make_record(3, 0, 100),
    ]
    job = Reconciliation(spark, str(tmp_path))
    job.run(make_df(spark, records))
    assert read_totals(job.stored.averages) == [("a", 111, 3), ("clock", 0, 1)]


def test_repair_ingests_records_added_since_previous_run(spark, tmp_path):
    records = [make_record(0, 0, "?"), make_record(1, 0, 85), make_record(2, 0, 100)]
    fixes = [(1, 0, 0, '{"temperature":1}'), (2, 0, 1, '{"temperature":10}')]
    job = PayloadRepair(spark, str(tmp_path))
    for snapshot in (records[:1], records):
        job.run(
            make_df(spark, snapshot), make_df(spark, fixes, SCHEMAS["payload_fixes"])
        )
    assert read_totals(job.totals) == [("a", 111, 3)]


def test_fixes_are_idempotent_and_can_be_superseded(spark, tmp_path):
    payload_key_pairs = [
        ("?", "mended"),
        (85, "spoiled"),
        ("?", "broken"),
        (20, "untouched"),
    ]
    records_df = make_df(
        spark,
        [
            make_record(offset, 0, *pair)
            for offset, pair in enumerate(payload_key_pairs)
        ],
    )
    fixes = [(1, 0, 0, '{"temperature":30}'), (2, 0, 1, None), (3, 0, 77, "{}")]
    job = PayloadRepair(spark, str(tmp_path))

    def apply_fixes(fixes):
        report_df = job.run(records_df, make_df(spark, fixes, SCHEMAS["payload_fixes"]))
        return collect_sorted_rows(report_df, "record_key", "old_avg", "new_avg")

    assert apply_fixes(fixes) == [("mended", None, 30.0), ("spoiled", 85.0, None)]
    assert apply_fixes(fixes) == []
    assert read_totals(job.totals) == [("mended", 30, 1), ("untouched", 20, 1)]
    assert collect_sorted_rows(job.quarantine.read(), "record_key") == [
        ("broken",),
        ("spoiled",),
    ]

    assert apply_fixes([*fixes, (4, 0, 1, '{"temperature":21}')]) == [
        ("spoiled", None, 21.0)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "record_key") == [("broken",)]


def test_migration_does_not_double_count(spark, tmp_path):
    saved_totals_df = make_df(
        spark, [(1, "a", at(0), 47, 2), (2, "b", at(0), 5, 1)], SCHEMAS["saved_totals"]
    )
    initial_records = [make_record(0, 30, 25)]
    for records in (
        initial_records,
        [*initial_records, make_record(1, 40, 28), make_record(2, 40, 9, "c")],
    ):
        job = Takeover(spark, str(tmp_path))
        job.restore(saved_totals_df)
        job.merge(make_df(spark, records))
    assert read_totals(job.totals) == [("a", 100, 4), ("b", 5, 1), ("c", 9, 1)]
    origins = collect_sorted_rows(job.totals.read(), "record_key", "origin")
    assert origins == [("a", "both"), ("b", "saved"), ("c", "new")]


def test_migration_resumes_with_newer_records_and_rejects_partial_overlap(
    spark, tmp_path
):
    records = [make_record(0, 30, 28), make_record(1, 40, 25), make_record(2, 50, 1)]
    job = Takeover(spark, str(tmp_path))
    job.restore(make_df(spark, [(1, "a", at(0), 47, 2)], SCHEMAS["saved_totals"]))
    job.merge(make_df(spark, records[:1]))
    job.totals.upsert = fail
    with pytest.raises(OSError):
        job.merge(make_df(spark, records))

    job = Takeover(spark, str(tmp_path))
    job.merge(make_df(spark, records[1:2]))
    with pytest.raises(ValueError, match="overlap"):
        job.merge(make_df(spark, records[1:]))
    assert read_totals(job.totals) == [("a", 100, 4)]


def test_interrupted_repair_does_not_double_count(spark, tmp_path):
    records = [make_record(0, 0, 85), make_record(1, 0, 10), make_record(2, 0, "?")]
    fixes_df = make_df(
        spark, [(1, 0, 0, '{"temperature":1}')], SCHEMAS["payload_fixes"]
    )
    job = PayloadRepair(spark, str(tmp_path))
    job.run(make_df(spark, records[:1]), fixes_df)
    job.totals.upsert = fail
    with pytest.raises(OSError):
        job.run(make_df(spark, records), fixes_df)

    job = PayloadRepair(spark, str(tmp_path))
    job.run(make_df(spark, records), fixes_df)
    assert read_totals(job.totals) == [("a", 11, 2)]
    assert collect_sorted_rows(job.quarantine.read(), "payload") == [("?",)]


def test_consolidation_deduplicates_per_source_and_is_idempotent(spark, tmp_path):
    records_df = make_df(spark, [make_record(7, -1, 20), make_record(8, 0, "?")] * 2)
    history_df = make_df(
        spark, [(7, None, at(0), None, None)] * 2, SCHEMAS["reading_history"]
    )
    job = Consolidation(spark, str(tmp_path))
    for _ in range(2):
        job.run(
            records_df,
            records_df,
            history_df,
            make_df(spark, [("a", 3, None, None, None)], SCHEMAS["sensors"]),
        )
    assert collect_sorted_rows(job.readings.read()) == [
        ("broker", 0, 7, "a", 3, -1, date(1969, 12, 31), 20, 40),
        ("feed", 0, 7, "a", 3, -1, date(1969, 12, 31), 20, 40),
        ("logger", None, 7, None, None, 0, date(1970, 1, 1), None, None),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "source", "payload") == [
        ("broker", "?"),
        ("feed", "?"),
    ]


def test_expired_readings_are_rolled_up_once_despite_interrupted_load(spark, tmp_path):
    def load_history(job, count, cutoff):
        job.load(
            make_df(spark, history_rows[:count], SCHEMAS["reading_history"]), at(cutoff)
        )

    readings = [
        (1, 0, 1),
        (2, 99, 10),
        (3, 100, 100),
        (3, 100, 100),
        (4, 5, None),
        (5, 7, 1000),
    ]
    history_rows = [
        (reading_id, None, at(ts), temperature, None)
        for reading_id, ts, temperature in readings
    ]
    job = RetainedHistory(spark, str(tmp_path))
    load_history(job, 3, cutoff=50)
    job.readings.replace = fail
    with pytest.raises(OSError):
        load_history(job, 5, cutoff=100)

    job = RetainedHistory(spark, str(tmp_path))
    for _ in range(2):
        load_history(job, 6, cutoff=100)
    assert collect_sorted_rows(job.read()) == [
        ("daily", None, 0, None, 4, 3, 1011, 1, 1000, 0, None),
        ("raw", None, 100, 3, 1, 1, 100, 100, 100, 0, None),
    ]


def test_repeated_and_interrupted_loads_do_not_double_count(spark, tmp_path):
    records = [make_record(0, 0, 1), make_record(0, 0, 1), make_record(1, 0, "?")]
    job = IncrementalTotals(spark, str(tmp_path))
    job.load(make_df(spark, records))
    job.load(make_df(spark, records))

    records += [make_record(2, 1, 10), make_record(3, 1, "??")]
    job.totals.upsert = fail
    with pytest.raises(OSError):
        job.load(make_df(spark, records))

    records += [
        make_record(4, 2, 100),
        make_record(5, 2, "???"),
        make_record(0, 3, 1000, partition=1),
    ]
    job = IncrementalTotals(spark, str(tmp_path))
    job.load(make_df(spark, records))
    assert read_totals(job.totals) == [("a", 1111, 4)]
    assert collect_sorted_rows(job.quarantine.read(), "payload") == [
        ("?",),
        ("??",),
        ("???",),
    ]


def test_strict_mode_stops_only_partition_with_invalid_payload(spark, tmp_path):
    records = [
        make_record(0, 0, 30),
        make_record(1, 0, "", None),
        make_record(2, 0, 50),
    ]
    records.append(make_record(7, 0, 20, partition=1))
    job = StrictRun(spark, str(tmp_path))
    job.run(make_df(spark, records))

    report = collect_sorted_rows(job.report.read())
    assert report == [(0, 1, "empty payload", 1, 2, 1), (1, None, None, 1, 0, 0)]
    assert collect_sorted_rows(job.averages.read(), "record_offset") == [(0,), (7,)]
    assert collect_sorted_rows(job.alerts.read(), "record_offset") == [(0,)]
    assert job.stopped_partitions() == 1
