"""Run streaming jobs batch by batch, with restarts and simulated crashes in between."""

import random
from pathlib import Path

from degreewatch.sources.tables import RECORD_SCHEMA, stream_files
from tests.builders import add_parquet_file


class FileStreamSource:
    """A directory of record files and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir):
        self.folder = Path(base_dir, "feed")
        self.folder.mkdir()
        self.stream = stream_files(spark, str(self.folder), RECORD_SCHEMA)

    def run(self, job, *records):
        """Append any given records, run the job on all available input, and stop it."""
        if records:
            add_parquet_file(self.folder, records)
        return job.drain(self.stream)


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash after the last batch's writes."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def in_offset_order(records, parts):
    """Split each partition into uneven batches in offset order. Duplicates may span batches."""
    rng = random.Random(parts)
    batches = [[] for _ in range(parts)]
    for partition in sorted({record.partition_id for record in records}):
        partition_records = [
            record for record in records if record.partition_id == partition
        ]
        partition_records.sort(key=lambda record: record.record_offset)
        bounds = [
            0,
            *sorted(rng.randint(0, len(partition_records)) for _ in range(parts - 1)),
            len(partition_records),
        ]
        for batch, start, end in zip(batches, bounds, bounds[1:]):
            batch += partition_records[start:end]
    return batches


def in_any_order(records, parts):
    """Split the records into batches round-robin, ignoring offsets and timestamps."""
    return [records[batch_index::parts] for batch_index in range(parts)]
