"""Pre- and post-processing shared by the suffix array and suffix tree indexes.

A *window* is a sequence of units (bytes or words) of the minimum repeat length. Its *anchor* is its
minimizer: the smallest fingerprint among its substrings of a fixed shorter length. Equal windows
therefore have equal anchors (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Consecutive windows with the same anchor form a *segment*. A segment whose
anchor occurs only once cannot contain a repeat and is never shuffled. Identical segments are
deduplicated before indexing. Fingerprints only select candidates; the index compares actual text.

An index cannot match across segment boundaries, so it reports a long repeat as a chain of
overlapping *pieces*. Their union is the text to remove, and ``assemble_maximal_repeats`` combines
them into complete repeats.

*Texts* have a ``key``, the ``text`` as bytes and its number of ``copies``. *Spans*, such as pieces,
have the ``key`` of their text, and a ``start`` and a ``length`` in units.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    inline,
    sort_array,
    struct,
)

from degreewatch.llm.batches import Columns, map_blocks, utf8
from degreewatch.llm.hashing import window_hashes, window_minima
from degreewatch.llm.ragged import Ragged, run_start_mask, ranges
from degreewatch.llm.tables import Store, document_key, scratch_tables
from degreewatch.llm.words import split_words
from degreewatch.session import materialize

SPAN_SCHEMA = "key BINARY, start INT, length INT"

# Computing anchors takes many passes over 8 bytes per unit, so keep blocks within the CPU cache.
_ANCHOR_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class Unit:
    """Matching granularity: how to encode a batch as integers, and split and rejoin a text."""

    numbers: Callable[[Ragged], Ragged]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes


BYTES = Unit(lambda texts: texts, bytes, bytes, b"")
WORDS = Unit(lambda texts: split_words(texts).hashes, bytes.split, b" ".join, b" ")


@dataclass(frozen=True)
class Segments:
    """The ``distinct`` segments, as texts with an ``anchor``, and their locations (``places``)."""

    distinct: DataFrame
    places: DataFrame

    def locate(self, pieces: DataFrame) -> DataFrame:
        """Map segment-relative spans to spans in every source text containing the segment."""
        relative_spans = pieces.selectExpr("key AS digest", "start AS shift", "length")
        return self.places.join(relative_spans, "digest").selectExpr(
            "key", "start + shift AS start", "length"
        )


def to_keyed_texts(documents: DataFrame) -> DataFrame:
    """Convert each document to a ``key``, ``text``, ``copies`` row."""
    return documents.select(
        document_key().alias("key"), utf8("text"), expr("1L AS copies")
    )


def find_candidate_segments(
    texts: DataFrame, unit: Unit, window: int, anchor_length: int, store: Store
) -> Segments:
    """Find the segments that may contain a repeat. Each repeated window is in exactly one."""
    kernel = partial(
        _split_into_segments, unit=unit, window=window, anchor_length=anchor_length
    )
    schema = f"{SPAN_SCHEMA}, anchor BIGINT, uses BIGINT"
    with scratch_tables(texts.sparkSession, "segments") as store_temp:
        segments = store_temp(map_blocks(texts, kernel, schema, _ANCHOR_BLOCK_BYTES))
        anchor_counts = segments.groupBy("anchor").agg(F.sum("uses").alias("uses"))
        spans = segments.drop("uses").join(
            store_temp(anchor_counts.where("uses > 1")), "anchor", "semi"
        )
        candidates = store_temp(
            with_span_text(texts, spans, unit, store_temp).drop("before", "after")
        )
        distinct = candidates.groupBy(col("digest").alias("key"), "anchor", "text").agg(
            F.sum("copies").alias("copies")
        )
        return Segments(
            store(distinct), store(candidates.select("digest", "key", "start"))
        )


def _split_into_segments(
    block: pa.RecordBatch, unit: Unit, window: int, anchor_length: int
) -> Columns:
    """Split texts into segments, capped at the number of windows one anchor occurrence covers."""
    units = unit.numbers(Ragged.of_binary(block["text"]))
    max_windows = window - anchor_length + 1
    fingerprints = window_hashes(units.values, anchor_length)
    anchors = window_minima(fingerprints, max_windows)
    limits = np.maximum(units.offsets[1:] - window + 1, units.offsets[:-1])
    boundaries = np.union1d(
        np.flatnonzero(run_start_mask(anchors)), np.r_[units.offsets, limits]
    )
    has_windows = boundaries[:-1] < limits[units.row_of(boundaries[:-1])]
    run_starts = boundaries[:-1][has_windows]
    run_ends = boundaries[1:][has_windows]
    n_parts = -((run_starts - run_ends) // max_windows)
    starts = np.repeat(run_starts, n_parts) + max_windows * ranges(0, n_parts)
    n_windows = np.minimum(np.repeat(run_ends, n_parts) - starts, max_windows)
    rows = units.row_of(starts)
    recurrences = _recurs_nearby(fingerprints, anchors, max_windows)
    self_repeating = np.searchsorted(
        recurrences, starts + n_windows - 1
    ) > np.searchsorted(recurrences, starts)
    return {
        "key": block["key"].take(rows),
        "start": starts - units.offsets[rows],
        "length": n_windows + window - 1,
        "anchor": anchors[starts].view(np.int64),
        "uses": block["copies"].to_numpy()[rows] + self_repeating,
    }


def _recurs_nearby(
    fingerprints: np.ndarray, anchors: np.ndarray, max_windows: int
) -> np.ndarray:
    """Find the windows that start with their anchor and have it recur in the next window.

    A segment can contain a duplicate window only if one of these precedes its last window.
    """
    leading = np.flatnonzero(fingerprints[:-max_windows] == anchors[:-1])
    return leading[anchors[leading] == anchors[leading + 1]]


def with_span_text(
    texts: DataFrame, spans: DataFrame, unit: Unit, store: Store
) -> DataFrame:
    """Add the ``text``, its ``digest`` and the source's ``copies`` to each distinct span.

    ``before`` and ``after`` hold the adjacent units, or null at the start or end of the source.
    """
    span_fields = spans.drop("key")
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct(*span_fields.columns)).alias("spans")
    )
    schema = (
        f"key BINARY, {span_fields.schema.toNullable().toDDL()}, copies BIGINT,"
        " text BINARY, digest BINARY, before BINARY, after BINARY"
    )
    sources = texts.select("key", "text", "copies").join(store(spans_by_key), "key")
    return map_blocks(sources, partial(_extract_span_text, unit=unit), schema)


def _extract_span_text(block: pa.RecordBatch, unit: Unit) -> Columns:
    spans = pa.RecordBatch.from_struct_array(block["spans"].flatten())
    rows = np.repeat(np.arange(len(block)), block["spans"].value_lengths())
    starts = spans["start"].to_numpy()
    ends = starts + spans["length"].to_numpy()
    sources = [unit.split(text) for text in block["text"].to_pylist()]
    texts, before, after = [], [], []
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        units = sources[row]
        texts.append(unit.join(units[start:end]))
        before.append(unit.join(units[start - 1 : start]) if start else None)
        after.append(unit.join(units[end : end + 1]) or None)
    return {
        **dict(zip(spans.column_names, spans.columns)),
        "key": block["key"].take(rows),
        "copies": block["copies"].take(rows),
        "text": texts,
        "digest": [blake2b(text, digest_size=16).digest() for text in texts],
        "before": before,
        "after": after,
    }


def remove_spans(documents: DataFrame, spans: DataFrame, unit: Unit) -> DataFrame:
    """Remove the given spans from each document.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the ``removed`` runs and the ``kept`` bytes. The
    merged spans are materialized, so the result does not depend on their source tables.
    """
    keyed_docs = documents.select("doc_id", document_key().alias("key"), utf8("text"))
    schema = (
        f"doc_id {keyed_docs.schema['doc_id'].dataType.simpleString()}, n_units BIGINT,"
        " n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    )
    with_runs = keyed_docs.join(materialize(_covered_runs(spans)), "key", "left")
    return map_blocks(with_runs, partial(_remove_spans_kernel, unit=unit), schema)


def _remove_spans_kernel(block: pa.RecordBatch, unit: Unit) -> Columns:
    unit_counts = []
    removed_counts = []
    cleaned_texts = []
    all_runs = [runs or [] for runs in block["runs"].to_pylist()]
    for units, runs in zip(map(unit.split, block["text"].to_pylist()), all_runs):
        boundaries = [
            0,
            *(run[field] for run in runs for field in ("start", "end")),
            len(units),
        ]
        gaps = [
            units[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
            if start < end
        ]
        unit_counts.append(len(units))
        removed_counts.append(len(units) - sum(map(len, gaps)))
        cleaned_texts.append(unit.separator.join(map(unit.join, gaps)))
    return {
        "doc_id": block["doc_id"],
        "n_units": unit_counts,
        "n_removed": removed_counts,
        "removed": all_runs,
        "kept": cleaned_texts,
    }


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each text."""
    runs = _covered_runs(spans).select("key", inline("runs"))
    return runs.selectExpr("key", "start", "end - start AS length")


def _covered_runs(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted array of ``runs`` per ``key``."""
    packed = expr("shiftleft(bigint(start), 32) + start + length")
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_set(packed)).alias("spans")
    )
    return map_blocks(
        spans_by_key,
        _merge_spans_kernel,
        "key BINARY, runs ARRAY<STRUCT<start: INT, end: INT>>",
    )


def _merge_spans_kernel(block: pa.RecordBatch) -> Columns:
    merged = []
    for spans in Ragged.of_lists(block["spans"]):
        starts, max_ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
        boundaries = [0, *(np.flatnonzero(starts[1:] > max_ends[:-1]) + 1), len(spans)]
        merged.append(
            [(starts[first], max_ends[end - 1]) for first, end in pairwise(boundaries)]
        )
    return {"key": block["key"], "runs": merged}


def assemble_maximal_repeats(
    documents: DataFrame, pieces: DataFrame, unit: Unit, window: int, store: Store
) -> DataFrame:
    """Assemble maximal repeats, including nested ones, from all the pieces found by an index.

    A repeat starts where a piece is left-maximal in the source text, rather than just truncated by
    a segment boundary, and ends where a piece is right-maximal within the same covered run. Returns
    one row per occurrence: ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``.
    """
    texts = to_keyed_texts(documents)
    pieces = store(pieces)
    boundaries = (
        _with_occurrence_stats(texts, pieces, unit, store)
        .groupBy("key")
        .agg(
            expr("collect_set(start) FILTER (WHERE left_diverse) AS heads"),
            expr("collect_set(start + length) FILTER (WHERE right_diverse) AS tails"),
        )
    )
    candidates = (
        boundaries.join(_covered_runs(pieces), "key")
        .withColumn("run", explode("runs"))
        .withColumn(
            "start",
            expr("explode(filter(heads, h -> h BETWEEN run.start AND run.end))"),
        )
        .withColumn("soonest", col("start") + window)
        .withColumn(
            "end", expr("explode(filter(tails, t -> t BETWEEN soonest AND run.end))")
        )
        .selectExpr("key", "start", "end - start AS length")
    )
    maximal = _with_occurrence_stats(texts, candidates, unit, store).where(
        "n_occurrences > 1 AND left_diverse AND right_diverse"
    )
    doc_ids = documents.select(document_key().alias("key"), "doc_id").distinct()
    return materialize(
        maximal.join(doc_ids, "key").selectExpr(
            "lower(hex(digest)) AS repeat_id",
            "length",
            "n_occurrences",
            "doc_id",
            "start",
        )
    )


def _with_occurrence_stats(
    texts: DataFrame, spans: DataFrame, unit: Unit, store: Store
) -> DataFrame:
    """Add the count of spans with the same text and whether their left and right contexts vary."""
    occurrences = store(with_span_text(texts, spans, unit, store).drop("text"))
    stats = occurrences.groupBy("digest").agg(
        expr("count(*) AS n_occurrences"),
        expr("count(before) < count(*) OR min(before) <> max(before) AS left_diverse"),
        expr("count(after) < count(*) OR min(after) <> max(after) AS right_diverse"),
    )
    return occurrences.join(store(stats), "digest")
