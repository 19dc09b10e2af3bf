"""Find and remove repeated byte strings with enhanced suffix arrays.

Suffixes that share their first ``min_bytes`` bytes have the same anchor (see ``repeats``), so the
array is partitioned by anchor and tasks build the partitions independently. A stack-based scan of a
partition's longest common prefix (LCP) array traverses its interval tree bottom-up. An interval is
left-diverse if its suffixes are not all preceded by the same byte. Such an interval is a maximal
repeat, and its members are all the occurrences (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix
trees with enhanced suffix arrays", 2004).

A skewed anchor with too many distinct segments, such as one at the edge of a very common passage,
is split by resegmenting with longer anchors. The longest anchor is the whole window, whose segments
are all identical and so deduplicate to one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sha2, size

from degreewatch.llm import repeats
from degreewatch.llm.batches import Columns, map_groups
from degreewatch.llm.ragged import Ragged, run_start_mask, ranges
from degreewatch.llm.tables import Store, read_corpus_table, scratch_tables
from degreewatch.operators.balance import lookup_join

# Sentinel for a preceding byte that does not exist or differs between suffixes.
DIVERSE = -1

_SEGMENTS_PER_ARRAY = 64


@dataclass(frozen=True)
class SuffixArrayDedup:
    """Finds repeats of at least ``min_bytes`` UTF-8 bytes in documents (``doc_id``, ``text``).

    Matches never cross document boundaries, but may occur within one document and overlap. Null
    text is treated as empty. Every row is a document, even if its id is null or duplicated, so
    duplicate rows count as repeats. Texts are never truncated, other columns are ignored, and empty
    input gives empty output. ``max_segments`` limits the segments per anchor in a task and does not
    affect the result.
    """

    min_bytes: int = 200
    max_segments: int = 512

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Remove all occurrences of every repeat found in the original input.

        Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` spans
        (``start``, exclusive ``end``) and the ``kept`` bytes. A removal may split a multi-byte
        character.
        """
        with scratch_tables(documents.sparkSession, "suffix-array") as store:
            spans = self._pieces(repeats.to_keyed_texts(documents), store, nested=False)
            cleaned = repeats.remove_spans(documents, spans, repeats.BYTES)
        return cleaned.withColumnRenamed("n_units", "n_bytes")

    def maximal_repeats(self, documents: DataFrame) -> DataFrame:
        """Return all occurrences of repeats that cannot be extended without losing an occurrence.

        The columns are ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``.
        Repeats nest, so near-duplicates and periodic text can have more occurrences than bytes.
        """
        with scratch_tables(documents.sparkSession, "suffix-array") as store:
            spans = self._pieces(repeats.to_keyed_texts(documents), store, nested=True)
            return repeats.assemble_maximal_repeats(
                documents, spans, repeats.BYTES, self.min_bytes, store
            )

    def _pieces(
        self, texts: DataFrame, store: Store, nested: bool, level: int = 0
    ) -> DataFrame:
        window = self.min_bytes
        anchor_length = max(1, (window // 3, window * 4 // 5, window)[level])
        segments = repeats.find_candidate_segments(
            texts, repeats.BYTES, window, anchor_length, store
        )
        anchor_counts = segments.distinct.groupBy("anchor").agg(
            count("*").alias("crowd")
        )
        skewed_anchors = store(anchor_counts.where(col("crowd") > self.max_segments))
        if anchor_length == window or skewed_anchors.isEmpty():
            return segments.locate(self._scan(segments.distinct, nested))
        flagged = lookup_join(segments.distinct, skewed_anchors, ["anchor"])
        unskewed_spans = self._scan(flagged.where("crowd IS NULL"), nested)
        skewed_spans = self._pieces(
            store(flagged.where("crowd IS NOT NULL")), store, nested, level + 1
        )
        # Merge first: these spans may be single windows, each of which would fan out to every copy.
        skewed_spans = skewed_spans if nested else repeats.merge_spans(skewed_spans)
        return segments.locate(unskewed_spans.unionByName(skewed_spans))

    def _scan(self, segments: DataFrame, nested: bool) -> DataFrame:
        kernel = partial(_find_repeat_occurrences, window=self.min_bytes, nested=nested)
        return map_groups(
            segments, "anchor", kernel, repeats.SPAN_SCHEMA, _SEGMENTS_PER_ARRAY
        )


def _find_repeat_occurrences(
    block: pa.RecordBatch, window: int, nested: bool
) -> Columns:
    """Return a block's maximal repeat occurrences, including contained ones only if ``nested``."""
    texts = Ragged.of_binary(block["text"])
    # Add the first suffix of a duplicated segment twice, so the segment is detected as a repeat.
    duplicates = texts.offsets[:-1][block["copies"].to_numpy() > 1]
    suffixes, lcp = sort_suffixes(
        texts, np.r_[texts.window_starts(window).values, duplicates]
    )
    rows = texts.row_of(suffixes)
    starts = suffixes - texts.offsets[rows]
    prev_bytes = np.where(
        starts > 0, texts.values[suffixes - 1].astype(np.int16), DIVERSE
    )
    lcp[lcp < window] = 0
    candidates = _in_diverse_trees(lcp, prev_bytes)
    intervals = left_diverse_intervals(
        lcp[candidates].tolist(), prev_bytes[candidates].tolist()
    )
    lefts, rights, depths = np.array(list(intervals), np.int64).reshape(-1, 3).T
    members = candidates[ranges(lefts, rights - lefts)]
    lengths = np.repeat(depths, rights - lefts)
    if not nested:
        members, lengths = _filter_outermost(suffixes, members, lengths)
    return {
        "key": block["key"].take(rows[members]),
        "start": starts[members],
        "length": lengths,
    }


def sort_suffixes(texts: Ragged, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of short texts and return the suffix array and its LCP array, in bytes."""
    rows = texts.row_of(suffixes)
    width = texts.lengths.max() + 4
    lengths = texts.offsets[rows + 1] - suffixes
    padded = np.zeros(len(texts.values) + len(texts) * width, np.uint8)
    padded[
        ranges(texts.offsets[:-1] + np.arange(len(texts)) * width, texts.lengths)
    ] = texts.values
    keys = sliding_window_view(padded, width)[suffixes + rows * width]
    # The length breaks ties between the padding and zero bytes of the text.
    keys[:, -4:] = lengths.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"S{width}")[:, 0], kind="stable")
    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return suffixes[order], np.r_[0, lcp]


def _in_diverse_trees(lcp: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the indices in left-diverse top-level intervals; no others contain maximal repeats."""
    tree_ids = np.cumsum(lcp == 0)
    is_diverse = np.zeros(tree_ids[-1] + 1, bool)
    is_diverse[
        tree_ids[(lcp > 0) & (run_start_mask(prev_bytes) | (prev_bytes == DIVERSE))]
    ] = True
    return np.flatnonzero(is_diverse[tree_ids])


def left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal repeats of a suffix array as (start index, exclusive end index, length).

    ``lcp`` holds each suffix's common prefix length with the previous suffix, and ``prev_bytes``
    its preceding byte. The stack holds open intervals as (depth, start, shared preceding byte).
    """
    stack = [(0, 0, DIVERSE)]
    for index, (byte, next_depth) in enumerate(zip(prev_bytes, [*lcp[1:], 0])):
        left = index
        while stack[-1][0] >= max(next_depth, 1):
            depth, left, interval_byte = stack.pop()
            byte = byte if byte == interval_byte else DIVERSE
            if depth > next_depth and byte == DIVERSE:
                yield left, index + 1, depth
        if next_depth:
            stack.append((next_depth, left, byte))


def _filter_outermost(
    suffixes: np.ndarray, members: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the occurrences that are not contained in another occurrence."""
    max_lengths = np.zeros(len(suffixes), np.int64)
    np.maximum.at(max_lengths, members, lengths)
    members = np.flatnonzero(max_lengths)
    members = members[np.argsort(suffixes[members])]
    members = members[
        run_start_mask(np.maximum.accumulate(suffixes[members] + max_lengths[members]))
    ]
    return members, max_lengths[members]


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes and return each document's counts and remaining-text digest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return (
        SuffixArrayDedup()
        .remove_repeats(documents)
        .select(
            "doc_id",
            "n_bytes",
            "n_removed",
            size("removed").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )
