"""Detect benchmark contamination, including items whose numbers, names and units were changed.

Items and documents are both encoded verbatim and as templates (see ``templates``), then joined on
their window fingerprints. Windows that match at the same offset form an *alignment*. An alignment
counts only if its slot substitutions are consistent: a re-parameterised question replaces every
occurrence of a name with the same new name, while a text that merely shares its phrasing does not.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    shiftright,
    struct,
)

from degreewatch.llm.batches import Columns, map_blocks, utf8
from degreewatch.llm.hashing import window_hashes
from degreewatch.llm.ragged import Ragged
from degreewatch.llm.tables import document_key, read_corpus_table
from degreewatch.llm.templates import LITERAL, NAME, NUMBER, EncodedTexts, Lexicon
from degreewatch.operators.balance import lookup_join
from degreewatch.session import materialize

_WINDOW_SCHEMA = (
    "key BINARY, as_template BOOLEAN, fingerprint BIGINT, position INT, n_terms INT,"
    " kinds ARRAY<TINYINT>, values ARRAY<BIGINT>"
)
# The Bloom filter that prefilters document windows before the join takes 8 KB to 16 MB.
_SCREEN_BITS_PER_WINDOW = 1 << 10
_MIN_SCREEN_BITS = 1 << 16
_MAX_SCREEN_BITS = 1 << 27
_BLOOM_FILTER_SHIFTS = (0, 32)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents (``doc_id``, ``text``) against a ``benchmark`` (``item_id``, ``text``).

    A document leaks an item if matching windows of ``window`` terms cover at least ``min_terms`` of
    the item's terms, or all terms of a shorter item. A template match must also reach
    ``min_coverage``. A window needs at least ``min_literals`` literal (non-slot) terms, so items
    with fewer, including null or empty items, never match.

    Documents with null text are clean, and texts are never truncated. Rows are evaluated
    independently, even with null or duplicate ids, and duplicate items count once. Other columns
    are ignored. An empty benchmark leaves all documents clean, and empty input gives empty output.
    """

    benchmark: DataFrame
    window: int = 8
    min_terms: int = 13
    min_coverage: float = 0.6
    min_literals: int = 3
    lexicon: Lexicon = Lexicon()

    def leaks(self, documents: DataFrame) -> DataFrame:
        """Return ``coverage`` and ``reparameterised`` per ``doc_id`` and leaked ``item_id``."""
        doc_ids = documents.select(document_key().alias("key"), "doc_id").distinct()
        return doc_ids.join(materialize(self._leaks(documents)), "key").drop("key")

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and highest-coverage leak."""
        best = F.max(struct("coverage", "item_id", "reparameterised")).alias("best")
        leak_stats = (
            self._leaks(documents).groupBy("key").agg(count("*").alias("n_items"), best)
        )
        keyed = documents.select("doc_id", document_key().alias("key"))
        return lookup_join(
            keyed, leak_stats.select("key", "n_items", "best.*"), ["key"]
        ).selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
            "coalesce(coverage, 0) AS coverage",
            "coalesce(reparameterised, false) AS reparameterised",
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Return the uncontaminated documents, preserving all columns."""
        keyed = documents.select(struct("*").alias("row"), document_key().alias("key"))
        joined = lookup_join(
            keyed, self._leaks(documents).groupBy("key").count(), ["key"]
        )
        return joined.where("count IS NULL").select("row.*")

    def _leaks(self, documents: DataFrame) -> DataFrame:
        match_keys = ["key", "item", "item_id", "as_template", "n_terms"]
        matches = (
            _filter_consistent_alignments(
                self._aligned_terms(documents), [*match_keys, "offset"]
            )
            .withColumn("position", explode("positions"))
            .groupBy(*match_keys)
            .agg(
                count_distinct("position").alias("n_covered"),
                F.max("changed").alias("changed"),
            )
            .withColumn("coverage", expr("n_covered / n_terms"))
            .where(col("n_covered") >= least(lit(self.min_terms), "n_terms"))
            .where(~col("as_template") | (col("coverage") >= self.min_coverage))
        )
        best = expr("max(struct(coverage, NOT changed AS verbatim)) AS best")
        return (
            matches.groupBy("key", "item", "item_id")
            .agg(best)
            .selectExpr(
                "key",
                "item_id",
                "best.coverage",
                "NOT best.verbatim AS reparameterised",
            )
        )

    def _aligned_terms(self, documents: DataFrame) -> DataFrame:
        """Return one row per term of each matching window, with its item and document values."""
        item_windows = self._item_windows()
        window_stats = item_windows.agg(
            count("*"), collect_set(F.size("kinds"))
        ).first()
        extract_windows = partial(
            _extract_candidate_windows,
            lexicon=self.lexicon,
            widths=window_stats[1] or [self.window],
            screen=_build_bloom_filter(item_windows, window_stats[0]),
        )
        texts = documents.select(document_key().alias("key"), utf8("text"))
        doc_windows = map_blocks(texts, extract_windows, _WINDOW_SCHEMA).selectExpr(
            "key",
            "as_template",
            "fingerprint",
            "position AS found_at",
            "values AS found_values",
        )
        terms_expr = (
            "posexplode(arrays_zip(kinds, values, found_values)) AS (step, term)"
        )
        return (
            doc_windows.join(item_windows, ["as_template", "fingerprint"])
            .selectExpr("*", "found_at - position AS offset", terms_expr)
            .withColumn("position", expr("position + step"))
        )

    def _item_windows(self) -> DataFrame:
        key = document_key("item_id").alias("key")
        items = self.benchmark.select(key, "item_id", utf8("text")).distinct()
        extract_windows = partial(
            _extract_all_windows, lexicon=self.lexicon, width=self.window
        )
        return materialize(
            map_blocks(items, extract_windows, _WINDOW_SCHEMA)
            .where(
                f"size(filter(kinds, kind -> kind = {LITERAL})) >= {self.min_literals}"
            )
            .join(items.drop("text"), "key")
            .withColumnRenamed("key", "item")
        )


def _filter_consistent_alignments(
    terms: DataFrame, alignment_keys: Sequence[str]
) -> DataFrame:
    """Return consistent alignments with their covered ``positions`` and a slot ``changed`` flag.

    Each name or unit must map to a single replacement, and distinct names to distinct replacements.
    One number may map to two, because equal numbers in a question can be coincidental.
    """

    def count_conflicts(condition: str, field: str) -> str:
        slots = f"filter(slots, slot -> slot.kinds {condition})"
        return f"size({slots}) - size(array_distinct({slots}.{field}))"

    return (
        terms.groupBy(*alignment_keys)
        .agg(
            collect_set("position").alias("positions"),
            expr(f"collect_set(term) FILTER (WHERE term.kinds <> {LITERAL}) AS slots"),
        )
        .where(f"{count_conflicts(f'<> {NUMBER}', 'values')} = 0")
        .where(f"{count_conflicts(f'= {NAME}', 'found_values')} = 0")
        .where(f"{count_conflicts(f'= {NUMBER}', 'values')} <= 1")
        .withColumn("changed", expr("slots.values <> slots.found_values"))
    )


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a size-capped Bloom filter of item windows. Saturation only adds false positives."""
    target_bits = 1 << (n_windows * _SCREEN_BITS_PER_WINDOW).bit_length()
    n_bits = min(max(target_bits, _MIN_SCREEN_BITS), _MAX_SCREEN_BITS)
    probes = [
        shiftright("fingerprint", shift).bitwiseAND(n_bits - 1)
        for shift in _BLOOM_FILTER_SHIFTS
    ]
    words = (
        item_windows.select(explode(array(*probes)).alias("bit"))
        .groupBy(expr("bit DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_candidate_windows(
    block: pa.RecordBatch, lexicon: Lexicon, widths: Sequence[int], screen: np.ndarray
) -> Columns:
    """Extract the windows of the given widths that pass the Bloom filter ``screen``."""
    batches = []
    for as_template, encoded in enumerate(lexicon.forms(block["text"])):
        for width in widths:
            fingerprints = window_hashes(encoded.symbols.values, width)
            starts = encoded.symbols.window_starts(width).values
            for shift in _BLOOM_FILTER_SHIFTS:
                bits = (fingerprints[starts] >> shift) & (64 * len(screen) - 1)
                starts = starts[(screen[bits >> 6] >> (bits & 63)) & 1 == 1]
            batches.append(
                _build_window_batch(
                    block["key"], encoded, as_template, starts, width, fingerprints
                )
            )
    return _concat_batches(batches)


def _extract_all_windows(
    block: pa.RecordBatch, lexicon: Lexicon, width: int
) -> Columns:
    """Extract all windows of the given width, treating a shorter text as a single window."""
    batches = []
    for as_template, encoded in enumerate(lexicon.forms(block["text"])):
        for size in range(1, width + 1):
            fingerprints = window_hashes(encoded.symbols.values, size)
            starts = encoded.symbols.window_starts(size)
            selected = starts.values[
                starts.spread(np.minimum(encoded.symbols.lengths, width) == size)
            ]
            batches.append(
                _build_window_batch(
                    block["key"], encoded, as_template, selected, size, fingerprints
                )
            )
    return _concat_batches(batches)


def _build_window_batch(
    keys: pa.Array,
    encoded: EncodedTexts,
    as_template: int,
    starts: np.ndarray,
    width: int,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    row_idx = encoded.symbols.row_of(starts)
    term_idx = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1) * width
    columns = {
        "key": keys.take(row_idx),
        "as_template": np.full(len(starts), as_template, bool),
        "fingerprint": fingerprints[starts].view(np.int64),
        "position": starts - encoded.symbols.offsets[row_idx],
        "n_terms": encoded.symbols.lengths[row_idx],
        "kinds": Ragged(encoded.kinds[term_idx], offsets).to_lists(),
        "values": Ragged(encoded.values[term_idx].view(np.int64), offsets).to_lists(),
    }
    return pa.record_batch(columns)


def _concat_batches(batches: list[pa.RecordBatch]) -> Columns:
    combined = pa.concat_batches(batches)
    return dict(zip(combined.column_names, combined.columns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return Decontaminator(benchmark).judge(
        read_corpus_table(spark, data_dir, "documents")
    )
