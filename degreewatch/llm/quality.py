"""Quality rules whose thresholds adapt to each language and source.

No fixed threshold fits all data: German has long words, and manuals contain many symbols. A
quantile sketch is built for each signal per language and source, and a document fails if it lies
far outside its group's quartiles. Unlike a percentile cutoff, this drops nothing from a clean
source.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    to_json,
    when,
)

from degreewatch.llm import quantile_sketch
from degreewatch.llm.batches import Columns, utf8, with_computed_columns
from degreewatch.llm.hashing import GOLDEN_RATIO_64, window_hashes
from degreewatch.llm.ragged import Ragged
from degreewatch.llm.tables import document_key, read_corpus_table, filter_by_keys
from degreewatch.llm.words import is_capital, is_space, split_words
from degreewatch.operators.balance import lookup_join
from degreewatch.session import materialize

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS = (*BASE_METRICS, "n_lines", "n_capitals")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
_GROUP_COLUMNS = ("lang", "source")


class Signal(NamedTuple):
    """A ratio of two metrics. ``min_spread`` is a floor on the IQR for low-variance groups."""

    name: str
    ratio: str
    min_spread: float
    can_be_too_low: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.3, can_be_too_low=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.02),
    Signal("capitals", "try_divide(n_capitals, word_chars)", 0.03),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1),
)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add or replace the ``METRICS`` columns, computed over the full ``text`` (zero if null).

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by trigrams that occur more than once in the text.
    """
    schema = ", ".join(f"{name} BIGINT" for name in METRICS)
    return with_computed_columns(documents, [utf8("text")], _compute_metrics, schema)


def _compute_metrics(block: pa.RecordBatch) -> Columns:
    texts = Ragged.of_binary(block["text"])
    data = texts.values
    words = split_words(texts).hashes
    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in block["text"].to_pylist()
    ]
    is_continuation_byte = data & 0xC0 == 0x80
    return {
        "n_words": words.lengths,
        "word_chars": texts.lengths
        - texts.count(is_space(data) | is_continuation_byte),
        "n_symbols": texts.count(_IS_SYMBOL[data]),
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": words.count(_in_repeated_window(words)),
        "n_lines": [len(doc_lines) for doc_lines in lines],
        "n_capitals": texts.count(is_capital(data)),
    }


def _in_repeated_window(words: Ragged) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    row_salts = starts.spread(np.arange(len(words), dtype=np.uint64) * GOLDEN_RATIO_64)
    hashes = window_hashes(words.values, _REPEAT_WINDOW)[starts.values] + row_salts
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts.values[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(words.values), bool)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return covered


@dataclass(frozen=True)
class QualityRules:
    """Evaluates quality rules on documents (``doc_id``, ``text``, ``lang``, ``source``).

    The base rules reject text with fewer than ``min_words`` words, including null or empty text, or
    more than ``max_repeat_percent`` repeated words. The adaptive rules flag a signal more than
    ``tolerance`` interquartile ranges (IQR) beyond its quartile; the bounds are inclusive. A source
    with fewer than ``min_peers`` documents in a language falls back to that language's thresholds,
    and a language with too few falls back to the corpus-wide thresholds.

    A null language or source forms its own group. Every row is counted and evaluated, even if its
    id is null or duplicated. Text is never truncated, other columns are ignored, and empty input
    gives empty output.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tolerance: float = 4.0
    min_peers: int = 50

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return id, language, source, metrics, ``base_failed``, ``outliers`` and ``kept``."""
        return self._judge(documents).drop("key")

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass all rules, preserving all columns."""
        return filter_by_keys(documents, self._judge(documents).where("kept"))

    def limits(self, metrics: DataFrame) -> DataFrame:
        """Compute ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``signal``."""
        pairs = ", ".join(f"'{signal.name}', {signal.ratio}" for signal in SIGNALS)
        values = metrics.selectExpr(
            *_GROUP_COLUMNS, f"stack({len(SIGNALS)}, {pairs}) AS (signal, value)"
        )
        sketches = materialize(
            quantile_sketch.build_sketches(values, "value", [*_GROUP_COLUMNS, "signal"])
        )
        # Roll up each sketch to three levels: 0 = language and source, 1 = language, 2 = corpus.
        rollup_keys = array(*(_identity(_GROUP_COLUMNS[:depth]) for depth in (2, 1, 0)))
        exploded = sketches.select(
            "*", posexplode(rollup_keys).alias("breadth", "circle")
        )
        group_cols = ["circle", "signal"]
        merged = quantile_sketch.merge(exploded, group_cols)
        quartiles = quantile_sketch.estimate_quantiles(
            merged, group_cols, {"q1": 0.25, "q3": 0.75}
        )
        group_quartiles = (
            lookup_join(exploded.drop("bucket", "n").distinct(), quartiles, group_cols)
            .where(
                (col("n") >= self.min_peers) | (col("breadth") == len(_GROUP_COLUMNS))
            )
            .groupBy(*_GROUP_COLUMNS, "signal")
            .agg(
                min_by("q1", "breadth").alias("q1"), min_by("q3", "breadth").alias("q3")
            )
        )
        margin = self.tolerance * greatest(
            col("q3") - col("q1"), _lookup_signal_setting("min_spread")
        )
        low = when(
            _lookup_signal_setting("can_be_too_low"), col("q1") - margin
        ).otherwise(0.0)
        high = col("q3") + margin
        return group_quartiles.select(
            *_GROUP_COLUMNS, "signal", low.alias("low"), high.alias("high")
        )

    def _judge(self, documents: DataFrame) -> DataFrame:
        keyed_docs = documents.select(
            "doc_id", document_key().alias("key"), *_GROUP_COLUMNS, "text"
        )
        metrics = materialize(with_quality_metrics(keyed_docs).drop("text"))
        thresholds = (
            self.limits(metrics)
            .groupBy(_identity(_GROUP_COLUMNS).alias("peers"))
            .pivot("signal", [signal.name for signal in SIGNALS])
            .agg(F.max("low").alias("low"), F.max("high").alias("high"))
        )
        outlier_exprs = ", ".join(
            f"IF({ratio} NOT BETWEEN {name}_low AND {name}_high, '{name}', NULL)"
            for name, ratio, *_ in SIGNALS
        )
        is_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return (
            lookup_join(
                metrics.withColumn("peers", _identity(_GROUP_COLUMNS)),
                thresholds,
                ["peers"],
            )
            .selectExpr(
                *metrics.columns,
                f"n_words < {self.min_words} OR {is_repetitive} AS base_failed",
                f"concat_ws(',', {outlier_exprs}) AS outliers",
            )
            .withColumn("kept", expr("NOT base_failed AND outliers = ''"))
        )


def _identity(columns: tuple[str, ...]) -> Column:
    """Serialize the columns into a single null-safe join key."""
    return to_json(array(*(col(name).cast("string") for name in columns)))


def _lookup_signal_setting(setting: str) -> Column:
    names, values = zip(
        *((signal.name, getattr(signal, setting)) for signal in SIGNALS)
    )
    return map_from_arrays(lit(list(names)), lit(list(values)))[col("signal")]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base and adaptive rules."""
    results = QualityRules().judge(read_corpus_table(spark, data_dir, "documents"))
    return results.select("doc_id", *BASE_METRICS, "base_failed", "kept", "outliers")
