"""Test that quality metrics are exact and that thresholds adapt to each language and source."""

from random import Random

import numpy as np
import pytest

from degreewatch.llm import quantile_sketch
from degreewatch.llm.quality import BASE_METRICS, QualityRules, quality_verdicts
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    prose,
    run_reference_sql,
    make_df,
    with_clashing_columns,
    words,
)


def test_metrics_and_base_rules_match_known_examples(spark):
    unique_words = [f"w{n:02d}" for n in range(50)]
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n\x0b": (0, 0, 0, 0, 0, True),
        "é😀\xa0x <b>|": (2, 8, 3, 0, 0, True),
        "a b c\n\n \n \na b c\na b c \nb c": (11, 11, 0, 1, 9, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        " ".join(unique_words[:49]): (49, 147, 0, 0, 0, True),
        " ".join(unique_words[:25] + ["x"] * 25): (50, 100, 0, 0, 25, False),
        " ".join(unique_words[:24] + ["x"] * 26): (50, 98, 0, 0, 26, True),
        "to and fro\n" * 100_000: (300_000, 800_000, 0, 99_999, 300_000, True),
    }
    texts = [*expected, "a a a a"]
    ids = [None, *range(1, len(expected)), 4]
    rows = (
        QualityRules()
        .judge(with_clashing_columns(make_documents(spark, texts, ids)))
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        metrics = (*(row[name] for name in BASE_METRICS), row.base_failed)
        assert metrics == expected[texts[row.doc_id or 0]]
        assert not (row.base_failed and row.kept)


def test_same_text_passes_or_fails_depending_on_language_and_source(spark):
    rng = Random(1)

    def make_symbol_heavy_text():
        return " ".join(
            f"{word}{'#' * (rng.random() < 0.5)}" for word in words(rng, 80)
        )

    rows = [(n, prose(rng, 80), "en", "news", 0) for n in range(200)]
    rows += [(200 + n, make_symbol_heavy_text(), "en", None, 0) for n in range(50)]
    shared_text = make_symbol_heavy_text()
    groups = [("en", None), ("en", "news"), ("en", "tiny source"), (None, None)]
    rows += [
        (-1 - n, shared_text, lang, source, 0)
        for n, (lang, source) in enumerate(groups)
    ]
    documents_df = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    filtered_df = QualityRules().keep_good(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(-1, 250))


def test_merged_sketches_equal_single_sketch_and_stay_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 1700).tolist()
    data = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    data = make_df(spark, data, "whole STRING, part INT, value DOUBLE")
    partial_sketches_df = quantile_sketch.build_sketches(
        data, "value", ["whole", "part"]
    )
    merged_df = quantile_sketch.merge(partial_sketches_df, ["whole"])
    assert_same_rows(
        merged_df, quantile_sketch.build_sketches(data, "value", ["whole"])
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["whole"], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert estimates[1:] == pytest.approx(
        (2000, *exact), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert QualityRules().judge(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_labels_on_sample_data(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    expected = run_reference_sql("base_quality_measures", sample_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = result_df.where("NOT base_failed").join(labels_df, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05
