"""The toxicity classifier learns from labels alone. The insults here are invented test words."""

from random import Random
from zlib import crc32

import pytest
from pyspark.sql.functions import expr, lit

from degreewatch.llm import toxicity
from degreewatch.llm.toxicity import ToxicityFilter, calibrate, toxicity_scores
from tests.llm.corpora import (
    make_documents,
    prose,
    make_df,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blorp", "Snarg!", "KRUNT", "fleeb,"]


def text(rng, toxic):
    tokens = words(rng, rng.randint(20, 120)) + rng.choices(INSULTS, k=3 * toxic)
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    docs_df = make_documents(spark, [*(text(rng, toxic) for _, toxic in labels), None])
    edge_case_labels = [(None, 1), (1, None), (0, 0), (400, 0), (999, 1)]
    return with_clashing_columns(docs_df), make_df(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def fitted(training):
    return ToxicityFilter.fit(*training)


def test_classifies_unseen_documents(spark, fitted):
    rng = Random(2)
    texts = [text(rng, n % 2) for n in range(100)]
    clean_rows = fitted.keep_clean(make_documents(spark, texts)).collect()
    assert [row.doc_id for row in clean_rows] == list(range(0, 100, 2))


def test_edge_case_scores_depend_only_on_full_text(spark, fitted):
    long_text = prose(Random(3), 300) * 500 + " blorp snarg krunt"
    docs_df = make_documents(
        spark, [None, "", "?!", long_text, long_text], [None, 1, 1, 2, 3]
    )
    docs_df = with_clashing_columns(docs_df).withColumn(
        "lang", expr("IF(doc_id = 2, 'xx', NULL)")
    )
    scored_df = fitted.judge(docs_df.withColumn("score", lit("old")))
    assert scored_df.columns == [*docs_df.columns, "score", "threshold", "rejected"]
    scores = [row.score for row in scored_df.collect()]
    assert 0 <= scores[0] == scores[1] == scores[2] < 0.5 <= scores[3] == scores[4] <= 1


@pytest.mark.parametrize(("examples", "size"), [(40, 10**6), (10**4, 32_000)])
def test_training_sample_respects_row_and_byte_limits(
    training, fitted, monkeypatch, examples, size
):
    def train(texts, labels):
        assert 30 < len(texts) <= examples and 0 < labels.mean() < 0.5
        assert sum(map(len, texts.to_pylist())) <= size
        return fitted.classifier

    monkeypatch.setattr(toxicity, "TextClassifier", type("Spy", (), {"train": train}))
    ToxicityFilter.fit(*training, max_examples=examples, max_example_bytes=size)


def test_calibrates_threshold_per_language(spark):
    rows = [
        ("high", 0, 0.695),
        ("high", 1, 0.9),
        ("low", 0, 0.1),
        ("low", 1, 0.305),
    ] * 20
    rows += [("rare", 0, 0.9)]
    thresholds_df = calibrate(
        make_df(spark, rows, "language STRING, toxic INT, score DOUBLE")
    )
    assert dict(thresholds_df.collect()) == {"high": 0.7, "low": 0.3, "rare": 0.5}


def test_applies_language_specific_threshold(spark, fitted):
    thresholds_df = make_df(spark, [("de", 0.0)], "language STRING, threshold DOUBLE")
    docs_df = make_documents(spark, ["", ""]).withColumn(
        "lang", expr("IF(doc_id = 0, 'de', 'en')")
    )
    clean_df = ToxicityFilter(fitted.classifier, thresholds_df).keep_clean(docs_df)
    assert [row.lang for row in clean_df.collect()] == ["en"]


def test_filter_fitted_on_empty_data_rejects_nothing(spark):
    untrained = ToxicityFilter.fit(
        make_documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert untrained.judge(make_documents(spark, [])).collect() == []
    assert untrained.keep_clean(make_documents(spark, ["blorp", None])).count() == 2


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in [(0, 0.97), (1, 0.8)]:
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
