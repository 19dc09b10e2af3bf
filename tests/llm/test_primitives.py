"""Test the batch primitives against their plain Python equivalents."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from degreewatch.llm.batches import map_groups, utf8, with_computed_columns
from degreewatch.llm.convnet import ConvNet
from degreewatch.llm.hashing import window_hashes, window_minima
from degreewatch.llm.ragged import Ragged, split_into_blocks
from degreewatch.llm.tables import sample_by_hash, scratch_tables
from degreewatch.llm.words import to_code_points, case_fold, split_terms, split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab \t\n\x0b\0\x1c\xa0é", "x" * 31])).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    array = pa.array([b"sliced off", *map(str.encode, texts)])[1:]
    hashes = split_words(Ragged.of_binary(array)).hashes
    expected = [text.encode().split() for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 1), max_size=90), st.integers(1, 12))
def test_sliding_window_hashes_and_minima(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values, np.uint8), width)
    assert len(hashes) == len(windows)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))
    assert window_minima(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


def test_terms_ignore_case_and_punctuation_and_split_ideographs():
    first, second = split_terms(
        case_fold(to_code_points(["L’Été, 42!日本", "l été 42 日 本"]))
    ).hashes
    assert len(first) == 5
    assert first.tolist() == second.tolist()


def test_blocks_cover_all_rows_and_end_after_oversized_row():
    assert list(split_into_blocks(np.array([4, 4, 4, 100, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(split_into_blocks(np.array([], int), 10)) == []


def test_groups_stay_intact_across_arrow_batches(spark):
    def count_by_group(block):
        return dict(
            zip(["g", "n"], np.unique(block["g"].to_numpy(), return_counts=True))
        )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64")
    df = session.range(400, numPartitions=2).selectExpr("bigint(sqrt(id)) AS g")
    group_counts = map_groups(
        df, "g", count_by_group, "g BIGINT, n BIGINT", 5
    ).collect()
    assert sorted(group_counts) == [(group, 2 * group + 1) for group in range(20)]


def test_filter_on_computed_column_evaluates_udf_once(spark):
    df = spark.range(3).select(col("id").cast("string").alias("text"))
    computed_df = with_computed_columns(
        df, [utf8("text")], lambda block: {"n": [1] * len(block)}, "n INT"
    )
    plan = computed_df.where("n > 0")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("ArrowEvalPython", plan)) == 1


def test_sample_returns_rows_with_lowest_hashes(spark):
    df = spark.range(5000).withColumn("lot", xxhash64("id"))
    assert sample_by_hash(df, 30).collect() == df.orderBy("lot").take(30)


def test_scratch_tables_are_removed_even_after_an_error(spark):
    with pytest.raises(KeyError), scratch_tables(spark, "test") as materialize:
        path = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
        raise KeyError
    assert not os.path.exists(path)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ConvNet.untrained(rng.normal(size=(30, 3)), (1, 3), 2, peaks=2, rng=rng)
    network.filter_bias += 0.3
    network.output *= 10
    batch = Ragged.of_lengths(rng.permutation(30).reshape(15, 2), np.array([6, 0, 9]))
    labels = np.array([1, 0, 0])

    def compute_loss():
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(batch)).mean()

    dense_grads, embedding_ids, sparse_grads = network.gradients(batch, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_ids, sparse_grads[:, None])
    weights = network.filters, network.filter_bias, network.output, network.output_bias
    for param, gradient in zip(
        [*weights, network.embeddings], [*dense_grads, embedding_grads]
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.02
        )
        param[index] -= 1e-3


def test_logits_are_independent_of_batching_and_chunking(monkeypatch):
    rng = np.random.default_rng(2)
    network = ConvNet.untrained(rng.normal(size=(9, 4)), (2, 5), 3, peaks=2, rng=rng)
    batch = Ragged.of_lengths(rng.integers(9, size=(12, 1)), np.array([1, 0, 8, 3]))
    unbatched_logits = [
        network.logits(batch.take(np.array([row])))[0] for row in range(4)
    ]
    assert network.logits(batch).tolist() == unbatched_logits
    monkeypatch.setattr("degreewatch.llm.convnet._CHUNK_POSITIONS", 3)
    assert network.logits(batch) == pytest.approx(unbatched_logits, abs=1e-6)
