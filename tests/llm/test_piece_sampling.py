"""Test that sampled segmentations follow the lattice distribution and are reproducible and lossless."""

import os
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from degreewatch.llm.hashing import mix
from degreewatch.llm.piece_lattice import Lattice, Vocabulary
from degreewatch.llm.piece_sampling import (
    DEFAULT_MODEL_NAME,
    PieceSampler,
    sampled_pieces,
)
from degreewatch.llm.ragged import Ragged
from tests.llm.corpora import make_documents, prose, make_df, with_clashing_columns


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)


@pytest.fixture(scope="module")
def sampler(model_file):
    return PieceSampler(Vocabulary.load(model_file))


def segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in segmentations(text[end:], piece_to_id)
            )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 50.0])
def test_samples_follow_enumerated_distribution(sampler, alpha):
    vocabulary = sampler.vocabulary
    text = " there été".encode()
    num_samples = 100_000
    piece_to_id = {
        piece: n
        for n, piece in enumerate(vocabulary.surfaces)
        if not vocabulary.is_fallback[n]
    }
    paths = list(segmentations(text, piece_to_id))
    log_weights = alpha * np.array(
        [vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    expected = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    seeds = mix(np.arange(num_samples, dtype=np.uint64))
    samples = Lattice(vocabulary, alpha).sample(
        Ragged.of_binary(pa.array([text] * num_samples)), seeds
    )
    counts = Counter(tuple(row.tolist()) for row in samples)
    assert counts.keys() <= set(paths)
    deviations = np.array([counts[path] for path in paths]) - num_samples * expected
    assert np.all(np.abs(deviations) <= 5 * np.sqrt(num_samples * expected) + 1)


def test_encode_decode_round_trip_is_lossless(spark, sampler, model_file):
    texts = [
        None,
        "",
        " ",
        "  two  spaces \n\t",
        "a\u2581b \u2581",
        "<s> <0x41> <unk>",
        "\0😀日本語ﬁ",
    ]
    texts += ["-" * 5000, "é" * 3000, prose(Random(3), 200_000)]
    encoded_df = sampler.encode(with_clashing_columns(make_documents(spark, texts)))
    rows = sampler.decode(encoded_df.drop("text")).collect()
    assert [row.text for row in rows] == texts
    assert all(row.lossless for row in rows)
    assert [row.piece_ids for row in rows[:2]] == [None, []]
    reference_tokenizer = SentencePieceProcessor(model_file=model_file)
    assert [reference_tokenizer.decode(row.piece_ids) for row in rows[2:]] == texts[2:]


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, sampler):
    def collect_samples(encoder, df):
        return {
            (row.doc_id, tuple(row.piece_ids)) for row in encoder.encode(df).collect()
        }

    documents_df = make_documents(
        spark, [prose(Random(4), 50)] * 7, [1, 2, 3, 3, None, None, 1]
    )
    baseline = collect_samples(sampler, documents_df)
    assert len(baseline) == len({piece_ids for _, piece_ids in baseline}) == 4
    assert collect_samples(sampler, documents_df.repartition(3)) == baseline
    assert not collect_samples(replace(sampler, seed=1), documents_df) & baseline


def test_handles_special_or_invalid_ids_and_empty_input(spark, sampler):
    word_id, lead_byte_id = map(sampler.vocabulary.surfaces.index, (b" the", b"\xc3"))
    ids_df = make_df(
        spark,
        [([1, word_id, None, -5, 10**6, word_id, lead_byte_id, 2],)],
        "piece_ids ARRAY<INT>",
    )
    assert sampler.decode(ids_df).first().text == "the the\ufffd"
    assert sampler.decode(sampler.encode(make_documents(spark, []))).collect() == []


def test_query_encodes_all_sample_documents_losslessly(spark, sample_dir):
    summary = (
        sampled_pieces(spark, sample_dir)
        .selectExpr("count(*)", "bool_and(lossless)")
        .first()
    )
    assert summary == (
        spark.read.parquet(f"{sample_dir}/documents.parquet").count(),
        True,
    )
