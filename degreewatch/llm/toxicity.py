"""Score documents for toxicity with a convolutional classifier and apply per-language thresholds.

The network's only input is the text. A term's embedding is the sum of the hashed embeddings of the
term and its two stems, plus an embedding for the *evidence level* of each: the quantized log ratio
of its frequency in toxic versus clean training documents. Max pooling propagates gradients to only
a few positions, so the evidence features guide the network to the few toxic words in a long text.
"""

from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, struct

from degreewatch.llm.batches import BLOCK_SIZE, Columns, utf8, with_computed_columns
from degreewatch.llm.convnet import ConvNet, sigmoid
from degreewatch.llm.hashing import slice_hashes
from degreewatch.llm.ragged import Ragged, split_into_blocks
from degreewatch.llm.tables import sample_by_hash, read_corpus_table
from degreewatch.llm.words import to_code_points, decode_utf8, case_fold, split_terms
from degreewatch.operators.balance import lookup_join
from degreewatch.session import materialize

DEFAULT_THRESHOLD = 0.5

_HASHED_IDS = 1 << 19
_STEM_LENGTHS = (4, 6)
_VIEWS = 1 + len(_STEM_LENGTHS)
_DIMENSIONS, _EVIDENCE_LEVELS = 8, 16
# One in this many labelled documents is held out from training to calibrate the thresholds.
_CALIBRATION_FOLDS = 10
# Regularization: moving a threshold 0.1 from the default costs as much as one misclassification.
_ERRORS_PER_THRESHOLD_UNIT = 10


@dataclass(frozen=True)
class TextClassifier:
    """A trained network and the evidence level of each hashed term and stem."""

    network: ConvNet
    evidence: np.ndarray

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = 600, seed: int = 0
    ) -> Self:
        """Train on UTF-8 texts labelled 0 or 1. With no positive labels, scores stay near zero."""
        rng = np.random.default_rng(seed)
        network = ConvNet.untrained(
            _initial_embeddings(rng), (1, 2, 3), 8, peaks=3, rng=rng
        )
        network.output_bias -= 4
        if not labels.any():
            return cls(network, np.zeros(_HASHED_IDS, np.uint8))
        examples, evidence = _build_training_examples(texts, labels)
        network.train(examples, labels, steps, embedding_rate=0.1, rng=rng)
        return cls(network, evidence)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each UTF-8 text."""
        ids = _hash_terms(texts)
        inputs = Ragged(
            _append_evidence_ids(ids.values, self.evidence[ids.values]), ids.offsets
        )
        return sigmoid(self.network.logits(inputs))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full ``text``. Null text is treated as empty."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {"score": self.scores(batch["text"])}

        return with_computed_columns(
            documents, [utf8("text")], score_batch, "score DOUBLE"
        )


def _hash_terms(texts: pa.Array) -> Ragged:
    """Hash each term and its stems to embedding ids."""
    folded = case_fold(to_code_points(decode_utf8(texts)))
    terms = split_terms(folded)
    hashes = [terms.hashes.values]
    for stem_length in _STEM_LENGTHS:
        ends = np.minimum(terms.ends, terms.starts + stem_length)
        hashes.append(slice_hashes(folded.values, terms.starts, ends) + stem_length)
    ids = np.stack(hashes, axis=1) & (_HASHED_IDS - 1)
    return Ragged(ids.astype(np.int32), terms.hashes.offsets)


def _build_training_examples(
    texts: pa.Array, labels: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the network inputs for labelled texts and the evidence level of every id.

    Each example uses leave-one-out evidence, matching what an unseen text gets at inference time.
    """
    sizes = pc.binary_length(texts).to_numpy()
    ids_per_text = list(
        chain(
            *(
                _hash_terms(texts[block])
                for block in split_into_blocks(sizes, BLOCK_SIZE)
            )
        )
    )
    counts = np.zeros((2, _HASHED_IDS))
    toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
    for ids, label in zip(ids_per_text, labels):
        np.add.at(counts[label], _distinct_terms(ids), 1.0)
    lengths = np.array([len(ids) for ids in ids_per_text])
    examples = Ragged.of_lengths(
        np.empty((lengths.sum(), 2 * _VIEWS), np.int32), lengths
    )
    for example, ids, label in zip(examples, ids_per_text, labels):
        term_ids = _distinct_terms(ids)
        np.subtract.at(counts[label], term_ids, 1.0)
        example[:] = _append_evidence_ids(
            ids, _compute_evidence_levels(counts[:, ids], toxic_rate)
        )
        np.add.at(counts[label], term_ids, 1.0)
    return examples, _compute_evidence_levels(counts, toxic_rate)


def _distinct_terms(ids: np.ndarray) -> np.ndarray:
    """Return a text's ids deduplicated by term. A stem appears once per distinct term it is in."""
    return ids[np.unique(ids[:, 0], return_index=True)[1]].ravel()


def _compute_evidence_levels(counts: np.ndarray, toxic_rate: float) -> np.ndarray:
    """Return smoothed toxic-to-clean log ratios, quantized in steps of 0.5 and clipped at zero."""
    ratio = (counts[1] / toxic_rate + 4) / (counts[0] / (1 - toxic_rate) + 4)
    return np.clip(2 * np.log(ratio), 0, _EVIDENCE_LEVELS - 1).astype(np.uint8)


def _append_evidence_ids(ids: np.ndarray, levels: np.ndarray) -> np.ndarray:
    base_ids = _HASHED_IDS + _EVIDENCE_LEVELS * np.arange(_VIEWS, dtype=np.int32)
    return np.hstack([ids, base_ids + levels])


def _initial_embeddings(rng: np.random.Generator) -> np.ndarray:
    """Initialize hashed ids near zero and each evidence feature as a ramp in its own dimension."""
    ramps = np.kron(
        np.eye(_VIEWS, _DIMENSIONS), np.arange(_EVIDENCE_LEVELS)[:, None] / 4
    )
    return np.vstack([rng.normal(scale=0.01, size=(_HASHED_IDS, _DIMENSIONS)), ramps])


@dataclass(frozen=True)
class ToxicityFilter:
    """A classifier with a calibrated ``threshold`` for each ``language`` that had calibration data.

    Documents need ``doc_id``, ``text`` and ``lang`` columns. A null text or language is treated as
    an empty string. Rows are classified independently, regardless of text length or id. Empty
    input produces empty output.
    """

    classifier: TextClassifier
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 8000,
        max_example_bytes: int = 24 << 20,
    ) -> Self:
        """Fit on ``labels`` (``doc_id``, ``toxic``). Nulls are ignored; conflicts resolve to 1.

        The network is trained on a sample of at most ``max_examples`` full texts, limited to
        ``max_example_bytes`` in total and 1/32 of that per text. All remaining labelled documents
        are used to calibrate the thresholds.
        """
        labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        deduped_labels = labels_by_doc.agg(expr("max(int(int(toxic) > 0)) AS toxic"))
        texts = documents.select("doc_id", utf8("text"), _language()).selectExpr(
            "*", "octet_length(text) AS size", "xxhash64(doc_id) AS lot"
        )
        labelled = lookup_join(texts, deduped_labels, ["doc_id"]).where(
            "toxic IS NOT NULL"
        )
        in_sample = _sample_condition(labelled, max_examples, max_example_bytes)
        deduped_sample = (
            labelled.where(in_sample)
            .groupBy("lot", "toxic")
            .agg(F.min("text").alias("text"))
        )
        sample = deduped_sample.toArrow().sort_by("lot")
        classifier = TextClassifier.train(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy()
        )
        return cls(
            classifier,
            materialize(calibrate(classifier.score(labelled.where(~in_sample)))),
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score``, ``threshold`` and ``rejected`` columns."""
        added_columns = ["score", "threshold", "rejected"]
        return self._judge_rows(documents.drop(*added_columns)).select(
            "row.*", *added_columns
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Return documents scoring below their language's threshold, with all input columns."""
        return self._judge_rows(documents).where("NOT rejected").select("row.*")

    def _judge_rows(self, documents: DataFrame) -> DataFrame:
        rows = documents.select(struct("*").alias("row"), "text", _language())
        return (
            lookup_join(self.classifier.score(rows), self.thresholds, ["language"])
            .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
            .withColumn("rejected", expr("score >= threshold"))
        )


def _language() -> Column:
    return expr("coalesce(string(lang), '') AS language")


def _sample_condition(labelled: DataFrame, max_examples: int, max_bytes: int) -> Column:
    """Build a filter sampling the lowest id hashes within the limits, 25% reserved for toxic."""
    eligible = (col("lot") % _CALIBRATION_FOLDS != 0) & (col("size") <= max_bytes // 32)
    sizes = (
        labelled.where(eligible)
        .groupBy("toxic", "lot")
        .agg(F.max("size").alias("size"))
    )
    candidates = materialize(sizes)
    is_selected = lit(False)
    for label, fraction in enumerate((0.75, 0.25)):
        has_label = col("toxic") == label
        sample = sample_by_hash(
            candidates.where(has_label), int(fraction * max_examples)
        ).toArrow()
        selected_hashes = sample["lot"].to_numpy()[
            np.cumsum(sample["size"]) <= fraction * max_bytes
        ]
        if len(selected_hashes):
            is_selected |= has_label & (col("lot") <= int(selected_hashes[-1]))
    return eligible & is_selected


def calibrate(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` on ``score`` that minimizes misclassifications per ``language``.

    Thresholds are searched in steps of 0.01, with a penalty for distance from the default.
    """
    histogram = scored.groupBy(
        "language", "toxic", floor(100 * col("score")).alias("cell")
    )
    errors = (
        histogram.count()
        .withColumn("cut", expr("explode(sequence(1, 99))"))
        .groupBy("language", (col("cut") / 100).alias("threshold"))
        .agg(expr("sum(IF((cell >= cut) = (toxic = 1), 0, count)) AS errors"))
    )
    cost = (
        f"errors + {_ERRORS_PER_THRESHOLD_UNIT} * abs(threshold - {DEFAULT_THRESHOLD})"
    )
    return errors.groupBy("language").agg(
        expr(f"min_by(threshold, struct({cost}, threshold)) AS threshold")
    )


def is_held_out() -> Column:
    """Return a condition matching the 20% of ids whose labels are held out for evaluation."""
    return expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out 20% of labels."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return (
        ToxicityFilter.fit(documents, labels)
        .judge(documents)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
            "threshold",
            "rejected",
        )
    )
