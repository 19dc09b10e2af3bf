"""Find and redact credentials with rules and a character-level convolutional network.

The network classifies each full candidate with its surrounding context, because a random string is
a key after ``Bearer`` but a digest after ``commit``. Base rule matches are always reported; other
candidates are reported only if their probability reaches the threshold for their kind.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from degreewatch.llm.batches import Columns, utf8, with_computed_columns
from degreewatch.llm.calibration import fit_platt_scaling, find_recall_threshold
from degreewatch.llm.convnet import ConvNet, sigmoid
from degreewatch.llm.ragged import Ragged
from degreewatch.llm.secret_examples import generate_training_findings
from degreewatch.llm.secret_rules import BASE_KINDS, CANDIDATE_RULES, find_candidates
from degreewatch.llm.tables import sample_by_hash, read_corpus_table
from degreewatch.llm.words import to_code_points, decode_utf8

SECRETS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, probability: DOUBLE, match_start: INT>>"

# The parts of a finding. Each zone has its own character and character-class embeddings.
_ZONES = ("before", "value", "after")
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
_ALPHABET_SIZE = 128
_CHAR_CLASS_LOOKUP = np.array(
    [
        [chr(code) in chars for chars in _CHAR_CLASSES] + [True]
        for code in range(_ALPHABET_SIZE)
    ]
).argmax(axis=1)
_IDS_PER_ZONE = _ALPHABET_SIZE + len(_CHAR_CLASSES) + 1

_CALIBRATION_FOLDS = 3
_BINS_PER_LOGIT = 16
_TRAINING_STEPS = 800


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with a trained network, Platt scaling and a threshold per candidate kind.

    The full ``text`` of each row is scanned independently, so ids, other columns and duplicate rows
    do not affect the result. Null or empty text has no secrets, and empty input gives empty output.
    """

    network: ConvNet
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        min_recall: float = 0.98,
        max_examples: int = 20_000,
        max_example_length: int = 2000,
    ) -> Self:
        """Fit on findings with ``kind``, ``before``, ``value``, ``after`` and ``is_secret``.

        The network is trained on a sample of at most ``max_examples`` findings, none longer than
        ``max_example_length``. The rest, at least a third, are held out for calibration. Each
        kind's threshold is 0.5, lowered as needed to reach ``min_recall``. Unlabelled findings are
        ignored.
        """
        sample_hash = xxhash64(*_ZONES, "is_secret")
        labelled = findings.where("is_secret IS NOT NULL").withColumn(
            "lot", sample_hash
        )
        within_max_length = length(concat_ws("", *_ZONES)) <= max_example_length
        is_eligible = within_max_length & (col("lot") % _CALIBRATION_FOLDS != 0)
        train_df = sample_by_hash(labelled.where(is_eligible), max_examples)
        sample = train_df.select("lot", "is_secret", *map(utf8, _ZONES)).toArrow()
        if not sample.num_rows:
            raise ValueError("there are no labelled findings to learn from")
        network = _train(_encode_findings(sample), sample["is_secret"].to_numpy())
        holdout_df = labelled.where(
            ~is_eligible | (col("lot") > sample["lot"][-1].as_py())
        )
        return cls._calibrated(network, holdout_df, min_recall)

    @classmethod
    def _calibrated(
        cls, network: ConvNet, findings: DataFrame, min_recall: float
    ) -> Self:
        def compute_logits(block: pa.RecordBatch) -> Columns:
            logits = network.logits(_encode_findings(block)).clip(-64, 64)
            return {"logit": np.floor(logits * _BINS_PER_LOGIT) / _BINS_PER_LOGIT}

        kinds = [rule.kind for rule in CANDIDATE_RULES]
        kind_col = when(col("kind").isin(kinds), col("kind")).alias("kind")
        scored = with_computed_columns(
            findings, list(map(utf8, _ZONES)), compute_logits, "logit DOUBLE"
        )
        histogram = scored.groupBy(kind_col, "is_secret", "logit").count().toArrow()
        bin_kinds, labels, logits, counts = (
            column.to_numpy() for column in histogram.columns
        )
        slope, intercept = fit_platt_scaling(logits, labels, counts)
        probabilities = sigmoid(slope * logits + intercept)
        thresholds = dict.fromkeys(kinds, 0.5)
        for kind in set(bin_kinds[labels]) - {None}:
            positives = labels & (bin_kinds == kind)
            threshold = find_recall_threshold(
                probabilities[positives], counts[positives], min_recall
            )
            thresholds[kind] = min(thresholds[kind], threshold)
        return cls(network, slope, intercept, thresholds)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``secrets``: ``kind``, ``start``, exclusive ``end`` and ``probability``.

        Offsets are in code points. For an assignment, the span covers only the value; the full
        match, including the name, begins at ``match_start``. Secrets are sorted by start and rule.
        """

        def scan_block(block: pa.RecordBatch) -> Columns:
            return {"secrets": self._secrets(block["text"])}

        return with_computed_columns(
            documents, [utf8("text")], scan_block, f"secrets {SECRETS_TYPE}"
        )

    def redact(self, documents: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
        """Replace each run of secrets in ``text`` with ``marker``, keeping all rows and columns."""

        def redact_block(block: pa.RecordBatch) -> Columns:
            pairs = zip(block["text"], self._secrets(block["text"]))
            return {
                "edited": [_redact(text, secrets, marker) for text, secrets in pairs]
            }

        packed = documents.select(struct("*").alias("row"), "text")
        redacted_row = (
            col("row").withField("text", coalesce("edited", "text")).alias("row")
        )
        scanned = with_computed_columns(
            packed, [utf8("text")], redact_block, "edited STRING"
        )
        return scanned.select(redacted_row).select("row.*")

    def _secrets(self, texts: pa.Array) -> list[list[tuple[str, int, int, float, int]]]:
        candidates = find_candidates(texts)
        parts = [
            part
            for match in candidates
            for part in (match.before, match.value, match.after)
        ]
        logits = self.slope * self.network.logits(_encode_parts(parts)) + self.intercept
        secrets = [[] for _ in range(len(texts))]
        for match, probability in zip(candidates, sigmoid(logits).tolist()):
            if match.kind in BASE_KINDS or probability >= self.thresholds[match.kind]:
                secret = (
                    match.kind,
                    match.start,
                    match.end,
                    probability,
                    match.match_start,
                )
                secrets[match.row].append(secret)
        return secrets


def _train(examples: Ragged, labels: np.ndarray) -> ConvNet:
    rng = np.random.default_rng(0)
    embeddings = rng.normal(scale=0.5, size=(len(_ZONES) * _IDS_PER_ZONE, 12))
    network = ConvNet.untrained(embeddings, (2, 3, 5), 16, peaks=1, rng=rng)
    network.train(examples, labels, _TRAINING_STEPS, embedding_rate=1.0, rng=rng)
    return network


def _encode_findings(findings: pa.Table | pa.RecordBatch) -> Ragged:
    by_zone = [decode_utf8(findings[zone]) for zone in _ZONES]
    return _encode_parts([part for parts in zip(*by_zone) for part in parts])


def _encode_parts(parts: Sequence[str]) -> Ragged:
    """Return embedding ids per finding, given a flattened list of (before, value, after) parts."""
    characters = to_code_points(parts)
    codes = np.minimum(characters.values, _ALPHABET_SIZE - 1)
    zone_offset = characters.spread(np.arange(len(parts)) % len(_ZONES) * _IDS_PER_ZONE)
    ids = np.stack(
        [zone_offset + codes, zone_offset + _ALPHABET_SIZE + _CHAR_CLASS_LOOKUP[codes]],
        axis=1,
    )
    return Ragged(ids.astype(np.int16), characters.offsets[:: len(_ZONES)])


def _redact(text: pa.Scalar, secrets: list[tuple], marker: str) -> str | None:
    """Return the text with its secrets replaced by ``marker``, or None if it has no secrets."""
    if not secrets:
        return None
    decoded = text.as_py().decode(errors="replace")
    parts = []
    cursor = 0
    for _, start, end, *_ in secrets:
        if start > cursor or not parts:
            parts += decoded[cursor:start], marker
        cursor = max(cursor, end)
    return "".join(parts) + decoded[cursor:]


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches.

    A base rule's span covers its full match, so an assignment's span starts at the name.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = SecretScanner.fit(generate_training_findings(documents)).scan(documents)
    return scanned.select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(_filter_secrets_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_spans(secrets: Column) -> Column:
    sorted_spans = sort_array(transform(secrets, _to_span_struct))
    spans = transform(
        sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(spans, ",")


def _to_span_struct(secret: Column) -> Column:
    """Convert a secret to a span struct that sorts by start and then by rule."""
    kinds = lit([*BASE_KINDS, *(rule.kind for rule in CANDIDATE_RULES)])
    is_base = secret["kind"].isin(*BASE_KINDS)
    return struct(
        when(is_base, secret["match_start"]).otherwise(secret["start"]).alias("start"),
        array_position(kinds, secret["kind"]).alias("rule"),
        secret["end"].alias("end"),
        secret["kind"].alias("kind"),
    )
