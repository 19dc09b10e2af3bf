"""Tests for secret scanning. All credentials in this file are fake."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from degreewatch.llm.calibration import fit_platt_scaling, find_recall_threshold
from degreewatch.llm.convnet import sigmoid
from degreewatch.llm.secret_examples import FINDING_SCHEMA, generate_training_findings
from degreewatch.llm.secret_rules import BASE_KINDS, find_candidates
from degreewatch.llm.secret_scan import SecretScanner, secret_findings
from tests.llm.corpora import make_documents, prose, make_df, with_clashing_columns

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HIGH_ENTROPY_TOKEN = "Zk3Qp9Lm2Xv7Rt5Bn8Wc4Hy6Jd1Fs0Ga"


def base_spans(text, group=2):
    assignment_spans = [
        match.span(group)
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    ]
    access_key_spans = [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text)]
    hex_spans = [match.span() for match in re.finditer("[0-9a-f]+", text)]
    kinds = zip(
        BASE_KINDS, (assignment_spans, access_key_spans, hex_spans), (6, 20, 24)
    )
    matches = [
        (kind, a, b)
        for kind, spans, min_length in kinds
        for a, b in spans
        if b - a >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


@pytest.fixture(scope="module")
def background(spark):
    rng = Random(1)
    return make_documents(spark, [prose(rng, 40) for _ in range(50)])


@pytest.fixture(scope="module")
def scanner(background):
    return SecretScanner.fit(generate_training_findings(background))


PARTS = [
    "Token",
    "api_key",
    "toKen",
    "ſecret",
    "AKIA",
    "Q7" * 4,
    "a1" * 6,
    "f",
    *"=:\" '\n😀",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([*PARTS, "PASSWD = ", "b2" * 12]), max_size=14).map(
        "".join
    )
)
def test_base_rules_match_reference_regexes(text):
    candidates = find_candidates(pa.array([text.encode()]))
    assert [
        candidate[1:4] for candidate in candidates if candidate.kind in BASE_KINDS
    ] == base_spans(text)


def test_model_classifies_by_value_and_context(spark, scanner):
    expected = {
        f"send Authorization: Bearer {HIGH_ENTROPY_TOKEN} with it": [
            HIGH_ENTROPY_TOKEN
        ],
        f"the file has checksum {HIGH_ENTROPY_TOKEN} as listed": [],
        f"then I pasted ghp_{HIGH_ENTROPY_TOKEN} by mistake": [
            f"ghp_{HIGH_ENTROPY_TOKEN}"
        ],
        "use mysql://app:x7!Kq2#vLp9@db.example.com/main for it": ["x7!Kq2#vLp9"],
        "call serviceRequestHandlerFactoryV2 in /usr/lib64/python3/config_file.py now": [],
        "set pwd=<your-password> before you start": [],
    }
    for row in scanner.scan(make_documents(spark, list(expected))).collect():
        assert [
            row.text[secret.start : secret.end] for secret in row.secrets
        ] == expected[row.text]


def test_recall_and_precision_on_held_out_findings(background, scanner):
    held_out_df = generate_training_findings(background, examples=2000, seed=99)
    non_base_df = held_out_df.where(~held_out_df.kind.isin(*BASE_KINDS))
    scanned_df = scanner.scan(
        non_base_df.selectExpr("*", "before || value || after AS text")
    )
    outcomes = [
        (row.is_secret, any(secret.start == len(row.before) for secret in row.secrets))
        for row in scanned_df.collect()
    ]
    assert np.mean([detected for is_secret, detected in outcomes if is_secret]) >= 0.98
    assert np.mean([is_secret for is_secret, detected in outcomes if detected]) >= 0.95


def test_redaction_preserves_all_rows_and_columns(spark, scanner):
    long_text = prose(Random(2), 200_000)
    secret = '😀 token = "' + "0a" * 20 + '"'
    texts = [secret, secret, None, "", f"{long_text} {secret}", "ab" * 100_000]
    docs_df = with_clashing_columns(make_documents(spark, texts, [1, 1, None, 2, 3, 4]))
    redacted_df = scanner.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    redacted_text = '😀 token = "[REDACTED]"'
    expected = [
        redacted_text,
        redacted_text,
        None,
        "",
        f"{long_text} {redacted_text}",
        "[REDACTED]",
    ]
    assert [row.text for row in redacted_df.collect()] == expected


def test_scan_accepts_empty_input_and_fit_requires_labels(spark, scanner):
    assert scanner.scan(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no labelled findings"):
        SecretScanner.fit(
            make_df(
                spark,
                [("opaque", None, HIGH_ENTROPY_TOKEN, None, None)],
                FINDING_SCHEMA,
            )
        )


def test_platt_scaling_recovers_true_probabilities():
    logits = np.tile(np.linspace(-6, 6, 25), 2)
    labels = np.arange(50) < 25
    positive_rate = sigmoid(0.5 * logits - 1)
    counts = 100_000 * np.where(labels, positive_rate, 1 - positive_rate)
    assert fit_platt_scaling(logits, labels, counts) == pytest.approx(
        (0.5, -1), abs=1e-3
    )


def test_recall_threshold_is_more_conservative_with_fewer_positives():
    probabilities = np.array([0.1, 0.3, 0.9])
    counts = np.array([1, 7, 92])
    assert find_recall_threshold(probabilities, 1000 * counts, 0.9) == 0.9
    assert find_recall_threshold(probabilities, counts, 0.9) == 0.3
    assert find_recall_threshold(probabilities, counts, 0.999) == 0.1


def test_secret_findings_match_reference_regexes_on_sample(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(sample["doc_id"], sample["text"]))
    rows = secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert any(row.n_assign for row in rows)
    for row in rows:
        spans = base_spans(texts[row.doc_id], group=0)
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert set(expected_spans) <= set(row.spans.split(","))


def test_secret_findings_report_full_match_spans_for_base_rules(spark, tmp_path):
    expected = {
        '😀 Token = "' + "0a" * 12 + '"': "assign:2:35,hex:11:35",
        "passwd=short, 'API_KEY':'AKIA" + "Q7" * 8: "assign:15:45,access:25:45",
        "AKIA" + "Q7" * 8 + "SECRET=abcdef": "access:0:26,assign:20:33",
        "": "",
        None: "",
    }
    make_documents(spark, list(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, expected.values(), strict=True):
        assert row.base_sha256 == sha256(expected_spans.encode()).hexdigest()
        assert list(row[1:4]) == [expected_spans.count(kind) for kind in BASE_KINDS]
        spans = row.spans.split(",")
        assert (
            ",".join(span for span in spans if span.startswith(BASE_KINDS))
            == expected_spans
        )
        starts = [int(span.split(":")[1]) for span in spans if span]
        assert starts == sorted(starts)
