"""Suffix array and suffix tree deduplication match a brute-force reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
import pytest

from degreewatch.llm.suffix_array import (
    DIVERSE,
    SuffixArrayDedup,
    left_diverse_intervals,
    suffix_array_dedup,
)
from degreewatch.llm.suffix_tree import Node, SuffixTreeDedup, substring_dedup
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    prose,
    run_reference_sql,
    with_clashing_columns,
)


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(as_bytes(text).split())


def find_repeated_spans(sequences, window):
    """Yield, for each sequence, the merged spans of windows that occur more than once."""
    counts = Counter(
        seq[n : n + window] for seq in sequences for n in range(len(seq) - window + 1)
    )
    for seq in sequences:
        spans = []
        for start in range(len(seq) - window + 1):
            if counts[seq[start : start + window]] > 1:
                extends_previous = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if extends_previous else start, start + window)
                )
        yield spans


def expected_rows(ids, sequences, window, join):
    for doc_id, seq, spans in zip(
        ids, sequences, find_repeated_spans(sequences, window)
    ):
        removed = {position for start, end in spans for position in range(start, end)}
        retained = join(
            [token for position, token in enumerate(seq) if position not in removed]
        )
        yield doc_id, len(seq), len(removed), tuple(spans), retained


def maximal_repeats(sequences, window):
    """Return the occurrences of each substring that is both left-diverse and right-diverse."""
    occurrences = defaultdict(list)
    for doc_id, seq in enumerate(sequences):
        padded = [("start", doc_id), *seq, ("end", doc_id)]
        for start in range(len(seq)):
            for end in range(start + window, len(seq) + 1):
                span = (doc_id, start, end - start)
                occurrences[seq[start:end]].append(
                    (span, padded[start], padded[end + 1])
                )
    groups = (zip(*matches) for matches in occurrences.values())
    return sorted(
        sorted(spans)
        for spans, left, right in groups
        if len({*left}) > 1 < len({*right})
    )


def make_repetitive_corpus():
    """Build exact and near duplicates, a shared passage, periodic text and edge-case rows."""
    rng = Random(4)
    passage = prose(rng, 14)
    original = prose(rng, 60)
    phrase = prose(rng, 9)
    texts = [f"{prose(rng, 8)} {passage}\n{prose(rng, 8)}" for _ in range(25)]
    texts += [original] * 4 + [
        replace_random_words(rng, original, 2) for _ in range(20)
    ]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(6)]
    texts += [
        f"{phrase} and {phrase}",
        "z" * 25,
        "y" * 24,
        "q " * 7,
        "r " * 6,
        "ha ho " * 90,
    ]
    texts += [
        "\0" * 30,
        "\0" * 26 + "x",
        passage.replace(" ", "\t "),
        None,
        "",
        " \n",
        "short",
    ]
    texts += [
        prose(rng, 30_000) + " " + passage,
        *[prose(rng, 20)] * 2,
        prose(rng, 20),
        original,
    ]
    return [*range(len(texts) - 4), -1, -1, -1, None], texts


@pytest.mark.parametrize(
    ("dedup", "window", "split", "join"),
    [
        (SuffixArrayDedup(24), 24, as_bytes, bytes),
        (SuffixArrayDedup(24, max_segments=2), 24, as_bytes, bytes),
        (SuffixTreeDedup(6), 6, as_words, lambda words: b" ".join(words).decode()),
        (
            SuffixTreeDedup(6, max_suffixes=2),
            6,
            as_words,
            lambda words: b" ".join(words).decode(),
        ),
    ],
    ids=["array", "array with split anchors", "tree", "tree with a deep trunk"],
)
def test_removal_matches_brute_force(spark, dedup, window, split, join):
    ids, texts = make_repetitive_corpus()
    cleaned = dedup.remove_repeats(
        with_clashing_columns(make_documents(spark, texts, ids))
    ).collect()
    rows = [(*row[:3], tuple(map(tuple, row.removed)), row.kept) for row in cleaned]
    assert Counter(rows) == Counter(
        expected_rows(ids, list(map(split, texts)), window, join)
    )


@pytest.mark.parametrize(
    ("dedup", "window", "split"),
    [(SuffixArrayDedup(12, 3), 12, as_bytes), (SuffixTreeDedup(4, 3), 4, as_words)],
    ids=["array", "tree"],
)
def test_maximal_repeats_match_brute_force(spark, dedup, window, split):
    rng = Random(5)
    original = prose(rng, 24)
    texts = [
        original,
        original,
        *(replace_random_words(rng, original, 1) for _ in range(5)),
        "ab " * 12,
        None,
    ]
    texts += [" ".join(rng.choices("ab", k=25)) for _ in range(3)]
    repeats = sorted(dedup.maximal_repeats(make_documents(spark, texts)).collect())
    groups = [list(rows) for _, rows in groupby(repeats, lambda row: row.repeat_id)]
    assert all(row.n_occurrences == len(rows) for rows in groups for row in rows)
    occurrences = [
        sorted((row.doc_id, row.start, row.length) for row in rows) for rows in groups
    ]
    assert sorted(occurrences) == maximal_repeats(list(map(split, texts)), window)


@pytest.mark.parametrize(
    "dedup", [SuffixArrayDedup(), SuffixTreeDedup()], ids=["array", "tree"]
)
def test_empty_input_returns_no_rows(spark, dedup):
    assert dedup.remove_repeats(make_documents(spark, [])).collect() == []


def test_scan_reports_only_left_diverse_intervals():
    # The sorted suffixes of "banana": a, ana, anana, banana, na, nana.
    preceding_bytes = [ord("n"), ord("n"), ord("b"), DIVERSE, ord("a"), ord("a")]
    assert list(left_diverse_intervals([0, 1, 3, 0, 0, 2], preceding_bytes)) == [
        (1, 3, 3),
        (0, 3, 1),
    ]


def test_subtree_branches_where_suffixes_diverge():
    tree = Node([], 0)
    for suffix_id, suffix in enumerate([b"a b c d", b"a b x", b"a b c", b"z"]):
        tree.insert(suffix.split(), suffix_id)
    internal_nodes = [
        (depth, sorted(leaves))
        for depth, leaves in tree.deep_nodes(2)
        if len(leaves) > 1
    ]
    assert internal_nodes == [(3, [0, 2]), (2, [0, 1, 2])]


def test_suffix_array_dedup_matches_brute_force_on_sample(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = expected_rows(
        sample["doc_id"], list(map(as_bytes, sample["text"])), 200, bytes
    )
    expected = [
        (*counts, len(spans), sha256(retained).hexdigest())
        for *counts, spans, retained in rows
    ]
    assert sorted(suffix_array_dedup(spark, sample_dir).collect()) == sorted(expected)


def test_substring_dedup_matches_reference_sql_on_sample(spark, sample_dir):
    assert_same_rows(
        substring_dedup(spark, sample_dir),
        run_reference_sql("substring_dedup", sample_dir),
    )
