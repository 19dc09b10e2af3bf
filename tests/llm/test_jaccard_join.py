"""Test that the similarity join matches a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from degreewatch.llm.forests import find_connected_components
from degreewatch.llm.jaccard_join import JaccardJoin, ngram_jaccard_join
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    prose,
    run_reference_sql,
    with_clashing_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold_percent):
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b):
            yield a, b


def make_corpus():
    """Build a corpus of near-duplicates, chained overlapping texts, borderline pairs and edge cases."""
    rng = Random(7)
    original = prose(rng, 120)
    long_text = prose(rng, 20_000)
    chain_words = words(rng, 200)
    borderline_words = words(rng, 24)
    texts = [replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [" ".join(borderline_words[:size]) for size in (24, 20, 16)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(20, 70))) for _ in range(25)]
    texts += ["Two\tWORDS ", "two words", "two", "É", "é", None, "", " "]
    texts += [long_text, replace_random_words(rng, long_text, 99)]
    rng.shuffle(texts)
    return texts


def brute_force_components(texts, join):
    shingle_sets = [shingles(text, join.shingle_words) for text in texts]
    roots = list(range(len(texts)))
    for a, b in find_similar_pairs(shingle_sets, join.percent):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(3, 55, fragments=3)], ids=str
)
def test_components_match_brute_force(spark, join):
    texts = make_corpus()
    components = join.components(
        with_clashing_columns(make_documents(spark, texts))
    ).collect()
    assert sorted(components) == brute_force_components(texts, join)


def test_components_match_brute_force_when_edges_exceed_task_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr("degreewatch.llm.forests.LINKS_PER_TASK", 30)
    monkeypatch.setattr("degreewatch.operators.balance.MAX_BROADCAST_BYTES", 0)
    texts, join = make_corpus(), JaccardJoin()
    components = join.components(make_documents(spark, texts)).collect()
    assert sorted(components) == brute_force_components(texts, join)


def test_join_returns_all_similar_pairs_of_distinct_sets_with_overlap(spark):
    texts = make_corpus()
    shingle_sets = [shingles(text, 5) for text in texts]
    result = JaccardJoin().join(make_documents(spark, texts))
    set_id_by_doc = {row.doc_id: row.set_id for row in result.members.collect()}
    expected = {
        (
            *sorted((set_id_by_doc[a], set_id_by_doc[b])),
            len(shingle_sets[a] & shingle_sets[b]),
        )
        for a, b in find_similar_pairs(shingle_sets, 80)
        if shingle_sets[a] != shingle_sets[b]
    }
    edges = result.links.collect()
    assert sorted(edge[:3] for edge in edges) == sorted(expected)
    assert min(edge.jaccard for edge in edges) == 0.8
    assert len(set(set_id_by_doc.values())) == len(set(shingle_sets))


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    rng = Random(8)
    a, b, c = (prose(rng, 90) for _ in range(3))
    ids = [5, 5, 5, None, 9, None, None, 1, 2]
    texts = [a, a, b, a, replace_random_words(rng, a, 1), c, c, None, None]
    documents_df = with_clashing_columns(make_documents(spark, texts, ids))
    deduplicated_df = JaccardJoin().drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(5, a), (5, b), (None, c), (1, None), (2, None)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_reference_sql("ngram_jaccard_join", sample_dir)
    assert_same_rows(ngram_jaccard_join(spark, sample_dir), expected)


def test_chain_spanning_multiple_tasks_has_one_root(spark, monkeypatch):
    monkeypatch.setattr("degreewatch.llm.forests.LINKS_PER_TASK", 4)
    edges_df = spark.range(-3, 6).selectExpr("id + 1", "id")
    assert sorted(find_connected_components(edges_df).collect()) == [
        (node, -3) for node in range(-2, 7)
    ]
