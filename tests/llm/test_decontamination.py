"""Test detection of reformatted and reparameterised benchmark leaks, using synthetic questions."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest

from degreewatch.llm.decontamination import Decontaminator, benchmark_leaks
from tests.llm.corpora import make_documents, prose, make_df, with_clashing_columns

ITEM_SCHEMA = "item_id BIGINT, text STRING"
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to school and {1} rides {5} {6} to the same school. If {2} stops halfway"
    " to wait for {3}, how many {7} are left for both of them together?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Tom", "Ada", "Tom", "Ada", 4, 12, "miles", "miles")
VARIANT = QUESTION_TEMPLATE.format(
    "Mary Ann", "Éloi", "Mary Ann", "Éloi", "1,250.5", "nine", "km", "km"
)
SHORT_QUESTION = "name the largest ocean"


@pytest.fixture(scope="module")
def decontaminator(spark):
    items = [
        (7, ORIGINAL),
        (7, ORIGINAL),
        (None, SHORT_QUESTION),
        (8, None),
        (9, ""),
        (10, "of the"),
    ]
    return Decontaminator(make_df(spark, items, ITEM_SCHEMA))


def test_flags_verbatim_and_reparameterised_leaks(spark, decontaminator):
    verbatim = (True, False)
    reparameterised = (True, True)
    clean = (False, False)
    cases = [
        (ORIGINAL, verbatim),
        (ORIGINAL.upper().replace(" ", "!! | "), verbatim),
        (" ".join(ORIGINAL.split()[:13]), verbatim),
        (" ".join(ORIGINAL.split()[:12]), clean),
        (VARIANT, reparameterised),
        (VARIANT.replace("stops", "then stops"), reparameterised),
        (
            QUESTION_TEMPLATE.format("Bo", "Cy", "Bo", "Cy", 3, 3, "feet", "feet")
            + " "
            + VARIANT,
            reparameterised,
        ),
        (QUESTION_TEMPLATE.format("Bo", "Cy", "Di", "Ed", 3, 5, "feet", "feet"), clean),
        (QUESTION_TEMPLATE.format("Bo", "Bo", "Bo", "Bo", 3, 5, "feet", "feet"), clean),
        (
            QUESTION_TEMPLATE.format("Bo", "Cy", "Bo", "Cy", 3, 5, "feet", "hours"),
            clean,
        ),
        (SHORT_QUESTION.title(), verbatim),
        ("most of the largest ocean", clean),
    ]
    rng = Random(1)
    texts = [f"{prose(rng, 30)}. {text} {prose(rng, 30)}" for text, _ in cases]
    rows = sorted(decontaminator.judge(make_documents(spark, texts)).collect())
    assert [(row.contaminated, row.reparameterised) for row in rows] == [
        expected for _, expected in cases
    ]
    assert rows[0][2:5] == (1, 7, 1.0)


def test_lists_every_leaked_item(spark, decontaminator):
    leaks = decontaminator.leaks(
        make_documents(spark, ["clean", f"{SHORT_QUESTION}. {VARIANT}"])
    ).collect()
    assert set(leaks) == {(1, None, 1.0, False), (1, 7, 1.0, True)}


def test_filters_edge_case_rows_independently(spark, decontaminator):
    long_text = f"{prose(Random(2), 200_000)} {ORIGINAL}"
    halves = [
        " ".join(SHORT_QUESTION.split()[:2]),
        " ".join(SHORT_QUESTION.split()[2:]),
    ]
    texts = [*halves, None, "", "fine", "fine", ORIGINAL, ORIGINAL, long_text]
    documents_df = with_clashing_columns(
        make_documents(spark, texts, [4, 5, None, 1, 2, 2, 2, None, 3])
    )
    clean_df = decontaminator.keep_clean(documents_df)
    assert clean_df.columns == documents_df.columns
    assert [row.text for row in clean_df.collect()] == texts[:6]


def test_handles_empty_tables(spark, decontaminator):
    assert decontaminator.judge(make_documents(spark, [])).collect() == []
    empty_decontaminator = Decontaminator(make_df(spark, [], ITEM_SCHEMA))
    assert (
        empty_decontaminator.keep_clean(make_documents(spark, [ORIGINAL, None])).count()
        == 2
    )


def test_query_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def read_normalized_texts(table_name):
        for row in pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist():
            yield row.get("doc_id"), " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [text for _, text in read_normalized_texts("benchmark")]
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents")
        if any(item in text for item in items)
    }
    flagged = benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    assert {row.doc_id for row in flagged} == expected != set()
