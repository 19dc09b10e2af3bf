"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from degreewatch.llm.decontamination import Decontaminator
from degreewatch.llm.jaccard_join import JaccardJoin
from degreewatch.llm.piece_sampling import encode_documents
from degreewatch.llm.secret_examples import generate_training_findings
from degreewatch.llm.secret_scan import SecretScanner
from degreewatch.llm.tables import read_corpus_table
from degreewatch.llm.toxicity import ToxicityFilter, is_held_out
from degreewatch.session import get_session, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` flags as toxic for their language.

    Null text is scored as an empty string. If there are no toxic examples, all documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    return ToxicityFilter.fit(docs, labels).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Documents with no words are kept without clustering. Identical rows are deduplicated.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table. Null texts are kept."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).keep_clean(
        docs
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Rows and nulls are kept."""
    redacted = SecretScanner.fit(generate_training_findings(docs)).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Losslessly encode each text as sampled subword ids. Null text produces null ids."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a Parquet table named after it under ``output``, which the next stage reads.
    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_work_dir(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
