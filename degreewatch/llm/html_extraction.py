"""Extract the main text of web pages using a per-host consensus on the content path.

Scoring a page in isolation is unreliable, for example when a long comment follows a short article.
Each page therefore only votes for the normalized path of its highest-scoring container. A second
pass then extracts the text of every page using its host's winning paths.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    length,
    sort_array,
    struct,
)

from degreewatch.llm.batches import Columns, utf8, with_computed_columns
from degreewatch.llm.html_outline import Outline, normalize_path
from degreewatch.llm.tables import read_corpus_table
from degreewatch.llm.urls import extract_host
from degreewatch.llm.words import decode_utf8
from degreewatch.operators.balance import lookup_join
from degreewatch.session import materialize


@dataclass(frozen=True)
class ConsensusExtractor:
    """Extracts the main text from pages (``url``, ``html``).

    A path wins if it gets at least ``min_votes`` votes and ``min_share`` of its host's total. A
    host with several templates can have several winning paths. A page that matches none of them,
    or has no host, falls back to its own highest-scoring container.

    Null html is treated as empty, and pages are never truncated. Duplicate rows each vote, and ties
    are broken by path name. Empty input gives empty output.
    """

    min_votes: int = 2
    min_share: float = 0.2

    def winning_paths(self, pages: DataFrame) -> DataFrame:
        """Return ``path``, ``votes`` and ``spelling`` for the winning paths of each ``host``.

        A host has at most ``1 / min_share`` winning paths. ``spelling`` is the path's most common
        unnormalized form, kept because its numbers may be part of the template.
        """
        with_host = pages.select(extract_host("url").alias("host"), "html").where(
            "host <> ''"
        )
        path_votes = materialize(
            with_computed_columns(
                with_host,
                [utf8("html")],
                _vote_for_content_path,
                "path STRING, spelling STRING",
            )
            .dropna(subset="path")
            .groupBy("host", "path", "spelling")
            .count()
            .groupBy("host", "path")
            .agg(
                F.sum("count").alias("votes"),
                F.max(struct("count", "spelling"))["spelling"].alias("spelling"),
            )
        )
        host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
        return (
            lookup_join(
                path_votes.where(col("votes") >= self.min_votes), host_totals, ["host"]
            )
            .where(col("votes") >= self.min_share * col("turnout"))
            .drop("turnout")
        )

    def extract(
        self, pages: DataFrame, winning_paths: DataFrame | None = None
    ) -> DataFrame:
        """Add or replace the extracted ``text``, its source ``path`` and a ``by_consensus`` flag.

        The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts and
        comments. Blocks and words are separated by single spaces. Pass ``winning_paths`` from an
        earlier crawl to skip the voting pass.
        """
        winning_paths = (
            self.winning_paths(pages) if winning_paths is None else winning_paths
        )
        ranked = sort_array(collect_list(struct(-col("votes"), "spelling")))["spelling"]
        paths_by_host = winning_paths.groupBy("host").agg(
            array_join(ranked, "\n").alias("paths")
        )
        new_cols = ["text", "path", "by_consensus"]
        keyed = pages.drop(*new_cols).select(
            struct("*").alias("row"), extract_host("url").alias("host")
        )
        joined = lookup_join(keyed, paths_by_host, ["host"]).withColumn(
            "html", col("row.html")
        )
        schema = "text STRING, path STRING, by_consensus BOOLEAN"
        extracted = with_computed_columns(
            joined, [utf8("html"), utf8("paths")], _extract_content, schema
        )
        return extracted.select("row.*", *new_cols)


def _vote_for_content_path(block: pa.RecordBatch) -> Columns:
    best_paths = [Outline(html).best_path() for html in decode_utf8(block["html"])]
    return {
        "path": [path and normalize_path(path) for path in best_paths],
        "spelling": best_paths,
    }


def _extract_content(block: pa.RecordBatch) -> Columns:
    columns = {"text": [], "path": [], "by_consensus": []}
    for html, winning_paths in zip(
        decode_utf8(block["html"]), decode_utf8(block["paths"])
    ):
        outline = Outline(html)
        consensus_path = outline.resolve(winning_paths.split("\n"))
        path = consensus_path or outline.best_path()
        columns["text"].append(outline.text_at(path))
        columns["path"].append(path)
        columns["by_consensus"].append(consensus_path is not None)
    return columns


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    extracted = ConsensusExtractor().extract(
        read_corpus_table(spark, data_dir, "pages")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")
