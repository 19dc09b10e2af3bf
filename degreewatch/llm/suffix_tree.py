"""Find and remove repeated word sequences with prefix-partitioned suffix trees.

Each suffix is partitioned by its shortest prefix whose frequency is within a limit, so common
leading words get longer prefixes and every partition's subtree fits in memory (Mansour et al.,
"ERA: Efficient serial and parallel suffix tree construction for very long strings", 2011). Prefixes
over the limit form the top of the tree (the trunk), which is stored only as a table. An internal
node is a maximal repeat if it is at least ``min_words`` deep and left-diverse, meaning its suffixes
are not all preceded by the same word.

Only suffixes that can start such a repeat are shuffled: they lie in a shared segment (see
``repeats``), and their first window occurs elsewhere with a different preceding word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, expr, lit, sequence, sha2

from degreewatch.llm import repeats
from degreewatch.llm.batches import Columns, map_blocks, map_groups
from degreewatch.llm.hashing import window_hashes
from degreewatch.llm.ragged import Ragged
from degreewatch.llm.tables import Store, read_corpus_table, scratch_tables
from degreewatch.llm.words import split_words
from degreewatch.operators.balance import lookup_join

_SUFFIXES_PER_BLOCK = 4096


@dataclass(frozen=True)
class SuffixTreeDedup:
    """Finds repeats of at least ``min_words`` words in documents (``doc_id``, ``text``).

    Words are split on ASCII whitespace and compared exactly. Matches never cross document
    boundaries, but may occur within one document and overlap. Null text is treated as empty. Every
    row is a document, even if its id is null or duplicated, so duplicate rows count as repeats.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    ``max_suffixes`` limits the size of a subtree and does not affect the result.
    """

    min_words: int = 35
    max_suffixes: int = 4096

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Remove all occurrences of every repeat found in the original input.

        Each output row has ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans
        (``start``, exclusive ``end``) and the ``kept`` words, joined by single spaces.
        """
        with scratch_tables(documents.sparkSession, "suffix-tree") as store:
            spans = self._pieces(documents, store, nested=False)
            cleaned = repeats.remove_spans(documents, spans, repeats.WORDS)
        decoded = cleaned.withColumn("kept", col("kept").cast("string"))
        return decoded.withColumnRenamed("n_units", "n_words")

    def maximal_repeats(self, documents: DataFrame) -> DataFrame:
        """Return all occurrences of repeats that cannot be extended without losing an occurrence.

        The columns are ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``.
        Repeats nest, so near-duplicates and periodic text can have more occurrences than words.
        """
        with scratch_tables(documents.sparkSession, "suffix-tree") as store:
            spans = self._pieces(documents, store, nested=True)
            return repeats.assemble_maximal_repeats(
                documents, spans, repeats.WORDS, self.min_words, store
            )

    def _pieces(self, documents: DataFrame, store: Store, nested: bool) -> DataFrame:
        window = self.min_words
        texts = repeats.to_keyed_texts(documents)
        segments = repeats.find_candidate_segments(
            texts, repeats.WORDS, window, 1 + window // 3, store
        )
        suffixes = self._partition(
            self._opening_suffixes(segments.distinct, store), store
        )
        trunk_depths = (
            "slice(depths, 1, n_crowded)" if nested else "slice(depths, n_crowded, 1)"
        )
        trunk_spans = (
            suffixes.where(col("crowd") > self.max_suffixes)
            .where("n_crowded > 0")
            .selectExpr("key", "start", f"explode({trunk_depths}) AS length")
            .where(col("length") >= window)
        )
        grouped = suffixes.where("n_crowded < size(depths)").select(
            "key", "start", "text", "before", "copies", _prefix("depths[n_crowded]")
        )
        kernel = partial(_find_repeat_occurrences, window=window, nested=nested)
        subtree_spans = map_groups(
            grouped, "prefix", kernel, repeats.SPAN_SCHEMA, _SUFFIXES_PER_BLOCK
        )
        spans = subtree_spans.unionByName(trunk_spans)
        return segments.locate(store(spans if nested else repeats.merge_spans(spans)))

    def _opening_suffixes(self, segments: DataFrame, store: Store) -> DataFrame:
        """Return the suffixes that may start a maximal repeat.

        ``crowd`` is the number of suffixes with the same first window.
        """
        schema = (
            f"{repeats.SPAN_SCHEMA}, copies BIGINT, opening BIGINT, previous BIGINT"
        )
        with scratch_tables(segments.sparkSession, "suffixes") as temp_store:
            suffixes = temp_store(
                map_blocks(
                    segments, partial(_extract_suffixes, window=self.min_words), schema
                )
            )
            repeated_windows = (
                suffixes.groupBy("opening")
                .agg(
                    expr("count(*) AS crowd"),
                    expr("sum(copies) > 1 AS repeated"),
                    expr(
                        "min(start) = 0 OR min(previous) <> max(previous) AS left_diverse"
                    ),
                )
                .where("repeated AND left_diverse")
                .select("opening", "crowd")
            )
            candidates = suffixes.join(temp_store(repeated_windows), "opening")
            spans = candidates.select("key", "start", "length", "crowd")
            spans_with_text = repeats.with_span_text(
                segments, spans, repeats.WORDS, temp_store
            )
            return store(spans_with_text.drop("digest", "after"))

    def _partition(self, suffixes: DataFrame, store: Store) -> DataFrame:
        """Add candidate prefix lengths (``depths``); the first ``n_crowded`` give oversized groups.

        Prefixes shorter than a window cannot be repeats, so their lengths grow by doubling. From
        the window size on they grow one word at a time, so that every trunk node is included.
        """
        doubling_depths = [
            2**power for power in range((self.min_words - 1).bit_length())
        ]
        max_depth = expr(f"IF(crowd > {self.max_suffixes}, length, {self.min_words})")
        linear_depths = sequence(lit(self.min_words), max_depth)
        suffixes = suffixes.withColumn(
            "depths", concat(lit(doubling_depths), linear_depths)
        )
        prefixes = suffixes.withColumn("depth", explode("depths")).select(
            "key", "start", _prefix("depth")
        )
        skewed_prefixes = (
            prefixes.groupBy("prefix").count().where(col("count") > self.max_suffixes)
        )
        skewed_counts = (
            lookup_join(prefixes, skewed_prefixes, ["prefix"])
            .where("count IS NOT NULL")
            .groupBy("key", "start")
            .agg(expr("int(count(*)) AS n_crowded"))
        )
        return suffixes.join(store(skewed_counts), ["key", "start"], "left").fillna(
            {"n_crowded": 0}
        )


def _prefix(depth_expr: str) -> Column:
    return expr(f"xxhash64(substring_index(string(text), ' ', {depth_expr})) AS prefix")


def _extract_suffixes(block: pa.RecordBatch, window: int) -> Columns:
    """Return suffixes of at least ``window`` words, with first-window and preceding-word hashes."""
    words = split_words(Ragged.of_binary(block["text"])).hashes
    suffixes = words.window_starts(window)
    rows = suffixes.spread(np.arange(len(block)))
    positions = suffixes.values
    return {
        "key": block["key"].take(rows),
        "start": positions - words.offsets[rows],
        "length": words.offsets[rows + 1] - positions,
        "copies": block["copies"].take(rows),
        "opening": window_hashes(words.values, window)[positions].view(np.int64),
        "previous": words.values[positions - 1].view(np.int64),
    }


@dataclass
class Node:
    """A compressed trie node whose path label is ``words[:depth]``.

    ``ending`` holds the ids of the suffixes that end here. ``children`` is keyed by the first word
    of each edge.
    """

    words: list[bytes]
    depth: int
    children: dict[bytes, "Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def insert(self, words: list[bytes], suffix_id: int) -> None:
        """Insert a suffix below this node, splitting the edge where it diverges from the tree."""
        node = self
        while node.depth < len(words):
            word = words[node.depth]
            child = node.children.get(word) or Node(words, len(words))
            if words[node.depth : child.depth] != child.words[node.depth : child.depth]:
                split_depth = node.depth + 1
                while (
                    split_depth < len(words)
                    and words[split_depth] == child.words[split_depth]
                ):
                    split_depth += 1
                child = Node(
                    child.words, split_depth, {child.words[split_depth]: child}
                )
            node.children[word] = child
            node = child
        node.ending.append(suffix_id)

    def deep_nodes(self, min_depth: int) -> Iterator[tuple[int, list[int]]]:
        """Yield (depth, suffix ids) for each node at least ``min_depth`` deep, in post-order."""
        preorder, stack = [], [self]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.depth >= min_depth:
                preorder.append(node)
        results = []
        for node in reversed(preorder):
            suffix_ids = [
                suffix_id for _ in node.children for suffix_id in results.pop()
            ] + node.ending
            results.append(suffix_ids)
            yield node.depth, suffix_ids


def _find_repeat_occurrences(
    block: pa.RecordBatch, window: int, nested: bool
) -> Columns:
    """Return the maximal repeat occurrences in each subtree.

    Unless ``nested`` is set, only the longest occurrence per suffix is kept.
    """
    prefixes, texts, prev_words, copies = (
        block[name].to_pylist() for name in ("prefix", "text", "before", "copies")
    )
    members, lengths = [], []
    for _, group in groupby(range(len(block)), prefixes.__getitem__):
        subtree = Node([], 0)
        for suffix_id in group:
            subtree.insert(texts[suffix_id].split(), suffix_id)
        for depth, suffix_ids in subtree.deep_nodes(window):
            distinct_prev_words = {prev_words[suffix_id] for suffix_id in suffix_ids}
            is_repeated = len(suffix_ids) > 1 or copies[suffix_ids[0]] > 1
            if is_repeated and (
                len(distinct_prev_words) > 1 or None in distinct_prev_words
            ):
                members += suffix_ids
                lengths += [depth] * len(suffix_ids)
    members = np.array(members, np.int64)
    lengths = np.array(lengths, np.int64)
    if not nested:
        members, longest_indices = np.unique(members, return_index=True)
        lengths = lengths[longest_indices]
    occurrences = block.select(["key", "start"]).take(members)
    return {"key": occurrences["key"], "start": occurrences["start"], "length": lengths}


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words and return each document's counts and remaining-text digest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cleaned = SuffixTreeDedup().remove_repeats(documents)
    digest = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
