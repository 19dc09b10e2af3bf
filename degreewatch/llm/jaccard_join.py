"""Join documents by the Jaccard similarity of their word shingles, using vertical partitioning.

Shingles are globally ordered, rarest first, and pivots split that order into fragments of equal
weight. A segment is the part of a set that falls in one fragment. The overlap of two sets is
computed independently in each fragment from their two segments, then summed per pair (Rong et al.,
"Fast and scalable distributed set similarity joins for big data analytics", 2017).

Candidate pairs are pruned by filters that produce no false negatives:

- Identical sets are deduplicated before the join, so exact duplicates add no join cost.
- A set with too many shingles that occur in no other set cannot have a match.
- The position of the first shared shingle bounds the overlap of two sets (positional filtering).
  A shingle's ``reach`` in a set is the size of the largest set that could still match if this were
  their first shared shingle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    size,
    sort_array,
)

from degreewatch.llm.forests import find_connected_components
from degreewatch.llm.shingles import count_unique_shingles, with_set_id, with_shingles
from degreewatch.llm.tables import (
    Store,
    document_key,
    read_corpus_table,
    filter_by_keys,
    scratch_tables,
)
from degreewatch.operators.balance import lookup_join
from degreewatch.session import materialize

# Global sort key for a shingle: its log2 frequency bucket, then its fingerprint.
_RANK = "shiftleft(bigint(log2(count)), 57) + shiftrightunsigned(shingle, 7)"
# Pivots are chosen from the 4,096 buckets defined by a rank's leading bits.
_PIVOT_SHIFT = 51


@dataclass(frozen=True)
class SimilarSets:
    """The result of a similarity join, without expanding exact duplicates into pairs.

    ``members`` has each document's ``doc_id``, ``n_shingles`` and ``set_id``. ``links`` has one row
    per pair of similar sets: ``set_id``, the greater ``other_id``, ``overlap`` and ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (``doc_id``, ``text``) with a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` words, or all words of a shorter text, with ASCII letters
    lowercased. Shingles and whole sets are compared by 64-bit fingerprints. Null or blank texts
    have no shingles and no matches. Every row is a document, even with a null or duplicate id.
    Texts are never truncated, other columns are ignored, and empty input gives empty output. The
    number of ``fragments`` does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def join(self, documents: DataFrame) -> SimilarSets:
        """Find all similar pairs of distinct sets.

        The number of pairs can be quadratic in the size of a near-duplicate cluster.
        """
        with scratch_tables(documents.sparkSession, "jaccard") as store:
            members = self._members(documents)
            segments = self._segments(documents, members, store)
            postings = self._postings(segments, store)
            edges = materialize(
                self._links(_find_candidate_pairs(postings, postings), segments)
            )
        return SimilarSets(members.drop("key"), edges)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the connected component, and is null only if all ids
        in the component are null.
        """
        return self._with_first(documents).selectExpr(
            "doc_id", "n_shingles", "first_id AS component_id"
        )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the smallest id, preserving all columns."""
        canonical_keys = (
            self._with_first(documents).where("key = first_key").select("key")
        )
        return filter_by_keys(documents, canonical_keys, once=True)

    def _members(self, documents: DataFrame) -> DataFrame:
        keyed = documents.select("doc_id", document_key().alias("key"), "text")
        return materialize(with_set_id(keyed, self.shingle_words).drop("text"))

    def _with_first(self, documents: DataFrame) -> DataFrame:
        """Return members with their component's canonical ``first_id`` and ``first_key``.

        Most documents are singletons, so the lookup table holds only multi-member components.
        """
        members = self._members(documents)
        with scratch_tables(documents.sparkSession, "jaccard") as store:
            roots = self._roots(self._segments(documents, members, store), store)
            members_with_root = _with_root(members, roots)
            canonical_docs = store(
                members_with_root.where("n_shingles > 0")
                .groupBy("root")
                .agg(
                    expr("min(struct(isnull(doc_id) AS last, doc_id, key)) AS first"),
                    expr("count(*) AS n_members"),
                )
                .where("n_members > 1")
                .selectExpr(
                    "root", "first.doc_id AS first_id", "first.key AS first_key"
                )
            )
            return (
                lookup_join(members_with_root, canonical_docs, ["root"])
                .withColumn("first_id", coalesce("first_id", "doc_id"))
                .withColumn("first_key", coalesce("first_key", "key"))
            )

    def _roots(self, segments: DataFrame, store: Store) -> DataFrame:
        """Find the connected components of the sets, skipping pairs already known to be connected.

        The first pass compares each set only with the leaders of its shingles, which connects a
        near-duplicate cluster in linear time. The second compares sets still outside their leader's
        component with all sets in that shingle's posting list, so no cross-component pair is missed.
        """
        postings = self._postings(segments, store)
        leader_pairs = store(
            _find_candidate_pairs(postings.where("set_id = leader"), postings)
        )
        roots = find_connected_components(
            store(self._links(leader_pairs, segments).select("set_id", "other_id"))
        )
        with_roots = _with_root(postings.drop("root"), roots)
        with_roots = store(
            _with_root(with_roots, roots, of="leader", name="leader_root")
        )
        remaining_pairs = _find_candidate_pairs(
            with_roots.where("root <> leader_root"), with_roots
        )
        unverified_pairs = store(
            remaining_pairs.join(leader_pairs, leader_pairs.columns, "anti")
        )
        if unverified_pairs.isEmpty():
            return roots
        new_edges = self._links(unverified_pairs, segments).select("set_id", "other_id")
        return find_connected_components(store(new_edges).union(roots))

    def _segments(
        self, documents: DataFrame, members: DataFrame, store: Store
    ) -> DataFrame:
        """Return the sorted ``ranks`` of the shared shingles per ``set_id`` and ``fragment``.

        ``remaining`` counts the set's shared shingles in this fragment and all later ones.
        """
        with scratch_tables(documents.sparkSession, "shingles") as store_temp:
            sets = store_temp(self._sets_with_prospects(documents, members, store_temp))
            shingles = sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")
            frequencies = store_temp(
                shingles.groupBy("shingle").count().where("count > 1")
            )
            remaining_expr = (
                "sum(size(ranks)) OVER (PARTITION BY set_id ORDER BY fragment DESC)"
            )
            return store(
                shingles.join(frequencies, "shingle")
                .selectExpr("set_id", "size", f"{_RANK} AS rank")
                .repartition("set_id")
                .groupBy(
                    "set_id", "size", self._fragment(frequencies).alias("fragment")
                )
                .agg(sort_array(collect_list("rank")).alias("ranks"))
                .withColumn("remaining", expr(remaining_expr))
            )

    def _sets_with_prospects(
        self, documents: DataFrame, members: DataFrame, store: Store
    ) -> DataFrame:
        """Return each distinct set's ``shingles``, pruning sets known to share too few to match."""
        total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
        # Twice the unshared fraction allowed in a matching set is enough to prune unique texts.
        fraction = min(1.0, max(0.1, 2 * (100 - self.percent) / 100))
        unique_counts = count_unique_shingles(
            documents, self.shingle_words, fraction, total_shingles
        )
        candidates = store(
            members.where("n_shingles > 0")
            .groupBy("set_id")
            .agg(F.min("key").alias("key"), F.min("n_shingles").alias("size"))
            .join(unique_counts, "set_id", "left")
            .where(f"100 * (size - coalesce(n_private, 0)) >= {self.percent} * size")
            .drop("n_private")
        )
        texts = (
            lookup_join(
                documents.select(document_key().alias("key"), "text"),
                candidates,
                ["key"],
            )
            .where("set_id IS NOT NULL")
            .dropDuplicates(["set_id"])
        )
        return with_shingles(texts, self.shingle_words).select(
            "set_id", "size", "shingles"
        )

    def _fragment(self, frequencies: DataFrame) -> Column:
        """Map ``rank`` to a fragment, using pivots that roughly balance shingle occurrences."""
        bucket = shiftright(expr(_RANK), _PIVOT_SHIFT).alias("cell")
        histogram = (
            frequencies.groupBy(bucket)
            .agg(F.sum("count").alias("n"))
            .toArrow()
            .sort_by("cell")
        )
        weights = histogram["n"].to_numpy()
        fragment_ids = (
            (np.cumsum(weights) - weights) * self.fragments // max(weights.sum(), 1)
        )
        pivots = (
            histogram["cell"].to_numpy()[np.diff(fragment_ids, prepend=0) > 0]
            << _PIVOT_SHIFT
        )
        return sum(
            ((col("rank") >= pivot).cast("int") for pivot in pivots.tolist()), lit(0)
        )

    def _postings(self, segments: DataFrame, store: Store) -> DataFrame:
        """Build an inverted index of prefix shingles: those that could be a match's first shared one.

        A shingle's ``leader`` is the set in which it has the greatest reach. Each set starts as the
        ``root`` of its own component.
        """
        min_overlap = f"({self.percent} * size + 99) DIV 100"
        prefix = f"slice(ranks, 1, int(greatest(remaining - {min_overlap} + 1, 0)))"
        reach = (
            f"(remaining - position) * {100 + self.percent} DIV {self.percent} - size"
        )
        postings = segments.selectExpr(
            "set_id", "size", "remaining", f"posexplode({prefix}) AS (position, rank)"
        ).selectExpr("rank", "set_id", "size", f"{reach} AS reach")
        posting_stats = (
            postings.groupBy("rank")
            .agg(
                expr("count(*) AS n_sets"),
                expr("min(size) AS smallest"),
                expr("max(struct(reach, set_id)) AS best"),
            )
            .where("n_sets > 1 AND best.reach >= smallest")
        )
        return store(
            postings.join(store(posting_stats), "rank")
            .where("reach >= smallest AND size <= best.reach")
            .selectExpr(*postings.columns, "best.set_id AS leader", "set_id AS root")
        )

    def _links(self, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlap and keep pairs that meet the Jaccard threshold."""
        other_segments = segments.selectExpr(
            "set_id AS other_id",
            "fragment",
            "size AS other_size",
            "ranks AS other_ranks",
        )
        return (
            pairs.join(segments, "set_id")
            .join(other_segments, ["other_id", "fragment"])
            .groupBy("set_id", "other_id", expr("size + other_size AS sizes"))
            .agg(F.sum(size(array_intersect("ranks", "other_ranks"))).alias("overlap"))
            .where(f"100 * overlap >= {self.percent} * (sizes - overlap)")
            .selectExpr(
                "set_id",
                "other_id",
                "overlap",
                "overlap / (sizes - overlap) AS jaccard",
            )
        )


def _find_candidate_pairs(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
    """Return the distinct pairs of sets with different roots that pass the positional filter."""
    return (
        postings.alias("a")
        .join(other_postings.alias("b"), "rank")
        .where("a.root <> b.root AND a.size <= b.reach AND b.size <= a.reach")
        .selectExpr(
            "least(a.set_id, b.set_id) AS set_id",
            "greatest(a.set_id, b.set_id) AS other_id",
        )
        .distinct()
    )


def _with_root(
    df: DataFrame, roots: DataFrame, of: str = "set_id", name: str = "root"
) -> DataFrame:
    """Add column ``name`` with the component root of the set id in column ``of``."""
    return lookup_join(df, roots.toDF(of, name), [of]).withColumn(
        name, coalesce(name, of)
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and an 80% Jaccard threshold."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))
