"""An exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

Candidate pairs share a prefix token under the rarest-first ordering. They must also share one under
every other ordering before their sets are fetched and compared (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", TKDE 2013).

A shingle is ``words`` consecutive words, with A-Z lowercased. A shorter text is a single shingle,
and a null or blank text has none and never matches. Texts are never truncated. Rows with a null id
are dropped, and duplicate ids are resolved by keeping the greatest text. The similarity threshold
is inclusive. Empty input returns empty results.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.blocks import BLOCK_BYTES
from playmart.llm.forests import find_connected_components
from playmart.llm.frames import deduplicate_by_key
from playmart.llm.shingles import PARITY_WORDS, build_ordered_shingle_sets
from playmart.operators.joins import skewed_join
from playmart.sources.scratch import materialize

# A prefix token's posting list is split across tasks in buckets of about this size.
POSTINGS_PER_TASK = 256


class JaccardJoin:
    """A similarity self-join over a corpus's shingle sets, materialized once to shared storage."""

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
        block_bytes: int = BLOCK_BYTES,
        holders_per_task: int = POSTINGS_PER_TASK,
    ) -> None:
        if words < 1 or orders < 2 or not 0 < threshold <= 1:
            raise ValueError(
                "Need a word or more, two orders or more and a threshold in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._other_prefixes = [f"prefix_{order}" for order in range(1, orders)]
        self._holders_per_task = holders_per_task
        self._docs = materialize(
            build_ordered_shingle_sets(
                docs, words, self._threshold, orders, block_bytes
            )
        )
        self._sets = self._docs.filter(F.size("prefix_0") > 0)

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` to its ``original``: the smallest id with the same shingle set."""
        return self._docs.select("doc_id", "original")

    def links(self) -> DataFrame:
        """Return all similar pairs of originals as ``doc_a`` < ``doc_b``, with their ``jaccard``.

        Output is quadratic in the size of a near-duplicate cluster; :meth:`components` avoids that.
        """
        postings_df = self._holders(self._sets.withColumn("component", F.col("doc_id")))
        return self._verify(
            self._hub_pairs(postings_df).union(self._other_pairs(postings_df))
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents similar to it.

        Exact duplicates are counted without enumerating their pairs: each pair from :meth:`links`
        is weighted by the number of copies.
        """
        copy_counts_df = self._docs.filter("size > 0").groupBy("original").count()
        edges_df = self.links().selectExpr(
            "stack(2, doc_a, doc_b, doc_b, doc_a) AS (one, original)"
        )
        neighbours_df = skewed_join(edges_df, copy_counts_df, ["original"]).selectExpr(
            "one AS original", "count"
        )
        totals_df = (
            neighbours_df.union(copy_counts_df)
            .groupBy("original")
            .agg(F.sum("count").alias("similar"))
        )
        with_counts_df = skewed_join(self.copies(), totals_df, ["original"], "left")
        return with_counts_df.selectExpr("doc_id", "zeroifnull(similar - 1) AS n_links")

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its smallest reachable id.

        Documents that share a prefix token are first compared only with its hub, which connects a
        near-duplicate cluster in linear time. The remaining candidates are then generated only
        between different components, since no other edge could change the result.
        """
        singletons_df = self._sets.withColumn("component", F.col("doc_id"))
        hub_components_df = find_connected_components(
            self._verify(self._hub_pairs(self._holders(singletons_df)))
        )
        postings_df = self._holders(
            _with_component(self._sets, hub_components_df), at_least=3
        )
        cross_edges_df = self._verify(self._other_pairs(postings_df)).drop("jaccard")
        labelled_df = _with_component(
            self._docs,
            find_connected_components(hub_components_df.union(cross_edges_df)),
        )
        return labelled_df.selectExpr(
            "doc_id", "size AS n_shingles", "component AS component_id"
        )

    def _holders(self, sets_df: DataFrame, at_least: int = 2) -> DataFrame:
        """Build an inverted index of the prefix tokens that occur in multiple components.

        Each row is a ``token`` and one posting (``holder``). The token's ``hub`` is the posting
        with the fewest rarer tokens, and therefore the most representative one.
        """
        tokens_df = sets_df.select(
            "*", F.posexplode("prefix_0").alias("place", "token")
        )
        threshold = self._threshold
        max_unmatched = F.expr(
            f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
        )
        num_rarer = max_unmatched + 1 - F.size("prefix_0") + F.col("place")
        posting = F.struct(num_rarer.alias("rarer"), "doc_id", "size", "component")
        postings_df = tokens_df.select("token", posting.alias("holder"))
        token_stats_df = postings_df.groupBy("token").agg(
            F.min("holder").alias("hub"),
            F.count("*").alias("holders"),
            (F.min("holder.component") < F.max("holder.component")).alias("is_mixed"),
        )
        token_stats_df = token_stats_df.filter(
            F.col("is_mixed") & (F.col("holders") >= at_least)
        )
        return skewed_join(
            postings_df, token_stats_df.select("token", "hub"), ["token"]
        )

    def _hub_pairs(self, postings_df: DataFrame) -> DataFrame:
        pairs_df = postings_df.filter("holder.doc_id != hub.doc_id").filter(
            self._may_link("holder", "hub")
        )
        return _select_ordered_pairs(pairs_df, "holder", "hub")

    def _other_pairs(self, postings_df: DataFrame) -> DataFrame:
        """Generate candidate pairs between a token's non-hub postings in different components.

        Postings are grouped into a ``kind`` by set size and number of rarer tokens. A posting
        outside the hub's component probes only the kinds it could match, which prunes most of a
        long posting list before the join.
        """
        kind_sql = "(holder.size, holder.rarer, holder.component = hub.component AS near_hub) AS kind"
        non_hub_df = postings_df.filter("holder.doc_id != hub.doc_id")
        non_hub_df = non_hub_df.selectExpr("token", "holder", "holder.doc_id", kind_sql)
        non_hub_df = materialize(
            skewed_join(non_hub_df, self._sets.select("doc_id", "parity"), ["doc_id"])
        )
        num_buckets = F.ceil(F.count("*") / self._holders_per_task).alias("parts")
        kinds_df = non_hub_df.groupBy("token", "kind").agg(num_buckets)

        join_keys = ["token", "kind", "part"]
        salted_df = skewed_join(non_hub_df, kinds_df, ["token", "kind"])
        salted_df = salted_df.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        salted_df = salted_df.selectExpr(
            *join_keys, "holder AS other", "parity AS its_parity"
        )
        probe_df = skewed_join(
            non_hub_df.filter("NOT kind.near_hub").drop("kind"), kinds_df, ["token"]
        )
        probe_df = probe_df.filter(self._may_link("holder", "kind"))
        probe_df = probe_df.withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )

        pairs_df = probe_df.join(salted_df.hint("shuffle_hash"), join_keys)
        pairs_df = pairs_df.filter(
            "kind.near_hub OR holder.component < other.component"
        )
        total_size = F.col("holder.size") + F.col("other.size")
        bit_diffs = (
            F.expr(f"bit_count(parity[{n}] ^ its_parity[{n}])")
            for n in range(PARITY_WORDS)
        )
        max_overlap = F.shiftright(total_size - sum(bit_diffs), 1)
        return _select_ordered_pairs(
            pairs_df.filter(self._suffices(max_overlap, total_size)), "holder", "other"
        )

    def _may_link(self, left_col: str, right_col: str) -> Column:
        """Check whether two postings can meet the threshold if this is their rarest shared token."""
        total_size = F.col(f"{left_col}.size") + F.col(f"{right_col}.size")
        return self._suffices(
            F.least(_suffix_length(left_col), _suffix_length(right_col)), total_size
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        threshold = self._threshold
        return (
            overlap * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )

    def _verify(self, candidates_df: DataFrame) -> DataFrame:
        """Apply the other orderings' prefix filters, then filter by exact Jaccard similarity."""
        pairs_df = self._with_sides(candidates_df.distinct(), self._other_prefixes)
        for prefix in self._other_prefixes:
            pairs_df = pairs_df.filter(F.arrays_overlap(f"a.{prefix}", f"b.{prefix}"))
        pairs_df = self._with_sides(
            pairs_df.select("doc_a", "doc_b"), ["size", "shared"]
        )
        overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("bigint")
        total_size = F.col("a.size") + F.col("b.size")
        matches_df = pairs_df.filter(self._suffices(overlap, total_size))
        return matches_df.select(
            "doc_a", "doc_b", (overlap / (total_size - overlap)).alias("jaccard")
        )

    def _with_sides(self, pairs_df: DataFrame, columns: list[str]) -> DataFrame:
        for side in "ab":
            join_key = f"doc_{side}"
            sets_df = self._sets.select(
                F.col("doc_id").alias(join_key), F.struct(*columns).alias(side)
            )
            pairs_df = skewed_join(pairs_df, sets_df, [join_key])
        return pairs_df


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns."""
    components_df = JaccardJoin(docs, words, threshold).components()
    duplicates_df = components_df.filter("doc_id != component_id").select("doc_id")
    unique_df = deduplicate_by_key(docs)
    return unique_df.join(
        duplicates_df, unique_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _suffix_length(posting_col: str) -> Column:
    """Count a document's tokens from the posting's token onwards, in rarest-first order."""
    return F.col(f"{posting_col}.size") - F.col(f"{posting_col}.rarer")


def _select_ordered_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    id_cols = f"{left_col}.doc_id", f"{right_col}.doc_id"
    return df.select(
        F.least(*id_cols).alias("doc_a"), F.greatest(*id_cols).alias("doc_b")
    )


def _with_component(sets_df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = skewed_join(
        sets_df, components_df.toDF("original", "component"), ["original"], "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", "original"))
