"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending frequency. Two sets with similarity at least t then share a shingle among the first
n - ceil(t n) + 1 of each, and share m shingles among prefixes that are m - 1 longer. Each set uses the m with the
lowest estimated cost, and a pair is verified only if its prefixes share at least the smaller m of the two.

Two lossless pruning steps run first. Identical sets are deduplicated, and a set is dropped if it has more shingles
unique to it than the threshold allows. For nearly all such sets, counting a fixed part of the hash range is enough
to prove this. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from quotewright.llm.components import connected_components
from quotewright.llm.documents import (
    DOC_KEY,
    join_annotations,
    broadcast_if_few,
    select_keyed_text,
    map_column,
    unique_column_name,
)
from quotewright.llm.words import (
    Words,
    to_list_array,
    filter_ragged,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from quotewright.llm.workspace import Store, stored, workspace
from quotewright.runtime import broadcast_if_small

MAX_MATCHES = 4
# Verifying this many shingles costs about as much as counting one prefix match.
SHINGLES_PER_MATCH = 16
# Each shingle's posting list is split into tiles of about this many sets for comparison.
TILE = 512
BITMAP_WORDS = 8


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and offsets.

    A non-blank text with fewer than ``shingle`` words is treated as a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    hashes = words.hash_runs(
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(np.minimum(words.counts, shingle), counts),
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return filter_ragged(hashes, offsets, distinct_mask)


@dataclass(frozen=True)
class _JaccardJoin:
    """The stages of a Jaccard self-join. ``threshold`` is a fraction so that comparisons use integer arithmetic."""

    shingle: int
    threshold: Fraction
    store: Store

    def __post_init__(self):
        if self.shingle < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word or more, and the threshold must lie in (0, 1]"
            )

    @property
    def slack(self) -> str:
        """SQL expression for the maximum number of a set's shingles that can be missing from a similar set."""
        return f"(size * {self.threshold.denominator - self.threshold.numerator} DIV {self.threshold.denominator})"

    def suffices(self, overlap: str) -> str:
        """Return a SQL predicate for whether sets ``a`` and ``b`` meet the threshold with ``overlap`` shared shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            f"{overlap} * {numerator + denominator}L >= (a.size + b.size) * {numerator}"
        )

    def profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each document's set size, set digest and ``witnesses``, its shingles in the sampled hash range."""
        shingle = self.shingle
        max_sampled_hash = int(
            min(1, (1 - self.threshold) * Fraction(5, 3)) * ((1 << 64) - 1)
        )

        def kernel(batches: Iterator[pa.Array]) -> Iterator[list]:
            for hashes, offsets in (shingle_sets(batch, shingle) for batch in batches):
                digests = [
                    hashlib.sha256(hashes[start:end]).digest()[:16]
                    for start, end in pairwise(offsets.tolist())
                ]
                sampled_shingles = to_list_array(
                    *filter_ragged(
                        hashes.view(np.int64), offsets, hashes <= max_sampled_hash
                    )
                )
                yield [np.diff(offsets), pa.array(digests), sampled_shingles]

        return self.store(
            map_column(
                texts, kernel, "size long, digest binary, witnesses array<long>"
            ).drop("text")
        )

    def classes(self, profiles: DataFrame) -> DataFrame:
        """Deduplicate non-empty sets, returning one row per set with a ``set_id`` and its minimum document key."""
        valid_profiles = profiles.filter("doc_id IS NOT NULL AND size > 0")
        distinct_sets = valid_profiles.groupBy("digest", "size").agg(
            F.min(struct(*DOC_KEY)).alias("first")
        )
        return self.store(
            distinct_sets.withColumn("set_id", monotonically_increasing_id())
        )

    def contenders(
        self, texts: DataFrame, profiles: DataFrame, distinct_sets: DataFrame
    ) -> DataFrame:
        """Prune sets with too many unique shingles to match any other set, and return the shingles of the rest."""
        sampled_shingles = profiles.select(
            xxhash64("digest", "size").alias("owner"),
            explode("witnesses").alias("shingle"),
        )
        shingle_owners = sampled_shingles.groupBy("shingle").agg(
            F.min("owner").alias("owner"), F.max("owner").alias("other")
        )
        unique_shingle_counts = (
            shingle_owners.filter("owner = other")
            .groupBy("owner")
            .agg(count("*").alias("n_private"))
        )
        candidate_sets = (
            distinct_sets.withColumn("owner", xxhash64("digest", "size"))
            .selectExpr("*", "count(*) OVER (PARTITION BY owner) AS n_owners")
            .join(unique_shingle_counts, "owner", "left")
            .filter(f"n_owners > 1 OR coalesce(n_private, 0) <= {self.slack}")
        )
        candidate_keys = broadcast_if_small(
            self.store(candidate_sets.select("first.*", "set_id", "size"))
        )
        candidate_texts = texts.join(candidate_keys, DOC_KEY).dropDuplicates(DOC_KEY)
        shingle = self.shingle

        def kernel(batches: Iterator[pa.Array]) -> Iterator[list]:
            for hashes, offsets in (shingle_sets(batch, shingle) for batch in batches):
                yield [to_list_array(hashes.view(np.int64), offsets)]

        return self.store(
            map_column(candidate_texts, kernel, "shingles array<long>").select(
                "set_id", "size", "shingles"
            )
        )

    def ranked_sets(self, candidate_sets: DataFrame) -> DataFrame:
        """Sort each set's ``shared`` shingles by frequency, and choose its ``prefix`` length and required ``matches``.

        Shingles unique to a set sort first and match nothing, so they only shorten the prefix. Each prefix shingle
        costs one match per other set that contains it. A candidate pair needs m matches, so at most one in m leads to
        a verification. ``typicality`` measures how frequent a set's rarest shingles are.
        """
        exploded = candidate_sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        frequencies = self.store(
            exploded.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        match_count_expr = "aggregate(slice(holders, 1, shortest + m - 1), 0L, (sum, n) -> sum + n - 1)"
        cost_expr = f"{match_count_expr} * (1 + size / ({SHINGLES_PER_MATCH} * m))"
        typicality_expr = f"aggregate(slice(holders, 1, shortest), 0D, (sum, n) -> sum + ln(n)) / ({self.slack} + 1)"
        m_values_expr = f"sequence(1, int(least({MAX_MATCHES}, size - {self.slack})))"
        return self.store(
            exploded.join(frequencies, "shingle")
            .repartition("set_id")
            .groupBy("set_id", "size")
            .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"))
            .selectExpr(
                "*",
                "ranked.holders",
                f"int({self.slack} + 1 - size + size(ranked)) AS shortest",
            )
            .filter("shortest > 0")
            .selectExpr(
                "*",
                f"array_min(transform({m_values_expr}, m -> struct({cost_expr}, m AS m))).m AS matches",
            )
            .selectExpr(
                "set_id",
                "size",
                "ranked.shingle AS shared",
                "matches",
                "shortest + matches - 1 AS prefix",
                f"{typicality_expr} AS typicality",
            )
        )

    def postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index with one row per set and prefix shingle.

        ``reach`` is an upper bound on a pair's overlap if the shingle is among the first ``matches`` that they share.
        """
        prefixes = sets.selectExpr(
            "*",
            "size(shared) AS n_shared",
            "posexplode(slice(shared, 1, prefix)) AS (i, shingle)",
        )
        max_overlap_expr = "n_shared - greatest(i - matches + 1, 0) AS reach"
        return self.store(
            prefixes.selectExpr(
                "shingle", "set_id", "size", "matches", "typicality", max_overlap_expr
            )
        )

    def verified(self, matches: DataFrame, sets: DataFrame) -> DataFrame:
        """Count prefix matches between postings ``a`` and ``b``, and verify the similarity of pairs with enough matches."""
        candidate_pairs = (
            matches.filter(self.suffices("least(a.reach, b.reach)"))
            .groupBy(
                least("a.set_id", "b.set_id").alias("left"),
                greatest("a.set_id", "b.set_id").alias("right"),
            )
            .agg(expr("count(*) >= min(least(a.matches, b.matches)) AS enough"))
            .filter("enough")
        )
        left_sets, right_sets = (
            sets.select(col("set_id").alias(side), struct("size", "shared").alias(name))
            for side, name in [("left", "a"), ("right", "b")]
        )
        overlap_expr = "size(array_intersect(a.shared, b.shared)) AS overlap"
        with_overlap = (
            candidate_pairs.join(left_sets, "left")
            .join(right_sets, "right")
            .selectExpr("*", overlap_expr)
        )
        similarity_expr = "overlap / (a.size + b.size - overlap) AS similarity"
        return with_overlap.filter(self.suffices("overlap")).selectExpr(
            "left", "right", similarity_expr
        )

    def links_of_leaders(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Find all similar pairs involving a leader: a set with the highest ``typicality`` for all its prefix shingles.

        Each shingle has at most one leader, so this runs in linear time and connects most of a near-duplicate cluster.
        """
        top_set_per_shingle = postings.groupBy("shingle").agg(
            F.max(struct("typicality", "set_id")).set_id.alias("set_id")
        )
        top_counts = top_set_per_shingle.groupBy("set_id").agg(
            count("*").alias("prefix")
        )
        leader_postings = postings.join(
            top_counts.join(sets, ["set_id", "prefix"], "left_semi"),
            "set_id",
            "left_semi",
        )
        matches = (
            leader_postings.alias("a")
            .join(postings.alias("b"), "shingle")
            .filter("a.set_id != b.set_id")
        )
        return self.verified(matches, sets)

    def links_across(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Find all similar pairs of sets whose postings have different ``component`` values.

        Sets in a shingle's largest component are never paired with each other. A bitmap filter (Sandes, Teodoro and
        Melo, 2020) prunes false candidates within the join: each shingle flips one bit of its set's bitmap, so the
        Hamming distance between two bitmaps is a lower bound on the number of shingles in which the sets differ.
        """
        component_sizes = postings.groupBy("shingle", "component").count()
        shingle_stats = component_sizes.groupBy("shingle").agg(
            max_by("component", "count").alias("largest"),
            ceil(F.sum("count") / TILE).alias("n_tiles"),
            count("*").alias("n_components"),
        )
        word_index_expr = f"pmod(shiftright(s, 6), {BITMAP_WORDS})"
        bit_expr = "shiftleft(1L, int(s & 63))"
        mask_exprs = (
            f"if({word_index_expr} = {i}, {bit_expr}, 0)" for i in range(BITMAP_WORDS)
        )
        bitmap_expr = ", ".join(
            f"aggregate(shared, 0L, (bits, s) -> bits ^ {mask})" for mask in mask_exprs
        )
        bitmaps = sets.selectExpr(
            "set_id", "size(shared) AS n_shared", f"array({bitmap_expr}) AS bitmap"
        )
        cross_component_shingles = self.store(shingle_stats.filter("n_components > 1"))
        candidate_postings = self.store(
            postings.join(cross_component_shingles, "shingle").join(bitmaps, "set_id")
        )
        probes = candidate_postings.filter("component != largest").selectExpr(
            "*", "explode(sequence(0, n_tiles - 1)) AS tile"
        )
        tiles = candidate_postings.selectExpr(
            "*", "pmod(xxhash64(set_id), n_tiles) AS tile"
        )
        unique_pair_condition = "b.component = b.largest OR a.component < b.component"
        hamming_expr = " + ".join(
            f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_WORDS)
        )
        matches = (
            probes.alias("a")
            .join(tiles.alias("b"), ["shingle", "tile"])
            .filter(unique_pair_condition)
        )
        return self.verified(
            matches.filter(
                self.suffices(f"((a.n_shared + b.n_shared - ({hamming_expr})) DIV 2)")
            ),
            sets,
        )

    def components(self, sets: DataFrame) -> DataFrame:
        """Compute connected components, comparing pairwise only the sets not already connected through leaders."""
        postings = self.postings(sets)
        leader_components = connected_components(
            self.links_of_leaders(postings, sets).select("left", "right"), self.store
        )
        remaining_edges = self.links_across(
            _with_component(postings, leader_components), sets
        )
        return connected_components(
            leader_components.union(remaining_edges.select("left", "right")), self.store
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def find_similar_pairs(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return similar pairs as ``left_id``, ``right_id`` and ``similarity``, using the rules of ``near_duplicate_groups``.

    Documents with identical sets are each paired with the first of them, and only that one is paired with other sets.
    A cluster of n slightly different texts can still produce up to n^2 / 2 pairs, which ``near_duplicate_groups``
    avoids enumerating.
    """
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession) as store:
        join = _JaccardJoin(shingle, Fraction(threshold).limit_denominator(), store)
        profiles = join.profiles(texts)
        distinct_sets = join.classes(profiles)
        sets = join.ranked_sets(join.contenders(texts, profiles, distinct_sets))
        pairs = join.links_across(
            join.postings(sets).withColumn("component", col("set_id")), sets
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                distinct_sets.selectExpr(
                    f"set_id AS {side}", f"first.doc_id AS {side}_id"
                ),
                side,
            )
        ordered_pairs = pairs.selectExpr(
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
            "similarity",
        )
        members = (
            profiles.select(*DOC_KEY, "digest").distinct().join(distinct_sets, "digest")
        )
        duplicates = members.filter("struct(doc_id, variant) > first")
        return stored(
            ordered_pairs.union(duplicates.selectExpr("first.doc_id", "doc_id", "1D"))
        )


def _component_memberships(
    docs: DataFrame, shingle: int, threshold: float
) -> DataFrame:
    """Return each document key with its set ``size``, ``n_rows`` and ``head``, the minimum key in its component."""
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession) as store:
        join = _JaccardJoin(shingle, Fraction(threshold).limit_denominator(), store)
        profiles = join.profiles(texts)
        distinct_sets = join.classes(profiles)
        clustered = _with_component(
            distinct_sets,
            join.components(
                join.ranked_sets(join.contenders(texts, profiles, distinct_sets))
            ),
        )
        heads = clustered.join(
            store(clustered.groupBy("component").agg(F.min("first").alias("head"))),
            "component",
        )
        key_counts = profiles.groupBy(*DOC_KEY, "size", "digest").agg(
            count("*").alias("n_rows")
        )
        head_expr = (
            "if(doc_id IS NULL OR head IS NULL, struct(doc_id, variant), head) AS head"
        )
        with_head = key_counts.join(heads.select("digest", "head"), "digest", "left")
        return stored(with_head.selectExpr(*DOC_KEY, "size", "n_rows", head_expr))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.

    A document's set is its distinct sequences of ``shingle`` words after ASCII lowercasing; a shorter text is a single
    shingle. Two documents are connected if the Jaccard similarity of their sets is at least ``threshold``. A null or
    blank text has an empty set and matches nothing. A row with a null id also matches nothing and gets a null
    ``component_id``.
    """
    return join_annotations(
        docs,
        _component_memberships(docs, shingle, threshold),
        n_shingles="size",
        component_id="head.doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``near_duplicate_groups``, deduplicating it if it is repeated."""
    status_col = unique_column_name(docs)
    is_head_expr = "head <=> struct(doc_id, variant) AS is_head"
    members = _component_memberships(docs, shingle, threshold).selectExpr(
        *DOC_KEY, "n_rows", is_head_expr
    )
    status_expr = "struct(coalesce(is_head, true) AS is_head, coalesce(n_rows, 1) AS n_rows, variant)"
    annotated = join_annotations(
        docs,
        broadcast_if_few(members.filter("NOT is_head OR n_rows > 1")),
        **{status_col: status_expr},
    )
    heads = annotated.filter(f"{status_col}.is_head")
    deduplicated = heads.filter(f"{status_col}.n_rows > 1").dropDuplicates(
        ["doc_id", status_col]
    )
    return heads.filter(f"{status_col}.n_rows = 1").union(deduplicated).drop(status_col)
