"""Detect benchmark items in documents with SimHash fingerprints, using only Spark SQL functions.

Each document window with the same length as a benchmark item gets a 64-bit SimHash (Charikar, 2002) of its weighted
shingles. Fingerprints are split into four blocks. Two fingerprints within Hamming distance r differ by at most r / 4
bits in at least one block, so indexing all such variants of the items' blocks finds every candidate with an equi-join
(Norouzi, Punjani and Fleet, 2012). Candidates are then verified by comparing their shingles.

Shingles that occur in fewer items get higher weights, so boilerplate shared by many items does not cause a match.
Shingles that occur in no item have zero weight, so windows outside contaminated regions cost only one lookup per word.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from quotewright.functions.joins import null_safe_join
from quotewright.llm.documents import (
    DOC_KEY,
    join_annotations,
    broadcast_if_few,
    select_keyed_text,
)
from quotewright.llm.workspace import stored, workspace
from quotewright.runtime import broadcast_if_small, repartition_for_parallelism

# Longer items are split into chunks of at most this many shingles, which also detects partial copies.
MAX_WINDOW = 64
MAX_WEIGHT = 255
BLOCKS, BLOCK_BITS = 4, 16

_WORD_HASHES_SQL = r"transform(array_remove(split(lower(text), '[^\\p{L}\\p{M}\\p{N}]+'), ''), word -> xxhash64(word))"
# The low bit of each of four packed 16-bit counters, so one addition accumulates votes for four fingerprint bits.
_COUNTER_LANE_MASK = 0x0001_0001_0001_0001


def _explode_shingles(df: DataFrame, key_cols: list[str], shingle: int) -> DataFrame:
    """Return one row per n-gram of ``shingle`` words, with its ``position`` and hash."""
    word_exprs = ", ".join(f"words[position + {i}]" for i in range(shingle))
    return (
        df.selectExpr(*key_cols, f"{_WORD_HASHES_SQL} AS words")
        .selectExpr(
            "*", f"posexplode(slice(words, {shingle}, size(words))) AS (position, last)"
        )
        .selectExpr(
            *key_cols,
            "position",
            f"xxhash64({word_exprs}) AS shingle",
            f"size(words) - {shingle - 1} AS n_shingles",
        )
    )


def _total_weight(features: str) -> str:
    """Build SQL that sums the weights of a feature array. A feature is a shingle hash with its weight in the low byte."""
    return (
        f"aggregate({features}, 0L, (sum, feature) -> sum + (feature & {MAX_WEIGHT}))"
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add the SimHash of ``features``: a bit is set if features with more than half of the ``weight`` have it set.

    The counters are initialized with an offset so that only a strict majority carries into bit 14.
    """
    initial_counters = f"({(1 << 14) - 1} - weight DIV 2) * {_COUNTER_LANE_MASK}"
    vote = f"(feature & {MAX_WEIGHT}) * (shiftright(xxhash64(feature), bit) & {_COUNTER_LANE_MASK})"
    counters = (
        f"aggregate(features, {initial_counters}, (votes, feature) -> votes + {vote})"
    )
    bits = f"shiftleft(shiftright({counters}, 14) & {_COUNTER_LANE_MASK}, bit)"
    return df.selectExpr(
        "*",
        f"aggregate(sequence(0, 15), 0L, (bits, bit) -> bits | {bits}) AS fingerprint",
    )


def _block_values(bits: str) -> list[str]:
    return [
        f"int(shiftright({bits}, {i * BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1})"
        for i in range(BLOCKS)
    ]


def _explode_blocks(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"posexplode(array({', '.join(_block_values('fingerprint'))})) AS (block, value)",
    )


def hamming_join(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Join rows with equal ``size`` whose fingerprints are within Hamming distance ``radius``, emitting each pair once.

    The ``fingerprint`` column of ``indexed`` is renamed to ``indexed_fingerprint``.
    """
    block_radius = radius // BLOCKS
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(block_radius + 1)
        for bits in combinations(range(BLOCK_BITS), n)
    ]
    index = (
        _explode_blocks(indexed)
        .selectExpr("*", f"explode(array({', '.join(map(str, flip_masks))})) AS flip")
        .withColumn("value", expr("value ^ flip"))
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
    )
    xor_expr = "fingerprint ^ indexed_fingerprint"
    block_matches = (
        f"bit_count({block}) <= {block_radius}" for block in _block_values(xor_expr)
    )
    return (
        _explode_blocks(probes)
        .join(index, ["size", "block", "value"])
        .filter(
            f"bit_count({xor_expr}) <= {radius} AND block + 1 = array_position(array({', '.join(block_matches)}), true)"
        )
        .drop("block", "value", "flip")
    )


def _item_shingles(benchmark: DataFrame, shingle: int) -> DataFrame:
    """Return the shingles of each distinct benchmark item, split into chunks (``piece``) of roughly equal size."""
    items = benchmark.selectExpr(
        "item_id", "string(text) AS text", "xxhash64(text) AS item"
    ).distinct()
    chunk_expr = f"position * ceil(n_shingles / {MAX_WINDOW}) DIV n_shingles AS piece"
    return _explode_shingles(items, ["item_id", "item"], shingle).selectExpr(
        "item_id", "item", chunk_expr, "shingle"
    )


def _vocabulary(item_shingles: DataFrame) -> DataFrame:
    """Map each shingle to its feature, weighted by the inverse square root of the number of items containing it."""
    item_counts = item_shingles.groupBy("shingle").agg(
        count_distinct("item").alias("n_items")
    )
    return item_counts.selectExpr(
        "shingle",
        f"(shingle & ~{MAX_WEIGHT}L) | ceil({MAX_WEIGHT} / sqrt(n_items)) AS feature",
    )


def _build_feature_spans(
    docs: DataFrame, vocabulary: DataFrame, shingle: int
) -> DataFrame:
    """Collect the features and their offsets in the maximum-size window starting at each weighted document shingle.

    Other start positions can be skipped: their features are a subset of the window at the next weighted shingle.
    """
    hits = _explode_shingles(select_keyed_text(docs), DOC_KEY, shingle).join(
        broadcast_if_small(vocabulary), "shingle"
    )
    lookahead_window = (
        Window.partitionBy(*DOC_KEY).orderBy("position").rangeBetween(0, MAX_WINDOW - 1)
    )
    return (
        hits.select(*DOC_KEY, "position", "feature")
        .distinct()
        .withColumn(
            "hits", collect_list(struct("position", "feature")).over(lookahead_window)
        )
        .selectExpr(
            *DOC_KEY,
            "hits.feature AS ahead",
            "transform(hits, hit -> hit.position - position) AS offsets",
        )
        .withColumn("stretch", xxhash64("ahead", "offsets"))
    )


def _candidate_windows(
    spans: DataFrame, item_chunks: DataFrame, threshold: float
) -> DataFrame:
    """Return the item-sized windows of each distinct span that have enough weight to match an item of that size."""
    min_weights = item_chunks.groupBy("size").agg(F.min("weight").alias("lightest"))
    sizes = min_weights.select(collect_list(struct("size", "lightest"))).scalar()
    return (
        repartition_for_parallelism(
            spans.select("stretch", "ahead", "offsets").distinct(), "stretch"
        )
        .withColumns({"sizes": sizes, "most": expr(_total_weight("ahead"))})
        .selectExpr(
            "stretch",
            "ahead",
            "offsets",
            f"inline(filter(sizes, s -> most / s.lightest >= {threshold}D))",
        )
        .selectExpr(
            "*",
            "array_distinct(filter(ahead, (feature, i) -> offsets[i] < size)) AS features",
        )
        .selectExpr(
            "stretch",
            "size",
            "lightest",
            "features",
            f"{_total_weight('features')} AS weight",
        )
        .filter(f"weight / lightest >= {threshold}D")
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    radius: int = 15,
) -> DataFrame:
    """Return one row per document key and matched ``item_id``, with the ``similarity`` of the best window.

    Similarity is the fraction of the item's shingle weight present in the window. A verbatim copy has the same
    fingerprint as the item and is always found. A window with 80% similarity is almost always within the default radius.
    """
    with workspace(docs.sparkSession) as store:
        item_shingles = store(_item_shingles(benchmark, shingle))
        vocabulary = store(_vocabulary(item_shingles))
        item_chunks = (
            item_shingles.join(vocabulary, "shingle")
            .groupBy("item_id", "item", "piece")
            .agg(count("*").alias("size"), collect_set("feature").alias("features"))
            .withColumn("weight", expr(_total_weight("features")))
        )
        item_chunks = store(with_fingerprint(item_chunks))
        spans = store(_build_feature_spans(docs, vocabulary, shingle))
        windows = store(
            with_fingerprint(_candidate_windows(spans, item_chunks, threshold))
        )
        candidates = hamming_join(
            *(
                df.select("size", "fingerprint").distinct()
                for df in (windows, item_chunks)
            ),
            radius,
        )
        items = item_chunks.selectExpr(
            "item_id",
            "size",
            "fingerprint AS indexed_fingerprint",
            "features AS wanted",
            "weight AS whole",
        )
        verified = (
            candidates.join(items, ["size", "indexed_fingerprint"])
            .join(windows, ["size", "fingerprint"])
            .groupBy("stretch", "item_id")
            .agg(
                expr(
                    f"max({_total_weight('array_intersect(features, wanted)')} / whole) AS similarity"
                )
            )
            .filter(f"similarity >= {threshold}D")
        )
        matches = spans.join(verified, "stretch")
        return stored(
            matches.groupBy(*DOC_KEY, "item_id").agg(
                F.max("similarity").alias("similarity")
            )
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids`` and their highest ``similarity`` (0 for clean documents).

    ``benchmark`` has ``item_id`` and ``text``, and ``match_options`` are passed to ``find_benchmark_matches``. Words are
    runs of letters and digits, so matching ignores case, punctuation and whitespace. Texts that are null or shorter
    than a shingle never match, on either side. Duplicate items count once. An item with a null id still flags
    documents but is omitted from ``item_ids``. Documents with a null id are searched like any other.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, **match_options).groupBy(
        *DOC_KEY
    )
    summary = matches_by_doc.agg(
        sort_array(collect_list("item_id")).alias("items"),
        F.max("similarity").alias("best"),
    )
    return join_annotations(
        docs,
        broadcast_if_few(stored(summary)),
        contaminated="best IS NOT NULL",
        item_ids="coalesce(items, array())",
        similarity="coalesce(best, 0)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would mark as contaminated."""
    contaminated_keys = stored(
        find_benchmark_matches(docs, benchmark, **match_options)
        .select(*DOC_KEY)
        .distinct()
    )
    keyed_docs = select_keyed_text(docs, struct("*").alias("original"))
    return null_safe_join(
        keyed_docs, broadcast_if_small(contaminated_keys), DOC_KEY, "left_anti"
    ).select("original.*")
