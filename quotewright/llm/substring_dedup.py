"""Deduplicate long passages across documents by compacting a word-level De Bruijn graph.

Each k-gram of words is an edge from the node of its first k - 1 words to the node of its last k - 1, and a document
is a walk along these edges. An edge's *source* is its position in the first document that contains it. As long as the
graph does not branch, a later walk keeps a constant offset from the source, so joining consecutive edges with the same
offset compacts each repeated path into one row. The words at the duplicate and source locations are then compared
once per path, rather than k times over by comparing each edge.

Only the part of the graph that can contain duplicates is built. An edge's *anchor* is its minimizer, the minimum hash
of its (k / 2)-grams, so equal edges have equal anchors and about k / 4 adjacent edges share one. Edges are never
shuffled if their anchor occurs in no other document, or if their text is an exact duplicate of an earlier one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    inline,
    lead,
    min_by,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
)

from quotewright.llm.documents import (
    DOC_KEY,
    join_sparse_annotations,
    select_keyed_text,
    map_column,
    with_struct_fields,
)
from quotewright.llm.words import (
    Words,
    to_list_array,
    interval_mask,
    filter_ragged,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    slices_by_bytes,
)
from quotewright.llm.workspace import Store, stored, workspace

_SOURCE_KEY = ["source_id", "source_variant"]
_SPANS_PER_ROW = 50_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _anchored_edges(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's start word index and anchor, and the per-text offsets into both arrays."""
    edge_starts, offsets = words.windows(k)
    anchor_length = (k + 1) // 2
    ngram_hashes = words.hash_runs(
        np.arange(len(words.hashes) - anchor_length + 1), anchor_length
    )
    return (
        edge_starts,
        _sliding_minimum(ngram_hashes, k - anchor_length + 1)[edge_starts].view(
            np.int64
        ),
        offsets,
    )


def _build_text_profiles(texts: DataFrame, k: int) -> DataFrame:
    """Return the digest, word count and anchors of each text with at least ``k`` words."""

    def extract_anchors(batches: Iterator[pa.Array]) -> Iterator[list]:
        for words in map(Words, batches):
            _, anchors, offsets = _anchored_edges(words, k)
            is_run_start = run_start_mask(anchors) | run_start_mask(
                offsets_to_row_indices(offsets)
            )
            yield [
                words.counts,
                to_list_array(*filter_ragged(anchors, offsets, is_run_start)),
            ]

    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    return (
        map_column(hashed_texts, extract_anchors, "length long, anchors array<long>")
        .drop("text")
        .filter(f"length >= {k}")
    )


def _with_shared_anchors(
    texts: DataFrame, profiles: DataFrame, store: Store
) -> DataFrame:
    """Return the texts that share an anchor with another document, along with their shared anchors."""
    anchors = profiles.select(*DOC_KEY, explode("anchors").alias("anchor"))
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    matches = anchors.join(store(shared_anchors), "anchor", "left_semi")
    return texts.join(
        store(matches.groupBy(*DOC_KEY).agg(collect_set("anchor").alias("anchors"))),
        DOC_KEY,
    ).dropDuplicates(DOC_KEY)


def _build_edge_sequences(candidates: DataFrame, k: int) -> DataFrame:
    """For each text, return the positions and hashes of the edges that have a shared anchor."""

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slices_by_bytes(batch["text"])
        ):
            words = Words(chunk["text"])
            edge_starts, anchors, offsets = _anchored_edges(words, k)
            edge_starts, offsets = filter_ragged(
                edge_starts,
                offsets,
                np.isin(anchors, chunk["anchors"].flatten().to_numpy()),
            )
            positions = to_list_array(
                edge_starts - words.offsets[offsets_to_row_indices(offsets)], offsets
            )
            edges = to_list_array(
                words.hash_runs(edge_starts, k).view(np.int64), offsets
            )
            yield chunk.select(DOC_KEY).append_column(
                "position", positions
            ).append_column("edge", edges)

    return candidates.mapInArrow(
        extract_edges,
        "doc_id long, variant long, position array<long>, edge array<long>",
    )


def _find_repeated_edges(edge_sequences: DataFrame, store: Store) -> DataFrame:
    """Return each edge occurrence whose source is in an earlier document, with its offset ``shift`` to the source."""
    occurrences = edge_sequences.select(
        *DOC_KEY, inline(arrays_zip("position", "edge"))
    )
    sources = occurrences.groupBy("edge").agg(
        F.min("doc_id").alias("source_id"),
        min_by("variant", "doc_id").alias("source_variant"),
        min_by("position", "doc_id").alias("source_position"),
        F.max("doc_id").alias("last_id"),
    )
    shared_edges = occurrences.join(
        store(sources.filter("source_id < last_id").drop("last_id")), "edge"
    )
    duplicates = shared_edges.filter("source_id < doc_id")
    return duplicates.selectExpr(
        *DOC_KEY, *_SOURCE_KEY, "source_position - position AS shift", "position"
    )


def _compact_edges(edges: DataFrame, k: int) -> DataFrame:
    """Merge consecutive edges into paths with a full outer self-join. Unmatched nodes are the path endpoints."""
    alignment_key = [*DOC_KEY, *_SOURCE_KEY, "shift"]
    outgoing = edges.selectExpr(*alignment_key, "position AS node", "true AS leaves")
    incoming = edges.selectExpr(
        *alignment_key, "position + 1 AS node", "true AS arrives"
    )
    return (
        outgoing.join(incoming, [*alignment_key, "node"], "full")
        .filter("leaves IS NULL OR arrives IS NULL")
        .withColumn(
            "last_node",
            lead("node").over(Window.partitionBy(*alignment_key).orderBy("node")),
        )
        .filter("leaves")
        .withColumn("length", expr(f"last_node - node + {k - 1}"))
        .selectExpr(
            *DOC_KEY,
            "node AS start",
            "length",
            *_SOURCE_KEY,
            "node + shift AS source_start",
        )
    )


def _digest_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    def digest_row(
        text: pa.Scalar, starts: pa.Scalar, lengths: pa.Scalar
    ) -> list[bytes]:
        words = text.as_py().split()
        spans = zip(starts.as_py(), lengths.as_py())
        return [
            hashlib.sha256(b" ".join(words[start : start + length])).digest()
            for start, length in spans
        ]

    return pa.array(
        map(digest_row, texts.cast(pa.binary()), starts, lengths), pa.list_(pa.binary())
    )


def _verify_paths(paths: DataFrame, candidates: DataFrame, store: Store) -> DataFrame:
    """Keep the paths whose words match at the duplicate and source locations, ruling out edge hash collisions."""
    span_key = [*DOC_KEY, "start", "length"]
    source_span_key = [*_SOURCE_KEY, "source_start", "length"]
    spans_to_hash = (
        paths.select(*span_key)
        .union(paths.select(*source_span_key))
        .distinct()
        .withColumn(
            "lot",
            floor(
                row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*span_key))
                / _SPANS_PER_ROW
            ),
        )
        .groupBy(*DOC_KEY, "lot")
        .agg(collect_list(struct("start", "length")).alias("spans"))
        .select(*DOC_KEY, "spans.start", "spans.length")
    )
    digest_udf = arrow_udf(_digest_spans, "array<binary>")
    hashed_spans = candidates.join(spans_to_hash, DOC_KEY).withColumn(
        "digest", digest_udf("text", "start", "length")
    )
    digests = store(
        hashed_spans.select(*DOC_KEY, inline(arrays_zip("start", "length", "digest")))
    )
    return paths.join(digests, span_key).join(
        digests.toDF(*source_span_key, "digest"),
        [*source_span_key, "digest"],
        "left_semi",
    )


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find passages of at least ``window`` words that also occur in a document with a smaller id.

    Each row has the document key, the passage's ``start`` and ``length`` in words, and the ``source_id`` and
    ``source_start`` of one earlier occurrence. Passages may overlap.
    """
    texts = select_keyed_text(docs).filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as store:
        profiles = store(_build_text_profiles(texts, window))
        profiles_with_source = profiles.join(
            store(profiles.groupBy("digest").agg(F.min("doc_id").alias("source_id"))),
            "digest",
        )
        exact_duplicates = profiles_with_source.filter("source_id < doc_id").selectExpr(
            *DOC_KEY, "0L AS start", "length", "source_id", "0L AS source_start"
        )
        candidates = store(
            _with_shared_anchors(
                texts, profiles_with_source.filter("source_id = doc_id"), store
            )
        )
        edges = store(
            _find_repeated_edges(
                store(_build_edge_sequences(candidates, window)), store
            )
        )
        paths = _verify_paths(store(_compact_edges(edges, window)), candidates, store)
        return stored(
            exact_duplicates.union(paths.select(*exact_duplicates.columns)).distinct()
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def process_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, flat_spans = Words(texts), spans.flatten()
        starts = (
            np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
            + flat_spans.field("start").to_numpy()
        )
        is_removed = interval_mask(
            len(words.starts), starts, starts + flat_spans.field("length").to_numpy()
        )
        fields = [
            words.counts,
            row_sums(is_removed, words.offsets),
            words.without(is_removed),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])

    return pa.concat_arrays(
        [
            process_chunk(texts[rows].fill_null(""), spans[rows])
            for rows in slices_by_bytes(texts)
        ]
    )


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``repeated_spans``, ``n_words``, ``n_removed`` and ``kept_text``. Words are compared exactly, ignoring the
    whitespace between them, and are removed along with their trailing whitespace. Duplicates are detected on the
    original input, so the first document keeps its passage, and repeats within a single document are kept. A null or
    empty text has no words and yields an empty ``kept_text``. Rows with a null id are unchanged, and rows with the
    same id are not deduplicated against each other.
    """
    span = struct("start", "length", "source_id", "source_start")
    spans = stored(
        repeated_spans(docs, window)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    annotated = join_sparse_annotations(
        docs, spans, repeated_spans="coalesce(spans, array())"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    return with_struct_fields(
        annotated, remove_spans_udf(col("text").cast("string"), "repeated_spans")
    )
