"""Deduplicate text at the line level by removing line windows that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    collect_list,
    count,
    expr,
    lit,
    md5,
    sort_array,
    struct,
    transform,
)

from quotewright.llm.documents import (
    DOC_KEY,
    WHITESPACE_CHARS,
    join_annotations,
    broadcast_if_few,
    select_keyed_text,
)
from quotewright.llm.workspace import stored, workspace

_LINES_SQL = r"split(text, '\n')"
# All windows have the same number of non-blank lines, so spans sorted by start are also sorted by end.
_MERGED_STARTS = (
    "filter(spans, (span, i) -> i = 0 OR span.start > spans[i - 1].end).start"
)
_MERGED_ENDS = "filter(spans, (span, i) -> i = size(spans) - 1 OR spans[i + 1].start > span.end).end"
_RETAINED_LINES_SQL = """zip_with(array_prepend(ends, 0), array_append(starts, size(lines)),
                            (from, to) -> slice(lines, from + 1, to - from))"""


def hash_line_windows(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the digest and line range ``[start, end)`` of each sliding window of ``window`` non-blank lines."""
    numbered_lines = transform(
        expr(_LINES_SQL),
        lambda line, i: struct(
            i.alias("number"), btrim(line, lit(WHITESPACE_CHARS)).alias("content")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line.content != "")
    hashed_lines = transform(
        non_blank_lines, lambda line: line.withField("content", md5(line.content))
    )
    return (
        select_keyed_text(docs)
        .filter("doc_id IS NOT NULL")
        .select(*DOC_KEY, hashed_lines.alias("lines"))
        .selectExpr(
            *DOC_KEY,
            "lines",
            f"posexplode(slice(lines, {window}, size(lines))) AS (i, last)",
        )
        .selectExpr(
            *DOC_KEY,
            f"unhex(md5(array_join(slice(lines, i + 1, {window}).content, ''))) AS digest",
            "lines[i].number AS start",
            "last.number + 1 AS end",
        )
    )


def repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the merged line ranges to remove from each document with duplicates."""
    with workspace(docs.sparkSession) as store:
        windows = store(hash_line_windows(docs, window))
        digest_counts = windows.groupBy("digest").agg(
            F.min("doc_id").alias("first_doc"), count("*").alias("n")
        )
        duplicates = (
            windows.join(store(digest_counts.filter("n > 1")), "digest")
            .distinct()
            .withColumn(
                "first_start",
                F.min("start").over(Window.partitionBy(*DOC_KEY, "digest")),
            )
            .filter("doc_id > first_doc OR start > first_start")
        )
        spans = duplicates.groupBy(*DOC_KEY).agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        return stored(
            spans.selectExpr(
                *DOC_KEY, f"{_MERGED_STARTS} AS starts", f"{_MERGED_ENDS} AS ends"
            )
        )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Add ``n_lines``, ``n_removed_lines`` and ``kept_text``, the text with duplicate line windows removed.

    A window is ``window`` consecutive lines, compared after trimming whitespace. It is a duplicate if it also occurs
    in a document with a smaller id, or earlier in the same document. Duplicates are detected on the original input.
    Blank lines are skipped when building windows, and are removed only if they fall inside a removed window. A text
    too short for one window is unchanged. A null or empty text has no lines and yields an empty ``kept_text``.
    Rows with a null id are unchanged, and rows with the same id are not deduplicated against each other.
    """
    kept_text_sql = rf"transform(array({_LINES_SQL}), lines -> array_join(flatten({_RETAINED_LINES_SQL}), '\n'))[0]"
    return join_annotations(
        docs,
        broadcast_if_few(repeated_lines(docs, window)),
        n_lines=f"if(text = '', 0L, size({_LINES_SQL}))",
        n_removed_lines="coalesce(aggregate(zip_with(starts, ends, (a, b) -> b - a), 0L, (sum, n) -> sum + n), 0L)",
        kept_text=f"if(starts IS NULL, text, {kept_text_sql})",
    )
