"""Start a streaming query that merges each micro-batch into lake tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.joins import union_by_name
from quotewright.sources.inputs import TableStream
from quotewright.sources.lake import Lake

# A stream of landing files, or any streaming DataFrame with the input table's columns.
Source = TableStream | DataFrame


def resolve_bars(bars: DataFrame | None, lake: Lake) -> DataFrame:
    """Return ``bars`` if given, else re-read the lake's clean bars, as an earlier read would miss republished data."""
    return lake.clean_bars.read() if bars is None else bars


def start_merge_query(
    sources: Sequence[Source],
    lake: Lake,
    checkpoint_name: str,
    merge_fn: Callable[..., None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``merge_fn`` on each micro-batch with one DataFrame per source and the batch ID.

    The query resumes from ``checkpoint_name``. If ``every`` is a trigger interval such as ``"5 minutes"``, it keeps
    running; otherwise it processes the available data and stops. All sources share one query, so the target tables
    have a single writer.
    """
    streams_by_tag = {
        f"source_{i}": (
            source if isinstance(source, TableStream) else TableStream(source)
        )
        for i, source in enumerate(sources)
    }

    def split_and_merge(batch: DataFrame, batch_id: int) -> None:
        source_batches = (
            stream.rows_of(batch.filter(f"{tag} IS NOT NULL").selectExpr(f"{tag}.*"))
            for tag, stream in streams_by_tag.items()
        )
        merge_fn(*source_batches, batch_id)

    combined_stream = union_by_name(
        stream.stream.selectExpr(f"struct(*) AS {tag}")
        for tag, stream in streams_by_tag.items()
    )
    writer = combined_stream.writeStream.foreachBatch(split_and_merge).option(
        "checkpointLocation", lake.stream_checkpoint(checkpoint_name)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()
