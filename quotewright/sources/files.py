"""Read archives with one Parquet or CSV file per symbol or per day, as exported by desktop tools.

These files have inconsistent schemas and store their key only in the file name, so Spark's built-in readers cannot
load them as one table. Tasks parse each file into string columns, which are then cast using the standard rules.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator, Mapping, Sequence
from pathlib import PurePosixPath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from quotewright.functions.expressions import columns
from quotewright.functions.values import (
    conform_to_schema,
    mean_ignore_nulls,
    parse_iso_date,
)
from quotewright.runtime import register_pickle_by_value
from quotewright.sources.schemas import (
    BAR_ALIASES,
    BAR_VALUE_COLUMNS,
    QUOTE_ALIASES,
    QUOTES,
    RAW_BARS,
    RAW_OPTIONS,
    to_ddl,
)

register_pickle_by_value(__name__)


def _parse_file(content: bytes, suffix: str) -> pd.DataFrame:
    """Parse a file, lower-casing column names, keeping the top header level and exposing a date index as ``date``."""
    buffer = io.BytesIO(content)
    pdf = (
        pd.read_csv(buffer, dtype=str, keep_default_na=False)
        if suffix == ".csv"
        else pd.read_parquet(buffer)
    )
    pdf.columns = [
        str(name).strip().lower() for name in pdf.columns.get_level_values(0)
    ]
    pdf = pdf.loc[:, ~pdf.columns.duplicated()]
    if "date" not in pdf and not pd.api.types.is_integer_dtype(pdf.index):
        pdf = pdf.assign(date=pdf.index)
    return pdf.reset_index(drop=True)


def _read_as_text(
    spark: SparkSession,
    directory: str,
    col_names: Sequence[str],
    aliases: Mapping[str, str],
    skip_unreadable: bool,
) -> DataFrame:
    """Read ``col_names`` from all files as strings.

    Adds the file name ``stem``, the row's position as ``ingest_seq`` and the columns present in the file as ``found``.
    """
    candidates = {
        name: [name, *(alias.lower() for alias in aliases if aliases[alias] == name)]
        for name in col_names
    }

    def parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (file for batch in batches for file in batch.itertuples()):
            path = PurePosixPath(file.path)
            try:
                pdf = _parse_file(file.content, path.suffix)
            except (OSError, ValueError) as error:
                if not skip_unreadable:
                    raise ValueError(f"cannot read {file.path}") from error
                logging.getLogger(__name__).warning(
                    "skipping unreadable %s: %s", file.path, error
                )
                continue
            col_map = {
                name: column
                for name in col_names
                for column in reversed(candidates[name])
                if column in pdf
            }
            output = pd.DataFrame(
                {
                    name: pdf[col_map[name]] if name in col_map else None
                    for name in col_names
                },
                pdf.index,
            )
            yield output.astype("string").assign(
                stem=path.stem, ingest_seq=pdf.index + 1, found=" ".join(col_map)
            )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{parquet,csv}")
        .load(directory)
    )
    schema = {
        **dict.fromkeys([*col_names, "stem", "found"], "STRING"),
        "ingest_seq": "BIGINT",
    }
    return files_df.selectExpr("path", "content").mapInPandas(
        parse_files, to_ddl(schema)
    )


def read_bar_files(
    spark: SparkSession, directory: str, aliases: Mapping[str, str] = BAR_ALIASES
) -> DataFrame:
    """Read raw bars from ``<symbol>.parquet`` or ``.csv`` files. Fails on an unreadable file or invalid date."""
    raw_df = _read_as_text(
        spark, directory, ["date", *BAR_VALUE_COLUMNS], aliases, skip_unreadable=False
    )
    date_expr = "coalesce(try_cast(date AS DATE), raise_error(concat('a bar of ', stem, ' has no valid date')))"
    return conform_to_schema(
        raw_df.withColumns(columns(symbol="stem", date=date_expr)), RAW_BARS
    )


def read_snapshot_files(
    spark: SparkSession,
    directory: str,
    underlying: str | None = None,
    aliases: Mapping[str, str] = QUOTE_ALIASES,
) -> DataFrame:
    """Read raw quotes from ``<YYYY-MM-DD>.parquet`` or ``.csv`` files, skipping unreadable files.

    Column aliases are resolved per file, and ``mid`` is derived for files that lack it. ``underlying`` is the default
    for rows with a null or empty underlying.
    """
    raw_df = _read_as_text(
        spark, directory, list(QUOTES), aliases, skip_unreadable=True
    )
    missing_error = expr(
        "raise_error(concat('a quote of ', stem, ' names no underlying'))"
    )
    symbol = coalesce(
        expr("nullif(underlying, '')"),
        missing_error if underlying is None else lit(underlying),
    )
    dated_df = raw_df.withColumns(
        {"date": expr(parse_iso_date("stem")), "underlying": symbol}
    ).where("date IS NOT NULL")
    mid_expr = f"if(array_contains(split(found, ' '), 'mid'), mid, {mean_ignore_nulls('bid', 'ask')})"
    return (
        conform_to_schema(dated_df, RAW_OPTIONS, keep=["found"])
        .withColumns(columns(mid=mid_expr))
        .drop("found")
    )
