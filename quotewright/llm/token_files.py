"""Write a corpus as range-coded token ids in document order, and read it back.

A token store is a directory with two Parquet tables, so Spark's output committer protects it against executor failures
on any storage that Spark can write to:

- ``segments`` has one file per ``part``, a range partition of the documents. Each row holds consecutive whole documents:
  their ``doc_ids`` and ``lengths``, the ``offset`` of their first token id within the part, and their token ids as
  ``blocks`` encoded by ``range_coder``.
- ``parts`` holds the ``start`` offset of each part within the corpus. It is written last.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers

from quotewright.llm.documents import DOC_KEY, select_keyed_text
from quotewright.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from quotewright.llm.tokenizing import (
    SLICE_BYTES,
    WordwiseEncoder,
    to_ragged_array,
    ids_column,
    ids_field,
    load_tokenizer,
    broadcast_tokenizer,
)
from quotewright.llm.words import split_by_size, counts_to_offsets, slices_by_bytes
from quotewright.runtime import broadcast_if_small

TEXT_BYTES_PER_PART = 256 << 20
# A segment ends with the document that reaches this many ids. It fits in one block unless that document is long.
SEGMENT_IDS = BLOCK_IDS * 7 // 8

_SEGMENT_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_SEGMENT_DDL = "offset long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
# Rows are large and already compressed. Small row groups let a reader split a file across tasks.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
# An optional leading space followed by Latin letters, up to the end of the Latin Extended-B Unicode block.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def _byte_level_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return the byte-level translation table for plain words, or None if the tokenizer may process them in other ways."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and not pre_tokenizer.add_prefix_space
    )
    if not is_plain_byte_level or tokenizer.normalizer is not None:
        return None
    if any(
        token.content == " " or _PLAIN_WORD_PATTERN.fullmatch(token.content)
        for token in added_tokens
    ):
        return None
    return {
        codepoint: pre_tokenizer.pre_tokenize_str(chr(codepoint))[0][0]
        for codepoint in range(ord(" "), ord("ɏ") + 1)
    }


def _build_library_encoder(tokenizer_json: str) -> WordwiseEncoder:
    """Build an encoder backed by the ``tokenizers`` library.

    Plain words are passed directly to the tokenizer's model, which takes a third of the time of the full pipeline.
    """
    tokenizer = load_tokenizer(tokenizer_json)
    char_map = _byte_level_char_map(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if char_map and _PLAIN_WORD_PATTERN.fullmatch(word):
            return [token.id for token in tokenize(word.translate(char_map))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordwiseEncoder(
        tokenizer, lambda words: to_ragged_array(map(encode_word, words))
    )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], encoder: WordwiseEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize the documents of one partition and yield its range-coded segment rows."""
    offset = 0
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slices_by_bytes(batch["text"], SLICE_BYTES)
    ):
        all_ids, doc_offsets = encoder.encode(docs["text"])
        lengths = np.diff(doc_offsets) + 1
        for rows in split_by_size(lengths, SEGMENT_IDS):
            start = doc_offsets[rows.start]
            ends = doc_offsets[1:][rows]
            ids = np.insert(all_ids[start : ends[-1]], ends - start, end_id)
            blocks = [
                encode_block(block)
                for block in np.array_split(ids, math.ceil(len(ids) / BLOCK_IDS))
            ]
            row = (
                offset,
                len(ids),
                docs["doc_id"][rows].to_pylist(),
                lengths[rows],
                blocks,
            )
            yield pa.record_batch([[value] for value in row], schema=_SEGMENT_SCHEMA)
            offset += len(ids)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    n_parts: int | None = None,
) -> None:
    """Encode each ``text`` with the ``tokenizers`` library, append ``end_id``, and write the ids in ``doc_id`` order.

    No other special token is added, and a null or empty text produces only ``end_id``. Every row is written: null
    ``doc_id`` values sort first, and duplicates are ordered by a hash of the text. Other columns are not stored. An empty
    input produces an empty store, and an existing store raises an error. By default, a part holds about 256 MB of text.
    """
    spark = docs.sparkSession
    texts = select_keyed_text(docs)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    if n_parts is None:
        total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
        n_parts = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / TEXT_BYTES_PER_PART),
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_segments(
            batches, _build_library_encoder(tokenizer_broadcast.value), end_id
        )

    sorted_texts = texts.repartitionByRange(n_parts, *DOC_KEY).sortWithinPartitions(
        *DOC_KEY
    )
    segments = sorted_texts.mapInArrow(encode_partition, _SEGMENT_DDL).withColumn(
        "part", spark_partition_id()
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
    part_sizes = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    # This window is unpartitioned, but its input has only one row per file.
    part_sizes.selectExpr(
        "part", "sum(n_ids) OVER (ORDER BY part) - n_ids AS start", "n_ids"
    ).write.parquet(f"{path}/parts")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"part int, {_SEGMENT_DDL}").parquet(f"{path}/segments")


def read_tokens(spark: SparkSession, path: str, packed: bool = True) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    If ``packed``, ``ids`` is a binary column of little-endian uint32 values; otherwise it is an array. The read fails
    on a corrupt block or an incompletely written store.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            offsets = counts_to_offsets(np.array(segment["lengths"]))
            columns = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + segment["offset"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_column(
                    np.concatenate(list(map(decode_block, segment["blocks"]))),
                    offsets,
                    packed,
                ),
            }
            yield pa.record_batch(columns)

    parts = broadcast_if_small(
        spark.read.parquet(f"{path}/parts").select("part", "start")
    )
    segments = _read_segments(spark, path).join(parts, "part")
    return segments.mapInArrow(
        decode_segments, f"doc_id long, start long, n_tokens long, {ids_field(packed)}"
    )
