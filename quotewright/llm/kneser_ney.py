"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with distributed counts.

Words are hashed into a fixed-size vocabulary, so a trigram fits in one integer and the model's three per-word
statistics can be broadcast. Trigram and bigram counts are sharded by their first two words. Nothing is pruned.

The log probability of a text decomposes into one term per trigram ``a b c`` that needs only the shard of ``a b``:

    log P(b | a)  +  log P(c | a b) - log P(c | b)

The first part is the bigram estimate for the previous word, and the second corrects the bigram estimate for the
current word. For an unseen trigram, the second part is just the log backoff weight of ``a b``. Scoring is therefore
one join of the corpus's trigrams with the shards, followed by a sum per document.

The number of shards grows with the training text and soon exceeds the number of words in a document. Each task
therefore loads a group of shards and emits one partial score per document for the whole group. Scoring each shard
separately would emit nearly one partial score per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    least,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from quotewright.functions.expressions import aliased_columns
from quotewright.functions.joins import union_by_name
from quotewright.llm.documents import DOC_KEY, select_keyed_text
from quotewright.llm.packets import pack_by_shard, group_sorted_batches, unpack_fields
from quotewright.llm.words import (
    Words,
    batch_by_size,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    slices_by_bytes,
)
from quotewright.llm.workspace import Store, stored, workspace
from quotewright.runtime import broadcast_if_small, shuffle_width

WORD_BITS = 20
VOCAB_SIZE = 1 << WORD_BITS
# ``START`` is never predicted, so the trigram ``a b START`` can be used to encode the bigram ``a b``.
START, END = 0, 1
TEXT_BYTES_PER_SHARD = 3 << 20
# Once loaded for lookups, a shard uses at most about eight times as much memory as its training text.
SHARDS_PER_GROUP = 8
# To handle skew, a group with more lookups per shard than this is replicated and its lookups split across replicas.
LOOKUPS_PER_COPY = 4_000_000

_WORD, _PAIR = VOCAB_SIZE - 1, VOCAB_SIZE**2 - 1
_RECORDS_PER_BATCH = 250_000
_COUNT_FIELDS = ["gram", "count", "suffix_count"]


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney trigram model.

    ``counts`` holds packed records: each trigram with its count and its suffix's continuation count, and each bigram
    with its continuation count. ``discounts[order - 1, min(count, 3)]`` is subtracted from a count. ``words`` has three
    rows: each word's unigram probability and, as a context, its total continuation count and its backoff weight.
    """

    counts: DataFrame
    n_shards: int
    discounts: np.ndarray
    words: np.ndarray


def word_ids(words: Words) -> np.ndarray:
    """Return each word's index in the hashed vocabulary."""
    return np.maximum(words.hashes >> (64 - WORD_BITS), END + 1).view(np.int64)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams of each text, padded as ``START START words END START``, and the trigram count per text."""
    words = Words(texts)
    offsets = counts_to_offsets(words.counts + 4)
    ids = np.full(offsets[-1], START)
    ids[concat_ranges(offsets[:-1] + 2, words.counts)] = word_ids(words)
    ids[offsets[1:] - 2] = END
    grams = ids[:-2] << 2 * WORD_BITS | ids[1:-1] << WORD_BITS | ids[2:]
    return grams[concat_ranges(offsets[:-1], words.counts + 2)], words.counts + 2


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> 33).view(np.int64) * n_shards >> 31


def _slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in slices_by_bytes(batch[column]))


def _unpack_in_batches(
    packets: Iterable[pa.RecordBatch], *fields: str
) -> Iterator[list[np.ndarray]]:
    for chunk in batch_by_size(
        _slice_batches(packets, fields[0]),
        lambda batch: batch[fields[0]].nbytes // 8,
        _RECORDS_PER_BATCH,
    ):
        yield unpack_fields(chunk, *fields)


def _sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return [
        keys[order[run_starts]],
        *(np.add.reduceat(values[order], run_starts) for values in value_arrays),
    ]


def _count_ngrams(texts: DataFrame, n_shards: int) -> DataFrame:
    """Count trigrams sharded by their last two words, so continuation counts are local, then reshard by the first two."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(
            (_trigrams(batch["text"])[0] for batch in _slice_batches(batches)),
            len,
            _RECORDS_PER_BATCH,
        ):
            grams = np.concatenate(chunk)
            grams, counts = np.unique(grams[grams & _WORD != START], return_counts=True)
            yield pack_by_shard(
                _get_shard_ids(grams & _PAIR, n_shards), gram=grams, count=counts
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packets in group_sorted_batches(batches, "shard"):
            grams = counts = np.empty(0, np.int64)
            for batch_grams, batch_counts in _unpack_in_batches(
                packets, "gram", "count"
            ):
                grams, counts = _sum_by_key(
                    np.append(grams, batch_grams), np.append(counts, batch_counts)
                )
            suffixes, inverse, continuation_counts = np.unique(
                grams & _PAIR, return_inverse=True, return_counts=True
            )
            grams = np.append(grams, suffixes << WORD_BITS)
            suffix_counts = np.append(
                continuation_counts[inverse], np.zeros_like(continuation_counts)
            )
            shard_ids = _get_shard_ids(grams >> WORD_BITS, n_shards)
            yield pack_by_shard(
                shard_ids,
                gram=grams,
                count=np.append(counts, continuation_counts),
                suffix_count=suffix_counts,
            )

    partial_counts = texts.mapInArrow(
        count_partition, "shard long, gram binary, count binary"
    )
    by_suffix = partial_counts.repartition("shard").sortWithinPartitions("shard")
    return by_suffix.mapInArrow(
        merge_counts, "shard long, gram binary, count binary, suffix_count binary"
    )


def unpack_ngram_counts(counts: DataFrame) -> DataFrame:
    """Unpack a model's counts into rows of ``order`` (2 or 3), the word ids ``a``, ``b`` and ``c``, and ``count``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(arrays, ["gram", "count"])
            for arrays in _unpack_in_batches(batches, "gram", "count")
        )

    word_id_exprs = (
        f"shiftright(gram, {WORD_BITS * (2 - i)}) & {_WORD} AS {name}"
        for i, name in enumerate("abc")
    )
    unpacked = counts.select("gram", "count").mapInArrow(
        unpack, "gram long, count long"
    )
    return unpacked.selectExpr(
        f"if(gram & {_WORD} = {START}, 2, 3) AS order", *word_id_exprs, "count"
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4.

    If there is too little data for a valid estimate, the discount falls back to half the count, capped at 1.5.
    """
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = (
            counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
        )
    return np.append(
        0, np.where((estimates > 0) & (estimates < counts), estimates, counts / 2)
    )


def _aggregate_by_word(
    bigrams: DataFrame, word_col: str, *aggregates: Column
) -> np.ndarray:
    """Aggregate by ``word_col`` into a dense array with one vocabulary-sized row per aggregate.

    Materializing the result as a table releases the shuffle files immediately.
    """
    with workspace(bigrams.sparkSession) as store:
        table = store(
            bigrams.groupBy(col(word_col).cast("int")).agg(*aggregates)
        ).toArrow()
    dense = np.zeros((len(aggregates), VOCAB_SIZE))
    dense[:, table[0].to_numpy()] = [column.to_numpy() for column in table.columns[1:]]
    return dense


def train_kneser_ney(docs: DataFrame, store: Store = stored) -> KneserNeyModel:
    """Train a model on all rows with a non-null ``text``. If there are none, the model is uniform over all words."""
    texts = docs.selectExpr("string(text) AS text").dropna()
    n_shards = max(
        1,
        math.ceil(
            (texts.select(F.sum(octet_length("text"))).first()[0] or 0)
            / TEXT_BYTES_PER_SHARD
        ),
    )
    counts = store(_count_ngrams(texts, n_shards))
    grams = unpack_ngram_counts(counts)
    counts_of_counts = np.zeros((3, 4))
    for order, count, n_grams in (
        grams.filter("count <= 4").groupBy("order", "count").count().collect()
    ):
        counts_of_counts[order - 1, count - 1] = n_grams
    bigrams = grams.filter("order = 2")
    continuation_counts = _aggregate_by_word(bigrams, "b", F.count("*").alias("n"))[
        0
    ].astype(np.int64)
    counts_of_counts[0] = np.bincount(np.minimum(continuation_counts, 5), minlength=6)[
        1:5
    ]
    discounts = np.array([estimate_discounts(row) for row in counts_of_counts])
    discount = lit(discounts[1].tolist())[least("count", lit(3))]
    totals, discount_mass = _aggregate_by_word(
        bigrams, "a", F.sum("count").alias("total"), F.sum(discount).alias("freed")
    )
    unigram_probs = (
        continuation_counts - discounts[0][np.minimum(continuation_counts, 3)]
    ) / max(continuation_counts.sum(), 1)
    unigram_probs += (1 - unigram_probs.sum()) / VOCAB_SIZE
    backoff_weights = np.divide(
        discount_mass, totals, out=np.ones(VOCAB_SIZE), where=totals > 0
    )
    return KneserNeyModel(
        counts,
        n_shards,
        discounts,
        np.array([unigram_probs, totals, backoff_weights], np.float32),
    )


class _Shard:
    """Lookup tables of the log probability contributions of one shard's word pairs and trigrams."""

    def __init__(
        self,
        packets: Iterable[pa.RecordBatch],
        discounts: np.ndarray,
        word_stats: np.ndarray,
    ):
        self.unigrams, word_totals, self.word_weights = word_stats
        grams, counts, suffix_counts = unpack_fields(packets, *_COUNT_FIELDS)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        counts = counts[order]
        suffix_counts = suffix_counts[order]
        is_trigram = self.grams & _WORD != START
        is_pair_start = run_start_mask(self.grams >> WORD_BITS)
        self.pairs = self.grams[is_pair_start] >> WORD_BITS
        pair_indices = np.cumsum(is_pair_start) - 1

        discount = discounts[2][np.minimum(counts, 3)] * is_trigram
        totals = np.bincount(pair_indices, counts * is_trigram)
        discount_mass = np.bincount(pair_indices, discount)
        self.pair_gains = np.log(
            np.divide(discount_mass, totals, out=np.ones(len(totals)), where=totals > 0)
        )

        bigrams = np.where(is_trigram, self.grams & _PAIR, self.grams >> WORD_BITS)
        continuation_counts = np.where(is_trigram, suffix_counts, counts)
        discounted_probs = (
            continuation_counts - discounts[1][np.minimum(continuation_counts, 3)]
        ) / word_totals[bigrams >> WORD_BITS]
        backoff_probs = self._from_unigram(bigrams)
        self.pair_gains[pair_indices[~is_trigram]] += np.log1p(
            discounted_probs / backoff_probs
        )[~is_trigram]
        backoff_mass = discount_mass[pair_indices] * (discounted_probs + backoff_probs)
        self.gram_gains = np.log1p(
            np.divide(
                counts - discount,
                backoff_mass,
                out=np.zeros(len(backoff_mass)),
                where=is_trigram,
            )
        )

    def _from_unigram(self, pairs: np.ndarray) -> np.ndarray:
        return (
            self.word_weights[pairs >> WORD_BITS].astype(np.float64)
            * self.unigrams[pairs & _WORD]
        )

    def terms(self, grams: np.ndarray) -> np.ndarray:
        """Return each trigram's contribution to the log probability of its text."""
        grams, inverse = np.unique(grams, return_inverse=True)
        pairs = grams >> WORD_BITS
        terms = np.where(pairs & _WORD == START, 0, np.log(self._from_unigram(pairs)))
        for queries, keys, gains in (
            (pairs, self.pairs, self.pair_gains),
            (grams, self.grams, self.gram_gains),
        ):
            if len(keys):
                indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
                terms += gains[indices] * (keys[indices] == queries)
        return terms[inverse]


def _choose_group_count(n_shards: int, n_slots: int) -> int:
    """Return the smallest group count for which each group fits in a task and ``n_slots`` are evenly loaded."""
    return min(n_shards, n_slots * math.ceil(n_shards / (n_slots * SHARDS_PER_GROUP)))


def _get_group_ids(grams: np.ndarray, n_shards: int, n_groups: int) -> np.ndarray:
    return (np.arange(n_shards) * n_groups // n_shards)[
        _get_shard_ids(grams >> WORD_BITS, n_shards)
    ]


def _group_replication_factors(
    texts: DataFrame, n_shards: int, n_groups: int
) -> DataFrame:
    """Return the groups with too many lookups for one task, and the number of replicas each needs."""

    def count_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_counts = np.zeros(n_groups, np.int64)
        for batch in _slice_batches(batches):
            lookup_counts += np.bincount(
                _get_group_ids(_trigrams(batch["text"])[0], n_shards, n_groups),
                minlength=n_groups,
            )
        yield pa.record_batch({"group": np.arange(n_groups), "n": lookup_counts})

    by_group = (
        texts.select("text")
        .mapInArrow(count_lookups, "group long, n long")
        .groupBy("group")
    )
    lookups_per_replica = LOOKUPS_PER_COPY * math.ceil(n_shards / n_groups)
    return by_group.agg(ceil(F.sum("n") / lookups_per_replica).alias("copies")).filter(
        "copies > 1"
    )


def _join_groups(
    texts: DataFrame,
    model: KneserNeyModel,
    word_stats: Broadcast,
    replication_factors: DataFrame,
    groups: range,
    n_groups: int,
) -> DataFrame:
    """Score the trigrams in ``groups``, returning a partial log probability and token count per document (``owner``)."""
    n_shards = model.n_shards
    discounts = model.discounts
    n_partitions = shuffle_width(texts.sparkSession)
    # Groups are assigned round-robin rather than by hash, so no two share a task while other tasks are idle.
    n_tasks = max(
        len(groups),
        min(
            n_partitions,
            len(groups) * (replication_factors.select(F.max("copies")).first()[0] or 1),
        ),
    )

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def select_trigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            grams, n_grams = _trigrams(batch["text"])
            group_ids = _get_group_ids(grams, n_shards, n_groups)
            indices = np.flatnonzero(
                (group_ids >= groups.start) & (group_ids < groups.stop)
            )
            return (
                group_ids[indices],
                grams[indices],
                np.repeat(batch["owner"].to_numpy(), n_grams)[indices],
            )

        for chunk in batch_by_size(
            map(select_trigrams, _slice_batches(batches)),
            lambda arrays: len(arrays[0]),
            _RECORDS_PER_BATCH,
        ):
            group_ids, grams, doc_hashes = map(np.concatenate, zip(*chunk))
            yield pack_by_shard(group_ids, gram=grams, owner=doc_hashes).rename_columns(
                {"shard": "group"}
            )

    def score_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_shard = _Shard([], discounts, word_stats.value)
        for _, group_batches in group_sorted_batches(batches, "group", "copy"):
            loaded_shards = {}
            for (is_lookup, shard), packets in group_sorted_batches(
                group_batches, "asks", "shard"
            ):
                if not is_lookup:
                    loaded_shards[shard] = _Shard(packets, discounts, word_stats.value)
                    continue
                for grams, doc_hashes in _unpack_in_batches(packets, "gram", "owner"):
                    shard_ids = _get_shard_ids(grams >> WORD_BITS, n_shards)
                    terms = np.empty(len(grams))
                    for shard_id in range(shard_ids.min(), shard_ids.max() + 1):
                        indices = np.flatnonzero(shard_ids == shard_id)
                        terms[indices] = loaded_shards.get(shard_id, empty_shard).terms(
                            grams[indices]
                        )
                    doc_starts = np.flatnonzero(run_start_mask(doc_hashes))
                    sums = np.add.reduceat(terms, doc_starts)
                    n_tokens = np.add.reduceat(
                        grams & _WORD != START, doc_starts, dtype=np.int64
                    )
                    yield pack_by_shard(
                        _get_shard_ids(doc_hashes[doc_starts], n_tasks),
                        owner=doc_hashes[doc_starts],
                        sum=sums,
                        n_tokens=n_tokens,
                    )

    lookups = (
        texts.mapInArrow(build_lookups, "group long, gram binary, owner binary")
        .withColumn("sender", spark_partition_id())
        .join(replication_factors, "group", "left")
        .selectExpr(
            "group",
            "sender % coalesce(copies, 1) AS copy",
            "true AS asks",
            "0L AS shard",
            "gram",
            "owner",
        )
    )
    counts = (
        model.counts.withColumn("group", expr(f"shard * {n_groups} DIV {n_shards}"))
        .filter(col("group").between(groups.start, groups.stop - 1))
        .join(replication_factors, "group", "left")
        .withColumn("copy", expr("explode(sequence(0, coalesce(copies, 1) - 1))"))
        .selectExpr("group", "copy", "false AS asks", "shard", *_COUNT_FIELDS)
    )
    partition_id = expr(
        f"int((group + copy * {len(groups)} + copy * {len(groups)} DIV {n_tasks}) % {n_tasks})"
    )
    copartitioned = union_by_name([counts, lookups]).repartitionById(
        n_tasks, partition_id
    )
    ordered = copartitioned.sortWithinPartitions("group", "copy", "asks", "shard")
    partial_scores = ordered.mapInArrow(
        score_lookups, "shard long, owner binary, sum binary, n_tokens binary"
    )
    by_document = partial_scores.repartitionById(n_tasks, col("shard").cast("int"))
    return by_document.mapInArrow(
        _sum_partial_scores, "owner long, log_probability double, n_tokens long"
    )


def _sum_partial_scores(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum partial scores into one row per ``owner``, buffering new rows until they are as many as the running totals."""

    def merge_chunks(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
        return _sum_by_key(*map(np.concatenate, zip(*chunks)))

    buffer = []
    for doc_hashes, sums, n_tokens in _unpack_in_batches(
        packets, "owner", "sum", "n_tokens"
    ):
        buffer.append([doc_hashes, sums.view(np.float64), n_tokens])
        if sum(len(chunk[0]) for chunk in buffer) >= 2 * len(buffer[0][0]):
            buffer = [merge_chunks(buffer)]
    if buffer:
        yield from pa.table(
            merge_chunks(buffer), ["owner", "log_probability", "n_tokens"]
        ).to_batches(_RECORDS_PER_BATCH)


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, passes: int = 6
) -> DataFrame:
    """Return ``n_tokens`` (the words plus the end-of-text token) and ``perplexity`` for each document key.

    The shards are joined in up to ``passes`` sequential passes. Each pass rereads the corpus but needs proportionally
    less shuffle space.
    """
    keyed_docs = select_keyed_text(docs).withColumn("owner", xxhash64(*DOC_KEY))
    texts = keyed_docs.select("owner", "text")
    sc = docs.sparkSession.sparkContext
    n_groups = _choose_group_count(model.n_shards, passes * sc.defaultParallelism)
    word_stats = sc.broadcast(model.words)
    groups_per_pass = math.ceil(n_groups / passes)
    with workspace(docs.sparkSession) as store:
        replication_factors = broadcast_if_small(
            store(_group_replication_factors(texts, model.n_shards, n_groups))
        )
        group_ranges = (
            range(start, start + groups_per_pass)
            for start in range(0, n_groups, groups_per_pass)
        )
        partial_scores = [
            store(
                _join_groups(
                    texts, model, word_stats, replication_factors, groups, n_groups
                )
            )
            for groups in group_ranges
        ]
        word_stats.destroy()
        totals = (
            union_by_name(partial_scores)
            .groupBy("owner")
            .agg(
                *aliased_columns(
                    n="sum(n_tokens)", log_probability="sum(log_probability)"
                )
            )
        )
        doc_totals = keyed_docs.groupBy(*DOC_KEY, "owner").count().join(totals, "owner")
        return stored(
            doc_totals.selectExpr(
                *DOC_KEY,
                "n DIV count AS n_tokens",
                "exp(-log_probability / n) AS perplexity",
            )
        )
