"""Filter documents by perplexity under a language model trained on trusted text, with a cutoff per language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, expr, greatest, percentile

from quotewright.functions.joins import null_safe_join
from quotewright.llm.documents import DOC_KEY, join_annotations, select_keyed_text
from quotewright.llm.kneser_ney import compute_perplexities, train_kneser_ney
from quotewright.llm.workspace import stored, workspace
from quotewright.runtime import broadcast_if_small

# One in this many trusted texts is held out of training, along with its exact duplicates.
HOLDOUT_MODULUS = 5
# Log perplexities are rounded up to this many steps per unit before computing quantiles, so each language has
# only a few thousand distinct values regardless of its size.
_QUANTIZATION_STEPS = 100


def filter_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    corpus_quantile: float = 0.85,
    trusted_quantile: float = 0.995,
    passes: int = 6,
) -> DataFrame:
    """Add ``n_tokens``, ``perplexity``, the ``cutoff`` for the document's ``lang``, and the ``kept`` flag.

    ``trusted`` lists the ``doc_id`` of known-good documents. Most are used to train a Kneser-Ney model that scores all
    documents, so the training texts get optimistically low perplexities. A language's cutoff is the higher of two
    quantiles: ``corpus_quantile`` of all its documents, which caps the rejection rate, and ``trusted_quantile`` of its
    held-out trusted documents, which avoids over-filtering a clean corpus. The cutoff is inclusive.

    A null or blank text is scored on its end token only, is excluded from the quantiles, and is never kept. A null
    ``lang`` is treated as a separate language. Rows with a null id are scored but never trusted. If there is no
    trusted text, all scores are equal and every text with at least one word is kept.
    """
    with workspace(docs.sparkSession) as store:
        trusted_ids = broadcast_if_small(
            store(trusted.selectExpr("doc_id", "true AS trusted").distinct())
        )
        holdout_condition = f"pmod(variant, {HOLDOUT_MODULUS}) = 0"
        model = train_kneser_ney(
            select_keyed_text(docs)
            .join(trusted_ids, "doc_id")
            .filter(f"NOT {holdout_condition}"),
            store,
        )
        doc_metadata = (
            select_keyed_text(docs, "lang")
            .drop("text")
            .join(trusted_ids, "doc_id", "left")
        )
        scored = null_safe_join(
            doc_metadata, compute_perplexities(docs, model, passes), DOC_KEY, "inner"
        )
        scored = store(
            scored.selectExpr(
                "*",
                f"if(n_tokens > 1, ceil(ln(perplexity) * {_QUANTIZATION_STEPS}), NULL) AS level",
            )
        )
        corpus_cutoff = percentile("level", corpus_quantile)
        trusted_cutoff = percentile(
            expr(f"if(trusted AND {holdout_condition}, level, NULL)"), trusted_quantile
        )
        cutoffs = store(
            scored.groupBy("lang").agg(
                ceil(greatest(corpus_cutoff, trusted_cutoff)).alias("highest")
            )
        )
        annotations = stored(
            null_safe_join(
                scored.distinct(), broadcast_if_small(cutoffs), ["lang"], "inner"
            )
        )
    return join_annotations(
        docs,
        annotations,
        also_by=["lang"],
        n_tokens="n_tokens",
        perplexity="perplexity",
        cutoff=f"exp(highest / {_QUANTIZATION_STEPS})",
        kept="coalesce(level <= highest, false)",
    )
