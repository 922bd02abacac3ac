"""Classify text quality with weak supervision: rules vote or abstain, and a label model combines their votes.

No labels are needed. Expectation-maximisation (Dawid and Skene, 1979) uses the agreement between rules to estimate each
rule's vote probabilities on good and bad text. Documents are then filtered on their posterior probability of being
good, so a single noisy rule cannot reject a document that the others accept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, exp, expr, lit, when

from quotewright.llm.documents import map_column
from quotewright.llm.words import (
    Words,
    interval_mask,
    in_ascii_range,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)

BAD, ABSTAIN, GOOD = -1, 0, 1
# The model is fitted on the counts of distinct vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_plain_words",
    "n_noisy_words",
    "n_echo_words",
]
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL conditions on the signals. It abstains if neither is true."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return expr(
            f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule("length", bad="n_words < 20"),
    Rule("word_length", bad="word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.87 * word_chars",
        good="n_letters > 0.93 * word_chars",
    ),
    Rule("capitals", bad="n_capitals > 0.3 * n_letters"),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.5 * n_words",
        good="n_plain_words > 0.6 * n_words",
    ),
    Rule("noisy_words", bad="n_noisy_words > 0.2 * n_words"),
    Rule("echoes", bad="n_echo_words > 0.2 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and the conditional probabilities ``vote_chances[is_good, rule, vote + 1]``."""

    rules: Sequence[Rule]
    good_share: float
    vote_chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_bad = self.vote_chances[0] * (1 - self.good_share)
        joint_good = self.vote_chances[1] * self.good_share
        correct = joint_bad[:, BAD + 1] + joint_good[:, GOOD + 1]
        incorrect = joint_bad[:, GOOD + 1] + joint_good[:, BAD + 1]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }


def _count_lines(words: Words, word_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_words = np.searchsorted(words.starts, starts)
    non_blank = first_words < np.searchsorted(words.starts, ends)
    line_rows = word_rows[first_words[non_blank]]
    hashes = words.hash_spans(starts[non_blank], ends[non_blank]) + mix64(
        line_rows.view(np.uint64)
    )
    _, unique_indices = np.unique(hashes, return_index=True)
    n_lines, n_distinct = (
        np.bincount(rows, minlength=len(words.counts))
        for rows in (line_rows, line_rows[unique_indices])
    )
    return n_lines, n_lines - n_distinct


def _in_repeated_window(words: Words, word_rows: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    window_starts, _ = words.windows(REPEAT_WINDOW)
    hashes = words.hash_runs(window_starts, REPEAT_WINDOW) + word_rows[
        window_starts
    ].view(np.uint64)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(hashes[order]))
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return interval_mask(
        len(word_rows), repeated_starts, repeated_starts + REPEAT_WINDOW
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    data = words.data
    word_rows = offsets_to_row_indices(words.offsets)
    is_upper = in_ascii_range(data, "A", "Z")
    is_continuation = data >> 6 == 0b10
    is_lower = in_ascii_range(data, "a", "z") | (data > 127)
    is_non_alnum = ~(is_lower | is_upper | in_ascii_range(data, "0", "9"))
    salted_hashes = words.hashes + word_rows.view(np.uint64)
    is_repeat = np.zeros(len(word_rows), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= salted_hashes[lag:] == salted_hashes[:-lag]
    n_lines, n_dup_lines = _count_lines(words, word_rows)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - row_sums(is_continuation, words.text_offsets),
        "n_symbols": row_sums(
            np.any([data == ord(symbol) for symbol in SYMBOLS], axis=0),
            words.text_offsets,
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": row_sums(
            _in_repeated_window(words, word_rows), words.offsets
        ),
        "n_lines": n_lines,
        "n_letters": row_sums(
            (is_lower | is_upper) & ~is_continuation, words.text_offsets
        ),
        "n_capitals": row_sums(is_upper, words.text_offsets),
        "n_plain_words": row_sums(
            is_lower[words.starts] & is_lower[words.ends - 1] & ~is_repeat,
            words.offsets,
        ),
        "n_noisy_words": row_sums(
            is_non_alnum[words.ends - 1] & is_non_alnum[words.ends - 2], words.offsets
        ),
        "n_echo_words": row_sums(is_repeat, words.offsets),
    }


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules. All are 0 for a null or blank text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``: words in a 5-gram that occurs more than once in the text, including its first occurrence;
    - ``n_letters`` and ``n_capitals``, where every non-ASCII character counts as a lowercase letter;
    - ``n_echo_words``: words that repeat one of the previous two words;
    - ``n_plain_words``: words that start and end with a lowercase letter and are not in ``n_echo_words``;
    - ``n_noisy_words``: words that are a single punctuation mark or end in two.
    """

    def compute_signal_columns(batches: Iterator[pa.Array]) -> Iterator[list]:
        for signals in map(_compute_signals, batches):
            yield [signals[name] for name in SIGNALS]

    return map_column(
        docs, compute_signal_columns, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _vote_array(rules: Sequence[Rule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def fit_label_model(
    signals: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``signals``.

    Each class has a prior of a few pseudo-counts that favour the correct vote. The prior breaks the symmetry between
    the classes at initialisation, and dominates when there are few or no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    patterns = (
        signals.groupBy(_vote_array(rules).alias("votes"))
        .count()
        .orderBy("votes")
        .toArrow()
    )
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    one_hot_votes = np.eye(3)[votes + 1]
    n_docs = patterns["count"].to_numpy()
    prior_counts = np.array([[[2.0, 2.8, 0.2]], [[0.2, 2.8, 2.0]]])
    posteriors = np.zeros((2, len(votes)))
    for _ in range(max_iterations):
        vote_counts = prior_counts + np.einsum(
            "cp,prv->crv", posteriors * n_docs, one_hot_votes
        )
        class_counts = vote_counts[:, 0].sum(axis=1)
        vote_probs = vote_counts / class_counts[:, None, None]
        joint = class_counts[:, None] * np.exp(
            np.einsum("prv,crv->cp", one_hot_votes, np.log(vote_probs))
        )
        posteriors, prev_posteriors = joint / joint.sum(axis=0), posteriors
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=tolerance):
            break
    return LabelModel(rules, float(class_counts[1] / class_counts.sum()), vote_probs)


def classify_quality(
    signals: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``quality_probability``, ``objections`` (the rules that voted ``BAD``) and ``kept``.

    A text fails the base check if it has fewer than 10 words (including null or empty text), or if over 20% of its
    words are in repeated 5-grams. Otherwise it is kept if its probability of being good is at least ``min_probability``.
    """
    log_likelihood_ratios = np.log(model.vote_chances[1] / model.vote_chances[0])
    weights = (
        lit(row.tolist())[rule.vote() + 1]
        for rule, row in zip(model.rules, log_likelihood_ratios)
    )
    probability = 1 / (
        1
        + exp(
            -sum(weights, lit(float(np.log(model.good_share / (1 - model.good_share)))))
        )
    )
    return signals.withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "quality_probability": probability,
            "objections": array_compact(
                array(*(when(rule.vote() == BAD, rule.name) for rule in model.rules))
            ),
            "kept": ~expr(BASE_FAILURE_CONDITION) & (probability >= min_probability),
        }
    )
