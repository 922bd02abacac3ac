"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from tokenizers import Tokenizer

from tests.frames import make_df

# Texts that tend to break tokenizers and byte arithmetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "no break space\u0085here   and　 there  x\x1c y",
    "İstanbul ΟΔΟΣ Straße é é ǅ ﬁ ́alone",
    "日本語のテキスト 😀😀 👩‍👩‍👧 \U0010ffff",
    "nul\x00byte \x00 end\x00",
    "It's THEY'RE we've 'twas don't. 1,234.50 x²",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "trailing  \n\n  spaces   ",
    "aaaaaaaaaaaaaaaaaaaaaaa ...........,,, ------- </w>",
    "w" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate random words with very few duplicates."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 10)))
        for _ in range(n_words)
    ]


def apply_random_edits(
    words: Sequence[str], rng: random.Random, n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and replacements."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng.random(), rng.randint(0, 1)
        )
    return words


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", list(rows))


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def capture_write_plans(monkeypatch) -> list[str]:
    """Patch the Parquet writer and return a list that collects the physical plan of each subsequent write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
