"""Helpers for building small test corpora that cover edge cases."""

import random

from tests.support import table

# Synthetic test data: empty, blank, garbled, non-Latin and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "It's  A\ttest,\n\nISN'T it?  ",
    "no\u00a0break\u2003space \x00 \x1c\x85",
    "É é e\u0301 İ ß ΟΔΟΣ สวัสดี 你好 \U0001f381",
    "<|endoftext|> and<|startoftext|>",
    "same " * 30_000,
    "z" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest rank row place winner group_size kept weight key count block fingerprint n_shingles "
    "component_id root node copies score lang_pred found token_ids start value gap pos col "
    "features label quality metadata tie_break item_id probability grams fit"
).split()


def documents(spark, texts, ids=None):
    """Create a documents DataFrame, with sequential ids from 0 unless ``ids`` is given."""
    return table(
        spark, "doc_id long, text string", list(zip(ids or range(len(texts)), texts))
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with internal columns, plus one that requires quoting."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"])
    )


def generate_words(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po")
):
    """Return a list of synthetic words built from random syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def tokenize_on_whitespace(text):
    """Split text on ASCII whitespace into byte strings, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()
