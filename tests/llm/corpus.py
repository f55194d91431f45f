"""Synthetic text data for the corpus tests."""

import os
import random
from pathlib import Path

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Tokenizer edge cases: unusual whitespace, contractions, special tokens, rare scripts and long repeated sequences.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "it's they'll 'tis  'd ''s !'s\n's we'r",
    "a  b   \n\n c \xa0 d\u3000\u3000e \x1c\x85 f ",
    "x<|endoftext|>y  <|endoftext|><|endoftext|> <|endof <s> </s><unk>",
    "née 日本語のテキスト ไทย Привет, мир. 😀𠀀 ﬁ ١٢٣ ½ a\u0558b \x00 ▁▁x",
    "a" * 1501,
    "=" * 900 + "'s",
    " " * 777 + "end",
    "1234567890" * 90 + "th",
]


def tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    return " ".join(words(n_words, seed))


def documents(spark, texts, **extra_columns):
    """Build a documents DataFrame with sequential IDs from 0 and a constant column for each keyword argument."""
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return frame(
        spark,
        schema,
        [(doc_id, text, *extra_columns.values()) for doc_id, text in enumerate(texts)],
    )
