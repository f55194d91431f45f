"""Read tokenizer files once on the driver, so executors do not need local copies."""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import Any

from shelfcast.errors import SettingsError

MAX_FILE_BYTES = 64 << 20


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file small enough to broadcast. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if not file.is_file():
        raise SettingsError(
            f"there is no tokenizer file {file}; give a full path or set TOKENIZER_DIR"
        )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise SettingsError(f"{file} is larger than {MAX_FILE_BYTES} bytes")
    return file.read_bytes()


def parse_byte_level_bpe(content: bytes) -> dict[str, Any]:
    """Parse a ``tokenizers`` JSON file and validate that it is plain byte-level BPE with the standard split regex."""
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise SettingsError(
            "the tokenizer must be byte-level BPE without normalisation, prefixes or dropout"
        )
    return spec
