"""Batch text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import ranges, start_offsets
from shelfcast.llm.tokenizer_files import parse_byte_level_bpe

_KNOWN_BYTES = 16 << 20
_WORDS_PER_CALL = 256


class WordCachedTokenizer:
    """A byte-level BPE tokenizer with a size-bounded cache of token IDs per word.

    Texts are split only where the pre-tokenizer regex is guaranteed to split, so the IDs match the
    library's output: before a space or line feed that follows non-whitespace, and before a comma or
    period that follows an ASCII letter.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        spec = parse_byte_level_bpe(tokenizer_json)
        if any(set(token["content"]) & set(" \n,.") for token in spec["added_tokens"]):
            raise SettingsError(
                "added tokens may not hold spaces, line feeds, commas or full stops"
            )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_sizes = {
            token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
        }
        token_sizes.update(
            {
                token["id"]: len(token["content"].encode())
                for token in spec["added_tokens"]
            }
        )
        self._token_bytes = np.array(
            [token_sizes.get(token_id, 0) for token_id in range(max(token_sizes) + 1)]
        )
        self._cuts = _build_safe_split_table()
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._counts = self._uses = np.empty(0, np.int32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        cache_indices = self._learn(
            pa.StringArray.from_buffers(
                len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
            )
        )

        token_counts = self._counts[cache_indices]
        token_ids = self._ids[
            ranges(start_offsets(self._counts)[cache_indices], token_counts)
        ]
        if self._words.nbytes > _KNOWN_BYTES:
            self._forget_rare_words()
        return token_ids, np.diff(
            np.append(0, np.cumsum(token_counts))[
                np.searchsorted(word_offsets, text_offsets.astype(np.int32))
            ]
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each input word."""
        dict_encoded = words.dictionary_encode()
        dict_positions = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_positions.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_positions.is_valid()
        ).to_numpy()
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        new_ids, new_counts = self._encode_words(new_words)
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), np.append(
            self._ids, new_ids
        )
        self._counts = np.append(self._counts, new_counts)
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return cache_indices.take(dict_encoded.indices.to_numpy())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the words and the token count per word.

        Adjacent words are encoded in a single call when the tokenizer is guaranteed to split between them.
        """
        word_offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        content = (
            pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0]
            .as_buffer()
            .to_pybytes()
        )
        data = np.frombuffer(content, np.uint8)
        inner_offsets = word_offsets[1:-1]
        is_chunk_boundary = np.ones(len(word_offsets), bool)
        is_chunk_boundary[1:-1] = ~self._cuts[
            data[inner_offsets - 1].astype(np.uint16) << 8 | data[inner_offsets]
        ]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        id_buffer: list[int] = []
        for start, stop in pairwise(word_offsets[is_chunk_boundary].tolist()):
            id_buffer += self._tokenizer.encode_batch_fast(
                [content[start:stop].decode()], add_special_tokens=False
            )[0].ids
        token_ids = np.array(id_buffer, np.uint32)
        return token_ids, np.diff(
            np.searchsorted(
                np.cumsum(self._token_bytes[token_ids]), word_offsets, "right"
            )
        ).astype(np.int32)

    def _forget_rare_words(self) -> None:
        """Evict the words used by the fewest batches, shrinking the cache to two thirds of its size limit."""
        usage_order = np.argsort(-self._uses, kind="stable")
        word_sizes = pc.binary_length(self._words).to_numpy()[usage_order] + 4
        keep_indices = usage_order[np.cumsum(word_sizes) <= _KNOWN_BYTES * 2 // 3]
        self._ids = self._ids[
            ranges(
                start_offsets(self._counts)[keep_indices], self._counts[keep_indices]
            )
        ]
        self._words, self._counts, self._uses = (
            self._words.take(keep_indices),
            self._counts[keep_indices],
            self._uses[keep_indices],
        )


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split, indexed by ``256 * byte + next_byte``."""
    whitespace = (
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    )
    letters = [byte for byte in range(256) if bytes([byte]).isalpha()]
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[[char.encode()[-1] for char in whitespace]] = False
    can_split[np.ix_(letters, list(b",."))] = True
    return can_split.ravel()
