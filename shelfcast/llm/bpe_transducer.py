"""Streaming byte-level BPE encoder and decoder, both running in constant memory.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), for the finite lookahead.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from shelfcast.errors import SettingsError

# Bytes that a byte-level vocabulary maps to their own code points; the rest map to U+0100 onward, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_CHARS = 32
_NO_MERGE = 1 << 30


def sufficient_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return an upper bound on the number of trailing bytes whose tokens can change when text is appended.

    Appended text can affect a token only through a merge with its right neighbour. That changes what the
    token to its left can merge with, but only for later merges, since earlier ones have already been applied.
    ``max_distance[t]`` is the furthest from the end that token t can start while being the leftmost affected token.
    """
    max_distance: dict[str, int] = {}
    merged_tokens: set[str] = set()
    for left, right in merges:
        if left + right in merged_tokens or any(
            len(part) > 1 and part not in merged_tokens for part in (left, right)
        ):
            raise SettingsError(
                "each token must be made by one merge, before any merge uses it"
            )
        merged_tokens.add(left + right)
        max_distance[left] = max_distance[left + right] = max(
            max_distance.get(left, 0), max_distance.get(right, 0) + len(left)
        )
    return max(max_distance.values(), default=0)


@cache
def character_classes() -> tuple[list[tuple[str, str]], ...]:
    """Return the letter, number and whitespace ranges for the Unicode version that ``tokenizers`` uses."""

    def find_runs(pattern: str, text: str) -> list[str]:
        return [
            run
            for run, _ in pre_tokenizers.Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(text)
        ]

    first_four_planes = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    end_by_start = {
        run[0]: run[-1] for run in find_runs(r"\p{L}+|\p{N}+|\s+", first_four_planes)
    }
    starts_by_class = (
        find_runs(pattern, "".join(end_by_start))
        for pattern in (r"\p{L}", r"\p{N}", r"\s")
    )
    return tuple(
        [(start, end_by_start[start]) for start in starts] for starts in starts_by_class
    )


def _word_pattern(
    char_classes: Sequence[list[tuple[str, str]]], max_char: str
) -> re.Pattern[str]:
    letter, number, space = (
        "".join(
            f"{re.escape(start)}-{re.escape(end)}"
            for start, end in ranges
            if start <= max_char
        )
        for ranges in char_classes
    )
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


class Encoder:
    """Streaming BPE encoder that buffers only the text whose tokens could still change with later input.

    It buffers any suffix that may start a special token, words that the split pattern may still extend,
    and the last ``lookahead`` bytes of an arbitrarily long word.
    """

    def __init__(
        self, spec: dict[str, Any], char_classes: Sequence[list[tuple[str, str]]]
    ) -> None:
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.lookahead = sufficient_lookahead(merges)
        self._byte_ids = {
            byte: vocabulary[char] for char, byte in _unicode_to_bytes().items()
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 1)
        ]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}

        self._special = {
            token["content"]: _pack_ids([token["id"]]) for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )
        self._undecided_chars = max(map(len, self._special), default=0) + 2
        # Character classes limited to the BMP (up to U+FFFF) use a table lookup, which is several times faster.
        self._patterns = _word_pattern(char_classes, "\uffff"), _word_pattern(
            char_classes, "\U0010ffff"
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield ids as packed 32-bit integers once they are stable. Chunk boundaries do not affect the ids."""
        buffer, word_prefix = "", b""
        for chunk in chunks:
            *complete_parts, buffer = self._special_pattern.split(buffer + chunk)
            for text, special_token in zip(complete_parts[::2], complete_parts[1::2]):
                yield self._encode_words(
                    word_prefix, self._split(text)
                ) + self._special[special_token]
                word_prefix = b""

            words = self._split(buffer)
            n_pending_chars = 0
            first_pending_word = ""
            while words and n_pending_chars < self._undecided_chars:
                first_pending_word = words.pop()
                n_pending_chars += len(first_pending_word)
            if words:
                yield self._encode_words(word_prefix, words)
                buffer = buffer[-n_pending_chars:]
                word_prefix = b""

            # Keep two confirmed characters of the pending word so its remainder matches the same pattern branch.
            n_safe_chars = n_pending_chars - self._undecided_chars - 2
            if n_safe_chars > self.lookahead:
                stable_ids, word_prefix = self._emit_stable(
                    word_prefix + first_pending_word[:n_safe_chars].encode()
                )
                buffer = buffer[n_safe_chars:]
                yield _pack_ids(stable_ids)
        yield self._encode_words(word_prefix, self._split(buffer))

    def _split(self, text: str) -> list[str]:
        return self._patterns[len(text.encode("utf-16-le")) > 2 * len(text)].findall(
            text
        )

    def _encode_words(self, word_prefix: bytes, words: list[str]) -> bytes:
        """Encode complete words, prepending the bytes of ``word_prefix`` to the first one."""
        encoded = list(map(self._cache.get, words))
        if word_prefix:
            encoded[0] = self._encode_word(word_prefix + words[0].encode())
        return b"".join(
            [ids or self._encode_and_keep(word) for ids, word in zip(encoded, words)]
        )

    def _encode_and_keep(self, word: str) -> bytes:
        ids = self._encode_word(word.encode())
        if len(self._cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_CHARS:
            self._cache[word] = ids
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        stable_ids, remainder = self._emit_stable(word)
        return _pack_ids(stable_ids + self._merge(remainder))

    def _emit_stable(self, word_bytes: bytes) -> tuple[list[int], bytes]:
        """Encode a partial word with a sliding window and return the stable ids and the remaining bytes.

        A token is stable if it ends at least ``lookahead`` bytes before the end of the window.
        """
        stable_ids = []
        start = 0
        window_size = 3 * self.lookahead + 1
        while len(word_bytes) - start >= window_size:
            limit = start + window_size - self.lookahead
            prev_start = start
            for token_id in self._merge(word_bytes[start : start + window_size]):
                if start + self._lengths[token_id] > limit:
                    break
                stable_ids.append(token_id)
                start += self._lengths[token_id]
            if start == prev_start:
                window_size *= 2
        return stable_ids, word_bytes[start:]

    def _merge(self, window: bytes) -> list[int]:
        """Repeatedly apply the lowest-rank merge at its leftmost position until no merge applies."""
        pair_ranks = self._ranks
        ids = list(map(self._byte_ids.get, window))
        ranks = [
            pair_ranks[left].get(right, _NO_MERGE) for left, right in pairwise(ids)
        ]
        while ranks and (rank := min(ranks)) < _NO_MERGE:
            index = ranks.index(rank)
            ids[index] = token_id = self._merged[rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = pair_ranks[ids[index - 1]].get(token_id, _NO_MERGE)
            if index < len(ranks):
                ranks[index] = pair_ranks[token_id].get(ids[index + 1], _NO_MERGE)
        return ids


class Decoder:
    """Streaming BPE decoder that buffers only the bytes of an incomplete UTF-8 character."""

    def __init__(self, spec: dict[str, Any]) -> None:
        char_to_byte = _unicode_to_bytes()
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens.update(
            {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
        )
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        )

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            tokens = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
            yield utf8_decoder.decode(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield utf8_decoder.decode(b"", final=True)


def _unicode_to_bytes() -> dict[str, int]:
    non_printable = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    return {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
