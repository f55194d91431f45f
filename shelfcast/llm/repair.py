"""Re-Pair grammars over token ids (Larsson and Moffat, "Off-Line Dictionary-Based Compression", 2000)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow.compute as pc

from shelfcast.llm.arrays import GOLDEN_GAMMA, start_offsets

# A rule costs three integers to store and saves one per use.
MIN_USES = 4


@dataclass
class Grammar:
    """A compressed ``sequence`` of symbols.

    Symbols below ``first_rule`` are terminals (token ids). Symbol ``first_rule + i`` is a nonterminal for the pair
    of earlier symbols ``rules[i]`` and expands to ``lengths[i]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.append(np.ones(self.first_rule, np.int64), self.lengths)

    @cached_property
    def _starts(self) -> np.ndarray:
        return start_offsets(self._symbol_lengths[self.sequence])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = self.sequence[first:last]
        offsets = self._starts[first:last] - start
        ids = np.empty(stop - start, np.uint32)
        while len(symbols):
            terminals = np.flatnonzero(symbols < self.first_rule)
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            ids[offsets[terminals]] = symbols[terminals]
            left, right = self.rules.take(
                symbols[nonterminals] - self.first_rule, axis=0
            ).T
            offsets = offsets[nonterminals]
            right_offsets = offsets + self._symbol_lengths[left]
            in_range = np.concatenate([right_offsets > 0, right_offsets < len(ids)])
            symbols = np.concatenate([left, right])[in_range]
            offsets = np.concatenate([offsets, right_offsets])[in_range]
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with new symbols until every pair occurs fewer than ``MIN_USES`` times.

    Each iteration processes all frequent pairs at once. If two overlap, the more frequent one is replaced,
    as in the sequential algorithm. The frequency of the pair at a given boundary never increases,
    so infrequent pairs are not recounted and each iteration only processes the remaining candidates.
    """
    sequence = ids.astype(np.uint32)
    first_rule = int(sequence.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.uint32)]
    lengths = np.ones(first_rule, np.int64)
    keep_mask = np.ones(len(sequence), bool)
    # Positions of the two symbols in each candidate pair. A new symbol overwrites the left one.
    left_pos = np.arange(len(sequence) - 1)
    right_pos = np.arange(1, len(sequence))
    while len(left_pos):
        pairs = np.left_shift(sequence.take(left_pos), 32, dtype=np.uint64)
        pairs |= sequence.take(right_pos)
        overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
        is_counted = _uses(pairs, overlaps_next)
        hash_table, slots, counts = _count_pair_uses(pairs, is_counted)
        is_frequent = counts >= MIN_USES
        # Break ties by hash slot, which is consistent across positions, so the top-priority pair is always replaced.
        priority = (np.left_shift(counts, 32, dtype=np.int64) | slots) * (
            is_frequent & is_counted
        )
        selected = _select_non_overlapping(priority, overlaps_next)
        replaced, rule_ids, new_rules = _make_rules(
            hash_table, slots.take(selected), selected
        )
        sequence[left_pos.take(replaced)] = rule_ids + len(lengths)
        keep_mask[right_pos.take(replaced)] = False
        rules.append(new_rules)
        lengths = np.append(
            lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]
        )

        overlapping = replaced[overlaps_next.take(replaced)]
        left_pos[overlapping + 1] = left_pos.take(overlapping)
        is_candidate = is_frequent | (counts == 0)
        is_candidate[replaced] = False
        candidates = np.flatnonzero(is_candidate)
        left_pos = left_pos.take(candidates)
        right_pos = right_pos.take(candidates)
    return Grammar(
        first_rule, np.concatenate(rules), lengths[first_rule:], sequence[keep_mask]
    )


def _uses(pairs: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences to count: every second pair in a run of one symbol, and all other pairs."""
    is_counted = np.ones(len(pairs), bool)
    repeats = np.flatnonzero((pairs[:-1] == pairs[1:]) & overlaps_next[:-1]) + 1
    first_repeats = np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-1) > 1))
    is_counted[repeats] = (repeats - first_repeats) & 1
    return is_counted


def _count_pair_uses(
    pairs: np.ndarray, is_counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a hash table of the pairs, along with each pair's slot and exact occurrence count.

    A pair evicted by a hash collision gets a count of 0 and is retried in the next iteration, which rehashes.
    """
    bits = max(len(pairs).bit_length(), 16)
    hashes = pairs * (GOLDEN_GAMMA ^ np.uint64(len(pairs) << 16))
    hashes >>= 64 - bits
    slots = hashes.view(np.int64)
    hash_table = np.empty(1 << bits, np.uint64)
    hash_table[slots] = pairs
    owns_slot = hash_table.take(slots) == pairs
    slot_counts = np.zeros(1 << bits, np.int32)
    np.add.at(slot_counts, slots, (owns_slot & is_counted).astype(np.int32))
    return hash_table, slots, slot_counts.take(slots) * owns_slot


def _select_non_overlapping(
    priority: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs whose priority is positive and higher than that of any overlapping pair."""
    outranks_next = priority[:-1] > priority[1:]
    is_disjoint = ~overlaps_next[:-1]
    is_selected = priority > 0
    is_selected[:-1] &= is_disjoint | outranks_next
    is_selected[1:] &= is_disjoint | ~outranks_next
    return np.flatnonzero(is_selected)


def _make_rules(
    hash_table: np.ndarray, slots: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Create rules for pairs selected at least ``MIN_USES`` times; return their positions, rule ids and the rules."""
    encoded_slots = pc.dictionary_encode(slots)
    codes = encoded_slots.indices.to_numpy()
    is_frequent = np.bincount(codes) >= MIN_USES
    replaced = np.flatnonzero(is_frequent.take(codes))
    pairs = hash_table.take(encoded_slots.dictionary.to_numpy()[is_frequent])
    new_rules = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1).astype(np.uint32)
    return (
        positions.take(replaced),
        (np.cumsum(is_frequent, dtype=np.int32) - 1).take(codes.take(replaced)),
        new_rules,
    )
