"""A SentencePiece model as a weighted finite-state transducer from text to token ids.

The transducer is a cascade of three stages:

* the *normaliser* applies the model's rewrite rules, such as NFKC, and normalises whitespace;
* the *lexicon* is a trie that maps bytes to pieces, with a byte-fallback arc for out-of-vocabulary
  characters;
* the *weights* are in the tropical semiring. For a unigram model, a piece costs its negative
  log-probability. For BPE, the state is the previous piece, and the next piece costs zero if no
  merge would cross their boundary, and infinity otherwise. Exactly one path then has finite cost,
  and it matches standard BPE (Berglund, Martens and van der Merwe, "Constructing a BPE
  tokenization DFA", 2024).

Composing a text with the cascade gives a lattice, whose shortest path is the encoding.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from castmart.llm.arrays import (
    buffers_to_binary,
    to_list_array,
    lengths_to_offsets,
    strings_to_buffers,
    expand_ranges,
    find_runs,
    mix64,
)
from castmart.llm.piece_model import SPACE_MARK, PieceModel

# Extra cost of an out-of-vocabulary character over the rarest piece of a unigram model.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_BITS = 20
# Byte depth limit for vectorised relaxation. Few segments are longer, so deeper arcs use a loop.
_SHARED_DEPTH = 256


class PieceTransducer:
    """Encodes and decodes batches of texts.

    The symbol table holds the model's token ids, then the characters that occur only inside longer
    pieces, and finally one catch-all symbol shared by all other characters.
    """

    def __init__(self, model: PieceModel):
        self.adds_space = model.adds_space
        self.squeezes_spaces = model.squeezes_spaces
        self.rules = _Trie(
            {source: rule_id for rule_id, source in enumerate(model.rewrites)}
        )
        self.replacements = pa.array(model.rewrites.values(), pa.large_binary())
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.unknown_id = model.unknown_id
        self.fallback_ids = np.array(
            model.byte_ids or [model.unknown_id] * 256, np.int32
        )
        self.has_added_space = np.zeros(len(model.surfaces), bool)
        word_start_ids = [id_ for text, id_ in model.pieces.items() if text[0] == " "]
        self.has_added_space[word_start_ids] = model.adds_space or model.squeezes_spaces
        self.is_silent_at_start = np.array([not surface for surface in model.surfaces])
        if model.squeezes_spaces and " " in model.pieces:
            self.is_silent_at_start[model.pieces[" "]] = True

        extra_chars = sorted(set("".join(model.pieces)) - model.pieces.keys())
        symbols = model.pieces | {
            char: len(model.scores) + i for i, char in enumerate(extra_chars)
        }
        self.other = len(model.scores) + len(extra_chars)
        self.merges = (
            _MergeFilter(model, symbols, self.other + 1) if model.is_bpe else None
        )
        if self.merges:
            self.costs = np.where(self.merges.is_reachable, 0.0, np.inf)
        else:
            min_score = min(model.scores[id_] for id_ in model.pieces.values())
            self.costs = -np.array(
                model.scores + [min_score - _UNKNOWN_PENALTY] * (len(extra_chars) + 1)
            )
        self.lexicon = _Trie(symbols)
        self.is_gap = np.ones((256, 256), bool)
        self.is_gap[:, 0x80:0xC0] = False
        for pair in {pair for text in symbols for pair in pairwise(text.encode())}:
            self.is_gap[pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. A null text gives an empty list.

        If no piece spans two adjacent bytes, every path has a token boundary between them. The
        lattice is split into segments at these points, and each distinct segment is encoded once.
        """
        offsets, data = strings_to_buffers(self._normalise(texts.fill_null("")))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self.is_gap.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        segments = pc.dictionary_encode(buffers_to_binary(splits, data))
        encoded = self._shortest_paths(*strings_to_buffers(segments.dictionary)).take(
            segments.indices
        )

        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(splits, offsets)]
        # Without byte fallback, consecutive unknown characters collapse into one token.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (ids[:-1] != self.unknown_id)
        keep_mask[offsets] = True
        return to_list_array(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. The inverse transducer has only one path."""
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        byte_offsets, data = strings_to_buffers(self.surfaces.take(ids))
        # Start each text at the first piece that emits output, and strip the added prefix space.
        emitting = np.append(np.flatnonzero(~self.is_silent_at_start[ids]), len(ids))
        first_token = np.minimum(
            emitting[np.searchsorted(emitting, offsets[:-1])], offsets[1:]
        )
        starts = (
            byte_offsets[first_token]
            + np.append(self.has_added_space[ids], False)[first_token]
        )
        raw = data.tobytes()
        return [
            raw[a:b].decode(errors="replace")
            for a, b in zip(starts, byte_offsets[offsets[1:]])
        ]

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the rewrite rules using leftmost-longest matching."""
        offsets, data = strings_to_buffers(texts)
        starts, stops, rule_ids = (
            column[::-1] for column in self.rules.matches(offsets, data)
        )
        selected, last_stop = [], 0
        for match in np.unique(starts, return_index=True)[1].tolist():
            if starts[match] >= last_stop:
                selected.append(match)
                last_stop = stops[match]
        # Split the buffer at every text and match boundary, then substitute the replacements.
        splits = np.unique(np.concatenate([offsets, starts[selected], stops[selected]]))
        indices = len(self.replacements) + np.arange(len(splits) - 1)
        indices[np.searchsorted(splits, starts[selected])] = rule_ids[selected]
        fragments = pa.concat_arrays(
            [self.replacements, buffers_to_binary(splits, data)]
        )
        new_offsets, data = strings_to_buffers(fragments.take(indices))
        return buffers_to_binary(
            new_offsets[np.searchsorted(splits, offsets)], data
        ).view(pa.large_string())

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if len(self.replacements):
            texts = self._rewrite(texts)
        if self.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
        if self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _compose(self, offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
        """Return the lattice arcs as arrays of start byte offsets, stop byte offsets and symbols."""
        starts, stops, _ = arcs = self.lexicon.matches(offsets, data)
        char_starts = _char_starts(data)
        char_stops = np.zeros(len(data), np.int64)
        char_stops[char_starts] = np.append(char_starts, len(data))[1:]
        has_symbol = np.zeros(len(data), bool)
        has_symbol[starts[stops == char_stops[starts]]] = True
        oov_starts = char_starts[~has_symbol[char_starts]]
        fallback = (
            oov_starts,
            char_stops[oov_starts],
            np.full(len(oov_starts), self.other, np.int32),
        )
        return [np.concatenate(parts) for parts in zip(fallback, arcs)]

    def _shortest_paths(self, offsets: np.ndarray, data: np.ndarray) -> pa.ListArray:
        """Return the token ids on each segment's Viterbi path, vectorised across segments."""
        segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts, stops, symbols = self._compose(offsets, data)
        depths = stops - offsets[segment_ids[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        # Node n follows byte n - 1. Node 0 is the shared start node of all segments.
        sources = np.where(starts == stops - depths, 0, starts)

        distance = np.append(0.0, np.full(len(data), np.inf))
        last_symbol = np.full(len(data) + 1, self.other, np.int32)
        backpointers = np.zeros(len(data) + 1, np.int64)
        shallow_arcs, deep_arcs = np.split(
            order, [np.count_nonzero(depths <= _SHARED_DEPTH)]
        )
        for level in np.split(shallow_arcs, find_runs(depths[shallow_arcs])[1][1:-1]):
            source = sources[level]
            stop = stops[level]
            symbol = symbols[level]
            cost = distance[source] + self.costs[symbol]
            if self.merges:
                cost[self.merges.would_merge(last_symbol[source], symbol)] = np.inf
            np.minimum.at(distance, stop, cost)
            best = np.flatnonzero(cost == distance[stop])
            last_symbol[stop[best]], backpointers[stop[best]] = (
                symbol[best],
                starts[level[best]],
            )

        would_merge = self.merges and cache(self.merges.would_merge_one)
        for arc in deep_arcs:
            source = sources.item(arc)
            stop = stops.item(arc)
            symbol = symbols.item(arc)
            cost = distance.item(source) + self.costs.item(symbol)
            if cost <= distance.item(stop):
                if not (would_merge and would_merge(last_symbol.item(source), symbol)):
                    distance[stop], last_symbol[stop], backpointers[stop] = (
                        cost,
                        symbol,
                        starts.item(arc),
                    )

        # Backtrack, storing each piece's id at its last byte, or one id per fallback byte.
        ids = np.full(len(data), -1, np.int32)
        positions = offsets[1:]
        segment_starts = offsets[:-1]
        while len(positions):
            ids[positions - 1] = last_symbol[positions]
            active = backpointers[positions] > segment_starts
            positions = backpointers[positions][active]
            segment_starts = segment_starts[active]
        oov_stops = np.flatnonzero(ids >= len(self.surfaces)) + 1
        oov_positions = expand_ranges(
            backpointers[oov_stops], oov_stops - backpointers[oov_stops]
        )[1]
        ids[oov_positions] = self.fallback_ids[data[oov_positions]]
        return to_list_array(lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0])


def _char_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


class _Trie:
    """A byte-level trie that maps strings to integer ids.

    Arc ``n`` is keyed by its source state and byte, and leads to state ``n + 1``.
    """

    def __init__(self, entries: dict[str, int]):
        arcs: dict[int, int] = {}
        final_states: dict[int, int] = {}
        for text, entry_id in entries.items():
            state = 0
            for byte in text.encode():
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            final_states[state] = entry_id
        self.arcs = pd.Index(list(arcs))
        self.outputs = np.full(len(arcs) + 1, -1, np.int32)
        self.outputs[list(final_states)] = list(final_states.values())

    def matches(self, offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, stop and entry id of every match in the strings, shortest first."""
        starts = positions = _char_starts(data)
        limits = np.repeat(offsets[1:], np.diff(offsets))
        states = np.zeros_like(starts)
        results = [(starts[:0], positions[:0], self.outputs[:0])]
        while len(starts):
            states = self.arcs.get_indexer(states << 8 | data[positions]) + 1
            positions = positions + 1
            matched = np.flatnonzero(self.outputs[states] >= 0)
            results.append(
                (starts[matched], positions[matched], self.outputs[states[matched]])
            )
            active = np.flatnonzero((states > 0) & (positions < limits[starts]))
            starts = starts[active]
            positions = positions[active]
            states = states[active]
        return [np.concatenate(parts) for parts in zip(*results)]


class _MergeFilter:
    """Determines which symbols can be adjacent in a BPE encoding.

    The full automaton has an arc for every pair of pieces, so arcs are computed lazily. To support
    this, each symbol stores its merge history: the leftmost and rightmost symbols before each
    step, and the score of the next merge.
    """

    def __init__(self, model: PieceModel, symbols: dict[str, int], n_symbols: int):
        scores = {text: model.scores[id_] for text, id_ in model.pieces.items()}
        self.n_symbols = n_symbols
        self.first_step = np.zeros(n_symbols, np.int64)
        self.is_reachable = np.ones(n_symbols, bool)
        steps = [(n_symbols - 1, n_symbols - 1, -np.inf)]
        pair_scores = {}
        for text, symbol in symbols.items():
            self.first_step[symbol], parts = len(steps), list(text)
            while True:
                merge_scores = [
                    scores.get(left + right, -np.inf) for left, right in pairwise(parts)
                ]
                best_score = max(merge_scores, default=-np.inf)
                steps.append((symbols[parts[0]], symbols[parts[-1]], best_score))
                if best_score == -np.inf:
                    break
                i = merge_scores.index(best_score)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.is_reachable[symbol] = len(parts) == 1
            for split in range(1, len(text)):
                if text[:split] in symbols and text[split:] in symbols:
                    pair_scores[
                        symbols[text[:split]] * n_symbols + symbols[text[split:]]
                    ] = scores[text]
        self.left_edge, self.right_edge, self.next_score = map(np.array, zip(*steps))
        self.joins = pd.Index(list(pair_scores))
        self.join_scores = np.array([*pair_scores.values(), -np.inf])
        self.remembered: np.ndarray | None = None

    def would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether a merge would cross the boundary between each pair of symbols."""
        if self.remembered is None:
            self.remembered = np.full(2**_PAIR_CACHE_BITS, -1)
        pairs = left.astype(np.int64) * self.n_symbols + right
        slots = (mix64(pairs) >> 64 - _PAIR_CACHE_BITS).view(np.int64)
        entries = self.remembered[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            codes, unique_pairs = pd.factorize(pairs[cache_misses])
            new_entries = unique_pairs << 1 | self._replay(
                *np.divmod(unique_pairs, self.n_symbols)
            )
            self.remembered[slots[cache_misses]] = entries[cache_misses] = new_entries[
                codes
            ]
        return (entries & 1).astype(bool)

    def would_merge_one(self, left: int, right: int) -> bool:
        return self.would_merge(np.array([left]), np.array([right])).item()

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories to detect merges across the boundary.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        crosses = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        left_step = self.first_step[left]
        right_step = self.first_step[right]
        while len(pair_idx):
            boundary_pair = (
                self.right_edge[left_step] * self.n_symbols + self.left_edge[right_step]
            )
            boundary_score = self.join_scores[self.joins.get_indexer(boundary_pair)]
            left_score = self.next_score[left_step]
            right_score = self.next_score[right_step]
            crosses[pair_idx] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            active = ~crosses[pair_idx] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pair_idx = pair_idx[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return crosses
