"""Fuzzy lexicon lookup that tolerates misspellings.

Each word's Levenshtein automaton is run over a trie of all terms (Schulz and Mihov, 2002), pruning a branch
as soon as the automaton has no active state. States are bitmasks (Wu and Manber, 1992), so the traversal is
vectorised across thousands of words, one trie level per step.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackmill.llm.trie import Trie

WILDCARD_SUFFIX = "*"
MAX_TERM_LENGTH = 28
# Minimum term lengths that allow one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# Multiplier applied to a term's weight for each edit.
EDIT_DISCOUNT = 0.7
# Digits commonly substituted for similar-looking letters.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}

WORDS_PER_BATCH = 10_000
_MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)
_WIDTH = MAX_TERM_LENGTH + _MAX_EDITS + 1


class Lexicon:
    """Weighted lowercase terms with prefix and fuzzy matching.

    A term ending in ``*`` is a stem and matches any word with that exact prefix. Other terms match within
    the edit distance allowed for their length, provided the first letter is the same. An exact match takes
    precedence, so adding a word with weight 0 suppresses a false positive.
    """

    def __init__(self, weights: Mapping[str, float]):
        terms = [
            term.removesuffix(WILDCARD_SUFFIX).translate(str.maketrans(LEETSPEAK_MAP))
            for term in weights
        ]
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term needs 1 to {MAX_TERM_LENGTH} characters")
        self.trie = Trie([list(map(ord, term)) for term in terms])
        is_stem = np.array([term.endswith(WILDCARD_SUFFIX) for term in weights], bool)
        values = np.array(list(weights.values()), float)
        self.stem_weights, self.word_weights = np.full((2, len(self.trie)), np.nan)
        np.fmax.at(self.stem_weights, self.trie.ends[is_stem], values[is_stem])
        np.fmax.at(self.word_weights, self.trie.ends[~is_stem], values[~is_stem])
        # Maximum edit distance allowed by any term in each node's subtree, used to prune branches.
        self._edits_below = np.zeros(len(self.trie), np.int64)
        allowed_edits = (
            np.searchsorted(
                EDIT_LENGTH_THRESHOLDS, [len(term) for term in terms], "right"
            )
            * ~is_stem
        )
        nodes = self.trie.ends
        while nodes.any():
            np.maximum.at(self._edits_below, nodes, allowed_edits)
            nodes = np.maximum(self.trie.parents[nodes], 0)

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the weight of each lowercase word's best match, discounted by edit distance, or 0 if unmatched."""
        batches = (
            words[start : start + WORDS_PER_BATCH]
            for start in range(0, len(words), WORDS_PER_BATCH)
        )
        return np.concatenate([np.zeros(0), *map(self._weigh_block, batches)])

    def _weigh_block(self, words: pa.Array) -> np.ndarray:
        # Truncation is safe: longer words exceed every term's edit limit, and stems only need the prefix.
        prefixes = pc.utf8_slice_codeunits(words, 0, _WIDTH)
        lengths = pc.utf8_length(prefixes).to_numpy()
        letters = (
            prefixes.to_numpy(zero_copy_only=False)
            .astype(f"U{_WIDTH}")
            .view(np.int32)
            .reshape(-1, _WIDTH)
        )
        for digit, letter in LEETSPEAK_MAP.items():
            letters[letters == ord(digit)] = ord(letter)
        best_weights = np.zeros(len(words))
        exact_weights = np.full(len(words), np.nan)
        for depth, word, node, states in self._walk(letters, lengths):
            is_exact_prefix = states[0] != 0
            np.fmax.at(
                best_weights,
                word[is_exact_prefix],
                self.stem_weights[node[is_exact_prefix]],
            )
            for edits in range(
                sum(depth >= length for length in EDIT_LENGTH_THRESHOLDS) + 1
            ):
                is_match = states[edits] >> lengths[word] != 0
                weights = self.word_weights[node[is_match]] * EDIT_DISCOUNT**edits
                np.fmax.at(
                    best_weights if edits else exact_weights, word[is_match], weights
                )
        return np.where(np.isnan(exact_weights), best_weights, exact_weights)

    def _walk(
        self, letters: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
        """Traverse the trie breadth-first, yielding the active (word, node) pairs and their states at each depth.

        Bit ``i`` of ``states[e]`` is set if the node's prefix is within ``e`` edits of the word's first ``i`` letters.
        """
        node = self.trie.step(np.zeros(len(lengths), np.int64), letters[:, 0])
        word = np.flatnonzero(node)
        node, depth = node[word], 1
        length_mask = (np.int64(2) << lengths) - 1
        states = [
            ((4 << edits) - 2) & length_mask[word] for edits in range(_MAX_EDITS + 1)
        ]
        while len(word):
            yield depth, word, node, states
            node, parent = self.trie.children(node)
            word, prev_states, symbol = (
                word[parent],
                [state[parent] for state in states],
                self.trie.symbols[node],
            )
            band = range(max(depth - _MAX_EDITS, 1), depth + _MAX_EDITS + 1)
            match_mask = sum(
                (letters[word, i] == symbol) * (np.int64(2) << i) for i in band
            )
            states = [prev_states[0] << 1 & match_mask]
            for same, fewer in zip(prev_states[1:], prev_states):
                states.append(
                    (same << 1 & match_mask | fewer | (fewer | states[-1]) << 1)
                    & length_mask[word]
                )
            active = np.choose(self._edits_below[node], states) != 0
            word, node, states, depth = (
                word[active],
                node[active],
                [state[active] for state in states],
                depth + 1,
            )
