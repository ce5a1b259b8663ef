"""Batch byte-pair encoding that processes prefixes shared between words only once.

Removing the last token of an encoding gives the encoding of the remaining prefix, so it is enough to track the last
token of every prefix. That is the unique token that ends there and would not merge with the preceding token.
This state is propagated through a depth-first traversal of a trie of the words.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

# Offset added to the last byte of a word to make it a distinct end-of-word symbol.
WORD_END = 256

_MAX_CACHE_ENTRIES = 170_000


class _BoundedCache(dict):
    """Memoization cache that is cleared when full. A hit costs only a dictionary lookup."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class TrieEncoder:
    """Encodes words, given as strings with one character per symbol, by applying BPE merges in rank order."""

    def __init__(
        self, symbols: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ):
        """`symbols` maps each base symbol to its token ID, and `merges` lists (left, right, merged) token IDs."""
        n_tokens = 1 + max([*symbols.values(), *map(max, merges)])
        self._ranks = {
            left << 24 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        # Rank, left token and right token of the merge that produces each token. Base symbols have rank -1.
        self._made_at, self._lefts, self._rights = (
            array("i", [-1]) * n_tokens for _ in range(3)
        )
        token_texts = [""] * n_tokens
        for symbol, token in symbols.items():
            token_texts[token] = symbol
        for rank, (left, right, merged) in enumerate(merges):
            # A merge is unreachable if an earlier merge crosses the boundary between its two tokens.
            if (
                token_texts[left]
                and token_texts[right]
                and self._stay_apart(left, right, rank)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._made_at[merged], self._lefts[merged], self._rights[merged] = (
                    rank,
                    left,
                    right,
                )
        self._tokens = {text: token for token, text in enumerate(token_texts) if text}
        self._lengths = list(map(len, token_texts))
        prefixes = (text[:end] for text in self._tokens for end in range(len(text)))
        self._unfinished = {prefix for prefix in prefixes if prefix not in self._tokens}
        self._steps = _BoundedCache(self._step)
        self._fits = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, 1 << 24), math.inf)
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the boundary of two tokens, by undoing their merges."""
        while self._ranks.get(left << 24 | right, math.inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                left, rank_limit = self._rights[left], left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which would be the one crossing the boundary.
                right = self._lefts[right]
                rank_limit = right_rank + 1
            else:
                return True
        return False

    def _step(self, tail: str) -> tuple[str, tuple[int, ...]]:
        """Return the longest suffix of `tail` that is a token prefix, and the tokens it ends with, longest first."""
        while tail not in self._tokens and tail not in self._unfinished:
            tail = tail[1:]
        suffixes = (tail[start:] for start in range(len(tail)))
        return tail, tuple(
            self._tokens[suffix] for suffix in suffixes if suffix in self._tokens
        )

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token IDs.

        Sorting the words gives a depth-first traversal of their trie, so only the current path is kept in memory.
        Each word backtracks to its common prefix with the previous word, then appends its remaining symbols as nodes.
        """
        transitions = self._steps
        is_compatible = self._fits
        lengths = self._lengths
        path, tails, last_tokens = "", [""], [0]
        for word in sorted(words):
            depth = 0
            for symbol, path_symbol in zip(word, path):
                if symbol != path_symbol:
                    break
                depth += 1
            del tails[depth + 1 :], last_tokens[depth + 1 :]
            path, tail = word, tails[depth]
            for symbol in word[depth:]:
                depth += 1
                tail, candidates = transitions[tail + symbol]
                for token in candidates:
                    length = lengths[token]
                    if (
                        length == depth
                        or length == 1
                        or is_compatible[last_tokens[depth - length] << 24 | token]
                    ):
                        break
                tails.append(tail)
                last_tokens.append(token)

            tokens = []
            while depth:
                tokens.append(token := last_tokens[depth])
                depth -= lengths[token]
            yield word, tokens[::-1]
