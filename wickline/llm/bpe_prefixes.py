"""Byte-pair encoding by dynamic programming over prefixes, without applying merges.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*, meaning that encoding
the pair's bytes yields the same pair. Each prefix of the input therefore has a unique last token: of the tokens that it
ends with, the one compatible with the last token of the remaining prefix. An automaton lists the tokens that each
prefix ends with, and backtracking through the last tokens recovers the ids in linear time.
"""

import math
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

# Sentinel that precedes the first token.
_START_TOKEN = -1
# Maximum number of cached transitions and compatibility results before the caches are cleared.
_MAX_CACHE_ENTRIES = 1_000_000


class _LazyDict(dict):
    """A dict that computes and caches missing entries on first access."""

    __slots__ = ("compute", "matches")

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self.compute = compute

    def __missing__(self, key: Any) -> Any:
        value = self[key] = self.compute(key)
        return value


class PrefixEncoder:
    """Encodes pieces of text with a vocabulary that contains every single byte.

    ``merges`` holds (left, right, merged) token ids, ordered by rank.

    Matching uses an Aho-Corasick automaton. A state represents the longest suffix of the input that is a prefix of some
    token. It maps bytes to next states, and its ``matches`` are the tokens that it ends with, longest first. States are
    built lazily as the input reaches them.
    """

    def __init__(
        self, tokens: Sequence[bytes], merges: Sequence[Sequence[int]]
    ) -> None:
        self.lengths = [len(token) for token in tokens]
        self.ranks: dict[int, int] = {}
        # For each token, the rank and the left and right inputs of the merge that produces it. A token without a merge
        # has rank -1 and itself as both inputs.
        self.formed_at = array("i", [-1]) * len(tokens)
        self.lefts = array("i", range(len(tokens)))
        self.rights = array("i", range(len(tokens)))
        for rank, merge in enumerate(merges):
            left, right, merged = map(int, merge)
            self.ranks[left << 32 | right] = rank
            self.formed_at[merged], self.lefts[merged], self.rights[merged] = (
                rank,
                left,
                right,
            )
        self.ids = {
            token: id_
            for id_, token in enumerate(tokens)
            if len(token) == 1 or self.formed_at[id_] >= 0
        }
        self.in_order = sorted(self.ids)
        self.states = _LazyDict(self._state)
        self.predecessors = _LazyDict(
            lambda token: _LazyDict(partial(self._may_follow, token))
        )
        self.n_remembered = 0

    def close(self) -> None:
        """Permanently release the automaton, whose reference cycles could otherwise delay garbage collection."""
        self._forget()
        del self.states, self.predecessors

    def encode_sorted(self, pieces: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each piece, reusing the results for the prefix it shares with the previous piece."""
        if self.n_remembered > _MAX_CACHE_ENTRIES:
            self._forget()
        states = [self.states[b""]]
        last_tokens = [_START_TOKEN]
        prev_piece = b""
        lengths = self.lengths
        for piece in pieces:
            common_prefix_len = 0
            for prev_byte, current_byte in zip(prev_piece, piece):
                if prev_byte != current_byte:
                    break
                common_prefix_len += 1
            del states[common_prefix_len + 1 :], last_tokens[common_prefix_len + 1 :]
            state, prev_piece = states[-1], piece
            for byte in piece[common_prefix_len:]:
                state = state[byte]
                for token, length, may_follow in state.matches:
                    if may_follow[last_tokens[-length]]:
                        break
                states.append(state)
                last_tokens.append(token)
            ids, end = [], len(piece)
            while end:
                ids.append(last_tokens[end])
                end -= lengths[last_tokens[end]]
            yield ids[::-1]

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge crosses the two tokens' boundary while they form, or later at a rank below ``rank_limit``.

        The tokens' merges are undone in reverse order. At each step, the two tokens at the boundary must not have a
        merge that takes priority over the one just undone. Ties in rank go to the leftmost merge.
        """
        while self.ranks.get(left << 32 | right, math.inf) >= rank_limit:
            left_rank = self.formed_at[left]
            right_rank = self.formed_at[right]
            if left_rank > right_rank:
                left, rank_limit = self.rights[left], left_rank
            elif right_rank >= 0:
                right = self.lefts[right]
                rank_limit = right_rank + 1
            else:
                return True
        return False

    def _forget(self) -> None:
        for state in self.states.values():
            state.clear()
        self.states.clear()
        self.predecessors.clear()
        self.n_remembered = 0

    def _state(self, suffix: bytes) -> _LazyDict:
        state = _LazyDict(partial(self._transition, suffix))
        candidates = [self.ids.get(suffix[start:]) for start in range(len(suffix))]
        tokens = [
            token for token in candidates if token is not None and self._can_form(token)
        ]
        state.matches = [
            (token, self.lengths[token], self.predecessors[token]) for token in tokens
        ]
        return state

    def _transition(self, suffix: bytes, byte: int) -> _LazyDict:
        self.n_remembered += 1
        suffix += bytes([byte])
        while not self._begins_token(suffix):
            suffix = suffix[1:]
        return self.states[suffix]

    def _begins_token(self, prefix: bytes) -> bool:
        index = bisect_left(self.in_order, prefix)
        return index < len(self.in_order) and self.in_order[index].startswith(prefix)

    def _may_follow(self, token: int, prev_token: int) -> bool:
        self.n_remembered += 1
        return prev_token == _START_TOKEN or self.compatible(prev_token, token)

    def _can_form(self, token: int) -> bool:
        """Check that encoding a token's bytes yields that token. This always holds for a trained vocabulary."""
        rank = self.formed_at[token]
        left = self.lefts[token]
        right = self.rights[token]
        if rank < 0:
            return True
        return (
            self.compatible(left, right, rank)
            and self._can_form(left)
            and self._can_form(right)
        )
