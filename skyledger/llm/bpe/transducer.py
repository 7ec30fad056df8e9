"""BPE merges implemented as a transducer from symbols to tokens, with bounded lookahead.

Later input can change earlier tokens, but only as far back as a chain of merges with increasing rank can
reach (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Tokens that end further back are stable,
so a word of any length can be encoded with a fixed-size buffer.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, repeat
from typing import NamedTuple


class Merge(NamedTuple):
    """A merge rule: the ids of two adjacent tokens and of the token that replaces them."""

    left: int
    right: int
    merged: int


def token_lengths(merges: Sequence[Merge]) -> dict[int, int]:
    """Return the length in symbols of each token in ``merges``. A merged token must be produced once, before use."""
    lengths = {}
    for left, right, merged in merges:
        if merged in lengths:
            raise ValueError(
                f"token {merged} is made twice or used before it is made, so no lookahead is known"
            )
        lengths[merged] = lengths.setdefault(left, 1) + lengths.setdefault(right, 1)
    return lengths


def compute_lookahead(merges: Sequence[Merge]) -> int:
    """Return how many symbols at the end of a buffer can be tokenized differently depending on later input.

    ``reach[t]`` is the maximum distance from the end at which ``t`` can start as the first unstable token. A merge
    with an unstable right token may or may not apply, which makes its left token and its result unstable too.
    """
    lengths = token_lengths(merges)
    reach = defaultdict(int)
    for left, right, merged in merges:
        reach[left] = reach[merged] = max(reach[left], reach[right] + lengths[left])
    return max(reach.values(), default=0)


class MergeTransducer:
    """Applies merge rules to a symbol stream, buffering twice the lookahead plus the longest token's length."""

    def __init__(self, merges: Sequence[Merge]):
        self.lookahead = compute_lookahead(merges)
        self._lengths = token_lengths(merges)
        self.capacity = 2 * self.lookahead + max(self._lengths.values(), default=1)
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [merge.merged for merge in merges]

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of one word, emitting the stable prefix each time the buffer fills."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.capacity))
        while len(buffer) == self.capacity:
            consumed = 0
            for token in self._merged(buffer.copy()):
                end = consumed + self._lengths.get(token, 1)
                if end > self.capacity - self.lookahead:
                    break
                consumed = end
                yield token
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        yield from self._merged(buffer)

    def _merged(self, tokens: list[int]) -> list[int]:
        """Apply merges in place, lowest rank first, breaking ties by leftmost position."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._results)
        ranks = list(map(get_rank, zip(tokens, tokens[1:]), repeat(no_merge_rank)))
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            tokens[index] = token = self._results[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), no_merge_rank)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), no_merge_rank)
        return tokens
