"""Word-level suffix automaton over multiple passages that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix links, longest substring lengths and first containing document IDs."""

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    holders: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> SuffixAutomaton:
        """Build the automaton online in linear time from (doc_id, words) pairs sorted by ascending doc_id.

        Matches never cross passage boundaries.
        """
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_doc_ids = [0]
        last = 0
        for doc_id, words in passages:
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        return cls(transitions, links, lengths, first_doc_ids)

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word, among documents with ID below ``before_doc_id``."""
        transitions, links, lengths, first_doc_ids = self
        match_lengths = []
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None or first_doc_ids[
                target
            ] >= before_doc_id:
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state = target
                length += 1
            match_lengths.append(length)
        return match_lengths

    def maximal_matches(
        self, words: Iterable[Hashable], before_doc_id: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, end) for each match of at least ``min_length`` words that cannot be extended left or right."""
        match_lengths = self.matching_statistics(words, before_doc_id)
        for end, (length, next_length) in enumerate(
            zip(match_lengths, [*match_lengths[1:], 0]), 1
        ):
            if next_length <= length >= min_length:
                yield end - length, end
