"""A generalised suffix automaton over the word tokens of benchmark items.

It accepts every contiguous token sequence of any item, using at most two states per token (Blumer
et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis", 1987). Each state
represents the suffixes of one string that are longer than those of its suffix link's target.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class BenchmarkItem(NamedTuple):
    """An item's token ids, and how many consecutive tokens must match to count as contamination."""

    name: str | None
    tokens: Sequence[int]
    window: int


class SuffixAutomaton:
    """Finds the longest substring of any benchmark item that ends at each token of a stream."""

    def __init__(self, items: Sequence[BenchmarkItem]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for item in items:
            state = ROOT
            for token in item.tokens:
                state = self._extend(state, token)

        # Maps state -> window length -> names of the items that contain that window.
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for item in items:
            self._mark_windows(item)
        self.shortest_window = min(
            (item.window for item in items if item.tokens), default=1
        )
        # For each state, the nearest state with windows along its suffix links, including itself.
        self.marked = [ROOT] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            self.marked[state] = (
                state if state in self.windows else self.marked[self.links[state]]
            )

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = match_length = 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (state, length) for each window that is a suffix of the given match."""
        while (state := self.marked[state]) != ROOT:
            yield from (
                (state, length)
                for length in self.windows[state]
                if length <= match_length
            )
            state = self.links[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state(self.lengths[state] + 1, ROOT, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the state whose longest string is that of ``source`` followed by ``token``.

        Clones the transition's target if it also represents longer strings.
        """
        target = self.moves[source][token]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._add_state(
            self.lengths[source] + 1, self.links[target], transitions
        )
        self.links[target] = clone
        while source >= 0 and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.links[source]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _mark_windows(self, item: BenchmarkItem) -> None:
        state = ROOT
        for prefix_length, token in enumerate(item.tokens, 1):
            state = self.moves[state][token]
            if prefix_length >= item.window:
                while self.lengths[self.links[state]] >= item.window:
                    state = self.links[state]
                self.windows.setdefault(state, {}).setdefault(item.window, set()).add(
                    item.name
                )
