"""A word-level suffix automaton (Blumer et al., "The smallest automaton recognizing the subwords of a text")."""

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Recognizes every contiguous word sequence in the added passages, using fewer than two states per word.

    The lists are indexed by state and hold its transitions (``moves``), suffix link (``link``), longest
    substring length (``longest``) and the end position of its first occurrence (``first_end``).
    """

    moves: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    first_end: list[int] = field(default_factory=lambda: [0])
    last: int = 0

    @property
    def size(self) -> int:
        """Number of indexed positions: one per word plus one separator per passage."""
        return self.longest[self.last]

    def add(self, words: Sequence[bytes]) -> list[int]:
        """Add a passage and return the length of the longest previously seen substring ending at each word."""
        match_lengths = [self._append(word) for word in words]
        # An integer separator never equals a word, so matches cannot cross passage boundaries.
        self._append(self.size)
        return match_lengths

    def _append(self, word: Hashable) -> int:
        transitions = self.moves
        link = self.link
        max_length = self.longest
        state = self.last
        position = max_length[state] + 1
        self.last = new_state = self._new_state({}, 0, position, position)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state < 0:
            return 0
        match_length = max_length[state] + 1
        link[new_state] = target = transitions[state][word]
        if max_length[target] > match_length:
            link[new_state] = link[target] = clone = self._new_state(
                transitions[target].copy(),
                link[target],
                match_length,
                self.first_end[target],
            )
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        return match_length

    def _new_state(
        self, transitions: dict, link: int, max_length: int, first_end: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        self.first_end.append(first_end)
        return len(self.link) - 1

    def matching_statistics(
        self, words: Iterable[bytes], max_position: int
    ) -> list[int]:
        """Return the longest match length ending at each word, searching only the first ``max_position`` positions."""
        transitions = self.moves
        link = self.link
        max_length = self.longest
        first_end = self.first_end
        match_lengths = []
        state = match_length = 0
        for word in words:
            while True:
                next_state = transitions[state].get(word)
                if next_state and first_end[next_state] <= max_position:
                    state, match_length = next_state, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = max_length[state]
            match_lengths.append(match_length)
        return match_lengths
