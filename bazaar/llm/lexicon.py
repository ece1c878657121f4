"""Finding misspelled terms: a Levenshtein automaton run along a trie of the terms."""

from __future__ import annotations

from collections.abc import Iterable

# Combined states kept at a time; more than these are worked out again.
KEPT_STATES = 200_000


def edits_allowed(term: str) -> int:
    """Misspellings of short terms are other words too often; long terms may hold two."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class TermMatcher:
    """Looks words up in a set of terms, allowing insertions, deletions and replacements.

    A state is a set of (trie node, edits so far): all places where reading
    the word's letters can have led. States and their moves are remembered as
    words need them, so a word costs one look-up a letter. Most words leave
    the trie after a few letters.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        # The most edits that any term below a node allows.
        self.room = [0]
        for term in sorted(set(terms)):
            node, room = 0, edits_allowed(term)
            self.room[0] = max(self.room[0], room)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.term)
                    self.children.append({})
                    self.term.append(None)
                    self.room.append(0)
                node = self.children[node][letter]
                self.room[node] = max(self.room[node], room)
            self.term[node] = term
        self._forget()

    def _forget(self) -> None:
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({0: 0})

    def _closed(self, places: dict[int, int]) -> frozenset:
        """Adds the places reached by skipping letters of terms; keeps the fewest edits of each node."""
        found, waiting = {}, list(places.items())
        while waiting:
            node, edits = waiting.pop()
            if edits <= self.room[node] and edits < found.get(node, edits + 1):
                found[node] = edits
                waiting += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(found.items())

    def _move(self, state: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}
        for node, edits in state:
            steps = [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for place, cost in [(node, edits + 1), *steps]:
                after[place] = min(cost, after.get(place, cost))
        return self._closed(after)

    def find(self, word: str) -> tuple[str, int] | None:
        """The term nearest to the word and its edits, or None; of equally near terms the first by name."""
        state = self.start
        for letter in word:
            after = self.moves.get((state, letter))
            if after is None:
                if len(self.moves) >= KEPT_STATES:
                    self._forget()
                after = self.moves[state, letter] = self._move(state, letter)
            if not after:
                return None
            state = after
        ends = [(edits, self.term[node]) for node, edits in state if self.term[node] is not None and edits <= edits_allowed(self.term[node])]
        return min(ends)[::-1] if ends else None
