"""Finding terms of a lexicon in words, misspelled ones included."""

from __future__ import annotations

FUZZY_LENGTH = 5


class Lexicon:
    """A trie of terms, searched with a Levenshtein automaton.

    A term ending in ``*`` matches every word that begins with it. Others match the word
    itself or, from ``FUZZY_LENGTH`` letters on, a word one edit away. The automaton runs
    over the trie, so one walk along the word's letters tries all terms at once. Its
    states, sets of (trie node, edits), are made when first needed and then reused.
    """

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # 1: a term, 2: a term that may be misspelled, 4: the begin of words
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.ends.append(0)
            self.ends[node] |= 4 if term.endswith("*") else 2 if len(term) >= FUZZY_LENGTH else 1
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.kinds: list[str] = []
        self.start = self._state({(0, 0)})

    def _state(self, items: set[tuple[int, int]]) -> int:
        items = items | {(child, 1) for node, edits in items if not edits for child in self.children[node].values()}
        key = frozenset(x for x in items if x[1] == 0 or (x[0], 0) not in items)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            exact = any(edits == 0 and self.ends[node] & 3 for node, edits in key)
            fuzzy = any(edits == 1 and self.ends[node] & 2 for node, edits in key)
            stem = any(edits == 0 and self.ends[node] & 4 for node, edits in key)
            self.kinds.append("stem" if stem else "exact" if exact else "fuzzy" if fuzzy else "")
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        following = set()
        for node, edits in self.states[state]:
            children = self.children[node]
            if letter in children:
                following.add((children[letter], edits))
            if not edits:
                following.add((node, 1))
                following.update((child, 1) for child in children.values())
        self.steps[state][letter] = found = self._state(following) if following else -1
        return found

    def match(self, word: str) -> str:
        """``exact``, ``fuzzy`` or, if no term fits, an empty string."""
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return ""
            if self.kinds[state] == "stem":
                return "exact"
        return self.kinds[state]
