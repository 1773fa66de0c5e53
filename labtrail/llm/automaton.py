"""Levenshtein automata of a whole lexicon, intersected with its trie, as one table.

The table answers, for any number of words at once, which lexicon term each word
spells with how many edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Code points below this are looked up in tables; later ones count as separators.
PLANE = 0x10000
NO_HIT = 1 << 30
# Terms of one automaton: its states grow faster than its terms.
TOGETHER = 200


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or a stem that words start with."""

    text: str
    stem: bool = False

    @property
    def max_edits(self) -> int:
        """Short terms must be spelled right; longer ones may have one or two wrong letters."""
        return 0 if len(self.text) < 5 else 1 if len(self.text) < 9 or self.stem else 2


class LexiconAutomaton:
    """Deterministic automaton over ``terms``; ``match`` runs it over the words of a text.

    A state is a set of (trie node, edits so far).  Its row in ``moves`` gives the
    next state for each letter of the lexicon and for any other letter; state 0 is
    dead.  ``word_hit`` and ``stem_hit`` hold edits * len(terms) + term of the best
    term that a word ending in the state, or going on from it, spells.
    """

    def __init__(self, terms: list[Term]):
        self.terms = terms
        letters = sorted({c for t in terms for c in t.text if ord(c) < PLANE})
        self.letter = np.zeros(PLANE, np.uint16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self._trie(terms)
        rows: list[list[int]] = [[0] * (len(letters) + 1)]
        states: dict[frozenset, int] = {frozenset(): 0}
        todo = [self._with_deletions({0: 0})]
        states[frozenset(todo[0].items())] = 1
        self.word_hit, self.stem_hit = [NO_HIT], [NO_HIT]
        while todo:
            later = []
            for state in todo:
                for hits, ends in ((self.word_hit, self.words), (self.stem_hit, self.stems)):
                    found = [e * len(terms) + t for n, e in state.items() for t in ends[n] if e <= terms[t].max_edits]
                    hits.append(min(found, default=NO_HIT))
                row = []
                for letter in [None, *letters]:
                    after = self._step(state, letter)
                    key = frozenset(after.items())
                    if key not in states:
                        states[key] = len(states)
                        later.append(after)
                    row.append(states[key])
                rows.append(row)
            todo = later
        self.moves = np.array(rows, np.int32)
        self.word_hit, self.stem_hit = np.array(self.word_hit), np.array(self.stem_hit)
        del self.children, self.words, self.stems, self.bound

    def _trie(self, terms: list[Term]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.words: list[list[int]] = [[]]
        self.stems: list[list[int]] = [[]]
        self.bound = [0]  # most edits that any term below the node allows
        for k, term in enumerate(terms):
            node = 0
            self.bound[0] = max(self.bound[0], term.max_edits)
            for c in term.text:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.words.append([])
                    self.stems.append([])
                    self.bound.append(0)
                node = self.children[node][c]
                self.bound[node] = max(self.bound[node], term.max_edits)
            (self.stems if term.stem else self.words)[node].append(k)

    def _with_deletions(self, state: dict[int, int]) -> dict[int, int]:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(state.items())
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.bound[child] and edits + 1 < state.get(child, 99):
                    state[child] = edits + 1
                    todo.append((child, edits + 1))
        return state

    def _step(self, state: dict[int, int], letter: str | None) -> dict[int, int]:
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.bound[node] and edits < after.get(node, 99):
                after[node] = edits

        for node, edits in state.items():
            reach(node, edits + 1)  # an extra letter
            for c, child in self.children[node].items():
                reach(child, edits + (c != letter))
        return self._with_deletions(after)

    def match(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, term and edits of every word of ``text`` (in lower case) that spells a term."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.where(codes < PLANE, codes, 0)
        inside = np.concatenate(([False], WORD_CHARACTER[codes], [False]))
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edge[::2], edge[1::2]
        letters = self.letter[codes]
        alive, at = np.arange(len(start)), start.copy()
        state = np.ones(len(start), np.int32)
        best = np.full(len(start), NO_HIT)
        while len(alive):
            state = self.moves[state, letters[at]]
            at = at + 1
            over = at == end[alive]
            best[alive] = np.minimum(best[alive], np.minimum(self.stem_hit[state], np.where(over, self.word_hit[state], NO_HIT)))
            going = (state != 0) & ~over
            alive, at, state = alive[going], at[going], state[going]
        hit = np.flatnonzero(best < NO_HIT)
        return start[hit], best[hit] % len(self.terms), best[hit] // len(self.terms)


class Lexicon:
    """``terms`` of any number, matched by one automaton for each group of them."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.automata = [LexiconAutomaton(terms[k : k + TOGETHER]) for k in range(0, len(terms), TOGETHER)]

    def match(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, term and edits of every word of ``text`` (in lower case) that spells a term."""
        found = [a.match(text) for a in self.automata]
        if len(found) == 1:
            return found[0]
        start, edits = (np.concatenate([f[i] for f in found]) for i in (0, 2))
        term = np.concatenate([f[1] + k * TOGETHER for k, f in enumerate(found)])
        # Of the terms that a word spells, the one with the fewest edits, then the first.
        order = np.lexsort((term, edits, start))
        best = order[np.unique(start[order], return_index=True)[1]]
        return start[best], term[best], edits[best]


WORD_CHARACTER = np.array([chr(c).isalnum() for c in range(PLANE)])
