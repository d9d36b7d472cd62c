"""A word-level suffix automaton (Blumer et al., 1985) that tracks which substrings occur more than once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Parallel lists indexed by state: transitions, suffix link, longest substring length and a repeat flag."""

    edges: list[dict]
    links: list[int]
    lengths: list[int]
    repeats: list[bool]

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """For each word, yield the length of the longest substring ending there that is repeated in the passages."""
        edges, links, lengths, repeats = self
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length += state > 0
            if not repeats[state]:
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def repeated_windows(self, words: Iterable[bytes], width: int) -> list[list[int]]:
        """Return the maximal runs ``[first, stop)`` of positions where a repeated window of ``width`` words starts."""
        runs: list[list[int]] = []
        for start, match_length in enumerate(
            self.matching_statistics(words), 1 - width
        ):
            if match_length < width:
                continue
            if runs and runs[-1][1] == start:
                runs[-1][1] += 1
            else:
                runs.append([start, start + 1])
        return runs


def build_automaton(passages: Iterable[tuple[Sequence[bytes], int]]) -> SuffixAutomaton:
    """Build a suffix automaton from passages given as ``(words, occurrence count)`` pairs."""
    edges, links, lengths, repeats = automaton = SuffixAutomaton(
        [{}], [-1], [0], [True]
    )
    last = 0
    for separator, (words, count) in enumerate(passages):
        for word in (*words, separator):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            repeats.append(count > 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = edges[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = len(edges)
                edges.append(edges[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                repeats.append(True)
                links[target] = links[last] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = links[state]
            repeats[links[last]] = True
    return automaton
