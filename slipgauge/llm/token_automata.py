"""Compile marked-up templates into word-level automata and match them against batches of texts.

The markup follows the SPDX license templates:

- ``<<beginOptional>> ... <<endOptional>>`` encloses optional text, and can be nested;
- ``<<var;name="holder";words=1-8>>`` matches any one to eight words;
- ``<<var;name="spelling";match="license|licence">>`` matches one of the listed phrases.

All other words are required. Case and punctuation are ignored in both templates and texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from slipgauge.errors import ParameterError
from slipgauge.llm.support.expressions import NON_ALPHANUMERIC

# Labels for wildcard (any word) and epsilon (no word) transitions. Word ids start at 0.
_ANY, _NOTHING = -1, -2

_WORD_PATTERN = re.compile(f"[^{NON_ALPHANUMERIC}]+".encode())
_TAG_PATTERN = re.compile("<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(
    r'var;\s*name="[^"]*";\s*(?:words=(?P<least>\d+)-(?P<most>\d+)|match="(?P<phrases>[^"]*)")'
)


class Automaton(NamedTuple):
    """An acyclic NFA. Every edge leads to a higher-numbered state, and the last state is the accepting state."""

    # Adjacency list: the (label, target) pairs of each state's outgoing edges.
    edges: list[list[tuple[int, int]]]

    def first_labels(self) -> set[int | None]:
        """Return the labels that can start a match, including None if the match can be empty."""
        reachable, labels = {0}, set()
        for state, edges in enumerate(self.edges):
            if state in reachable:
                reachable.update(target for label, target in edges if label == _NOTHING)
                labels.update(
                    [label for label, _ in edges if label != _NOTHING]
                    if edges
                    else [None]
                )
        return labels

    def matches(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of every accepted span of ``words`` that begins at one of ``starts``.

        Each state is visited once, in topological order, and all partial matches that reach it are processed together.
        """
        pending = defaultdict(list, {0: [starts << 32 | starts]})
        while pending:
            state = min(pending)
            incoming = pending.pop(state)
            partial_matches = (
                np.unique(np.concatenate(incoming))
                if len(incoming) > 1
                else incoming[0]
            )
            positions = partial_matches & 0xFFFFFFFF
            if not self.edges[state]:
                return partial_matches >> 32, positions
            in_bounds = positions < len(words)
            for label, target in self.edges[state]:
                advanced = (
                    partial_matches
                    if label == _NOTHING
                    else partial_matches[in_bounds] + 1
                )
                advanced = (
                    advanced
                    if label < 0
                    else advanced[words[positions[in_bounds]] == label]
                )
                if len(advanced):
                    pending[target].append(advanced)
        return starts[:0], starts[:0]


def compile_template(markup: str, vocabulary: dict[bytes, int]) -> Automaton:
    """Compile a template into an automaton. Word ids come from ``vocabulary``; new words are added to it in place."""
    builder = _AutomatonBuilder(vocabulary)
    optional_starts = []
    for index, part in enumerate(_TAG_PATTERN.split(markup)):
        if index % 2 == 0:
            builder.add_words(part)
        elif part == "beginOptional":
            optional_starts.append(builder.last)
        elif part == "endOptional" and optional_starts:
            builder.skip_from([optional_starts.pop()])
        elif not (variable := _VARIABLE_PATTERN.fullmatch(part)):
            raise ParameterError(f"<<{part}>> is not valid at this place in a template")
        elif variable["phrases"] is not None:
            builder.add_choice(variable["phrases"].split("|"))
        else:
            builder.add_any_words(int(variable["least"]), int(variable["most"]))
    if optional_starts:
        raise ParameterError("an optional region of a template is never closed")
    automaton = Automaton(builder.edges)
    if automaton.first_labels() & {None, _ANY}:
        raise ParameterError(
            "a template needs mandatory wording, and cannot begin with arbitrary words"
        )
    return automaton


class _AutomatonBuilder:
    """Build an automaton incrementally by appending states."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.edges: list[list[tuple[int, int]]] = [[]]
        self._vocabulary = vocabulary

    @property
    def last(self) -> int:
        return len(self.edges) - 1

    def add_words(self, text: str) -> None:
        for word in _WORD_PATTERN.findall(text.encode().lower()):
            self._add_state(
                self.last, self._vocabulary.setdefault(word, len(self._vocabulary))
            )

    def add_any_words(self, min_words: int, max_words: int) -> None:
        if min_words > max_words:
            raise ParameterError(
                f"no number of words is from {min_words} to {max_words}"
            )
        first_exit_state = self.last + min_words
        for _ in range(max_words):
            self._add_state(self.last, _ANY)
        self.skip_from(list(range(first_exit_state, self.last)))

    def add_choice(self, phrases: list[str]) -> None:
        branch_state, end_states = self.last, []
        for phrase in phrases:
            self._add_state(branch_state, _NOTHING)
            self.add_words(phrase)
            end_states.append(self.last)
        self.skip_from(end_states)

    def skip_from(self, states: list[int]) -> None:
        for state in set(states) - {self.last}:
            self.edges[state].append((_NOTHING, self.last))

    def _add_state(self, source: int, label: int) -> None:
        self.edges.append([])
        self.edges[source].append((label, self.last))
