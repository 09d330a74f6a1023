r"""Vectorized pre-tokenization: split text into the slices within which byte-level BPE applies merges.

The slices are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes any lookahead the regex needs. Each class defines a
transition function of a small finite automaton. Function composition is associative, so a parallel prefix scan computes
the state at every position at once. The state and the next character class determine whether a new slice starts.
"""

from __future__ import annotations

import functools
from itertools import product

import numpy as np
import pyarrow.compute as pc

from emberledger.llm.batches import all_characters, code_point_offsets, to_code_points

# Unicode's White_Space property.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Suffixes that form a separate slice together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Whitespace directly before non-whitespace is LEADING_SPACE if it is U+0020 and LAST_BLANK otherwise. An apostrophe
# before a one- or two-letter contraction suffix is APOSTROPHE_1 or APOSTROPHE_2, respectively.
CHAR_CLASSES = (
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LEADING_SPACE,
    LAST_BLANK,
    APOSTROPHE_1,
    APOSTROPHE_2,
) = range(8)
STATES = (
    BETWEEN,
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    OWES_1,
    OWES_2,
) = range(8)


def find_slice_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the slice boundaries in concatenated UTF-8 texts. No slice spans two texts."""
    if not len(data):
        return np.zeros(1, np.int64)
    char_offsets = code_point_offsets(data)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    classes = _classify(to_code_points(str(data, "utf-8")), is_text_start)
    return char_offsets[
        np.flatnonzero(
            np.append(_get_automaton().slice_starts(classes, is_text_start[:-1]), True)
        )
    ]


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of ``char_class``, and whether that code point starts a slice."""
    if char_class == LETTER and state in (OWES_1, OWES_2):
        return (BETWEEN if state == OWES_1 else OWES_1), False
    if char_class in (APOSTROPHE_1, APOSTROPHE_2) and state not in (
        IN_OTHERS,
        AFTER_SPACE,
    ):
        return (OWES_1 if char_class == APOSTROPHE_1 else OWES_2), True
    if char_class in (LEADING_SPACE, LAST_BLANK):
        return (AFTER_SPACE if char_class == LEADING_SPACE else BETWEEN), True
    if char_class == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char_class, IN_OTHERS)
    return next_state, state not in (next_state, AFTER_SPACE)


class _Automaton:
    """An index of the transition functions of all character class sequences, with their composition table.

    Constant functions come first, so that each one's index equals its target state.
    """

    def __init__(self) -> None:
        class_functions = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CHAR_CLASSES
        ]
        functions = list(
            dict.fromkeys(
                [(state,) * len(STATES) for state in STATES] + class_functions
            )
        )
        for current in functions:
            functions.extend(
                {self._then(current, following) for following in class_functions}
                - set(functions)
            )
        self.size = len(functions)
        self.of_class = np.array(
            [functions.index(function) for function in class_functions], np.uint16
        )
        pairs = product(functions, functions)
        self.composed = np.array(
            [functions.index(self._then(*pair)) for pair in pairs], np.uint16
        )
        self.first_state = np.array(
            [function[BETWEEN] for function in class_functions], np.uint16
        )
        self.cuts = np.array(
            [
                _transition(state, char_class)[1]
                for state, char_class in product(STATES, CHAR_CLASSES)
            ]
        )

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def slice_starts(
        self, classes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        prefix = self.of_class.take(classes)
        prefix[is_text_start] = self.first_state[classes[is_text_start]]
        stride = 1
        # Earlier input cannot affect a constant function, so the scan stops once every prefix is constant.
        while prefix.max() >= len(STATES):
            prefix[stride:] = self.composed.take(
                prefix[:-stride] * self.size + prefix[stride:]
            )
            stride *= 2
        return is_text_start | np.append(
            True, self.cuts.take(prefix[:-1] * len(CHAR_CLASSES) + classes[1:])
        )


_get_automaton = functools.cache(_Automaton)


@functools.cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    masks = [
        np.array(pc.utf8_is_alpha(characters)),
        np.array(pc.utf8_is_alnum(characters)),
    ]
    table = np.select(masks, [LETTER, NUMBER], OTHER).astype(np.uint8)
    table[WHITESPACE_CODE_POINTS] = BLANK
    return table


def _classify(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return each code point's class. ``is_text_start`` needs an extra trailing True to mark the end of the data."""
    classes = _build_char_class_table().take(code_points)
    is_whitespace = classes == BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LEADING_SPACE, LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2
    return classes
