"""Split texts into pre-tokens for byte-level BPE without using a regex.

A pre-token is an English contraction ('s 't 're 've 'm 'll 'd); a run of letters, numbers or other
symbols, with an optional leading space; or a run of whitespace, with the last character before a
word split off.

A small finite-state machine finds the boundaries. Each character class defines a state transition
function. Function composition is associative, so a vectorized prefix scan computes the state at
every character without a per-character loop.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import unpack

# Character classes. The last four require lookahead: a space or other whitespace directly before
# a word, and an apostrophe before a one- or two-letter contraction suffix.
LETTER, NUMBER, SIGN, SPACE, LAST_BLANK, LAST_SPACE, SHORT_QUOTE, LONG_QUOTE = range(8)
N_CLASSES = 8
# States: between pre-tokens, inside a run of one class, after a leading space, or inside a
# contraction with one or two letters remaining.
(
    BETWEEN,
    IN_LETTERS,
    IN_NUMBERS,
    IN_SIGNS,
    IN_SPACES,
    AFTER_BLANK,
    LACKS_ONE,
    LACKS_TWO,
) = range(8)
N_STATES = 8

# Suffixes that form a pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Control characters that Arrow treats as whitespace but Unicode's White_Space property excludes.
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a character of this class starts a pre-token."""
    if char_class == LETTER and state in (LACKS_ONE, LACKS_TWO):
        return (BETWEEN if state == LACKS_ONE else LACKS_ONE), False
    if char_class in (SHORT_QUOTE, LONG_QUOTE) and state not in (IN_SIGNS, AFTER_BLANK):
        return (LACKS_ONE if char_class == SHORT_QUOTE else LACKS_TWO), True
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (AFTER_BLANK if char_class == LAST_BLANK else BETWEEN), True
    if char_class == SPACE:
        return IN_SPACES, state != IN_SPACES
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char_class, IN_SIGNS)
    return next_state, state not in (next_state, AFTER_BLANK)


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def _codepoint_classes() -> np.ndarray:
    """Classify every code point as a letter, number, whitespace or other symbol."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    codepoints[0xD800:0xE000] = 0
    encoded = codepoints.tobytes().decode("utf-32-le").encode()
    offsets = _character_starts(np.frombuffer(encoded, np.uint8))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    characters = pa.Array.from_buffers(pa.large_string(), len(codepoints), buffers)
    classes = np.full(len(codepoints), SIGN, np.uint8)
    predicates = {
        NUMBER: pc.utf8_is_numeric,
        LETTER: pc.utf8_is_alpha,
        SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_SEPARATOR_CONTROLS] = SIGN
    return classes


class Pretokenizer:
    """Find pre-token boundaries using precomputed transition tables and a prefix scan."""

    def __init__(self):
        transition_table = [
            [_transition(state, char_class) for state in range(N_STATES)]
            for char_class in range(N_CLASSES)
        ]
        transitions = [tuple(state for state, _ in row) for row in transition_table]
        # Composition yields only a few dozen functions. Constant functions use their state's id.
        functions = [(state,) * N_STATES for state in range(N_STATES)] + [
            tuple(range(N_STATES))
        ]
        for first in functions:
            composed = dict.fromkeys(
                tuple(transition[state] for state in first)
                for transition in transitions
            )
            functions.extend(
                function for function in composed if function not in functions
            )
        function_ids = {function: index for index, function in enumerate(functions)}

        self._classes = _codepoint_classes()
        self._starts_slice = np.array(
            [[is_start for _, is_start in row] for row in transition_table]
        )
        self._function_of = np.array(
            [function_ids[transition] for transition in transitions], np.uint16
        )
        self._composed = np.array(
            [
                [function_ids[tuple(second[s] for s in first)] for second in functions]
                for first in functions
            ],
            np.uint16,
        )

    def cuts(self, texts: pa.Array) -> np.ndarray:
        """Return each pre-token's byte offset in the concatenated texts, plus the end offset."""
        data, text_bounds = unpack(texts)
        offsets = _character_starts(data)
        codepoints = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        bounds = np.unique(np.searchsorted(offsets, text_bounds))
        classes = self._classify(codepoints, bounds)
        previous_states = np.roll(self._scan(classes, bounds[:-1]), 1)
        previous_states[bounds[:-1]] = BETWEEN
        is_start = self._starts_slice.take(classes * N_STATES + previous_states)
        return offsets.compress(np.append(is_start, True))

    def _classify(self, codepoints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the class of each character. Lookahead never crosses a text boundary."""
        classes = self._classes.take(codepoints)
        is_space = classes == SPACE
        precedes_word = is_space & ~np.roll(is_space, -1)
        precedes_word[bounds[1:] - 1] = False
        last_spaces = np.flatnonzero(precedes_word)
        classes[last_spaces] = np.where(
            codepoints[last_spaces] == ord(" "), LAST_BLANK, LAST_SPACE
        )

        apostrophes = np.flatnonzero(codepoints == ord("'"))
        n_following = (
            bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes - 1
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[n_following >= len(suffix)]
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[codepoints[matches + offset] == ord(letter)]
            classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        return classes

    def _scan(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a stride-doubling prefix scan.

        Constant functions do not depend on earlier input, so the scan stops once all are constant.
        """
        functions = self._function_of.take(classes)
        functions[text_starts] = self._composed[BETWEEN, functions[text_starts]]
        stride = 1
        while functions.max(initial=0) >= N_STATES:
            pair_indices = (
                functions[:-stride] * len(self._composed) + functions[stride:]
            )
            functions[stride:] = self._composed.take(pair_indices)
            stride *= 2
        return functions
