"""Compiles license templates into word-level automata.

Templates use the markup of the SPDX license list. Matching ignores case, punctuation and line breaks.

``<<beginOptional>> ... <<endOptional>>``
    Text that may be omitted as a whole. Optional regions may be nested.
``<<var;name="holder";match=".{0,200}">>``
    Replaceable text. A pattern such as ``software|program`` lists the allowed alternatives. Any other pattern is a
    wildcard: ``.{m,n}`` matches up to as many words as could fit in ``n`` characters, and at least one unless ``m``
    is 0; ``.+`` matches up to 60 words.

All other text is required and must match word for word.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from tollmark.llm.support.words import ALPHANUMERIC_TRANSLATION, split_words

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE = re.compile(r'match="(.*)"', re.DOTALL)
_CHOICES = re.compile(r"[\w\s|,'/-]+")
_LENGTH_RANGE = re.compile(r"\.\{(\d+),(\d+)\}")
_DEFAULT_MAX_WORDS = 60
_ANY_WORD = b""


class Automaton:
    """A nondeterministic finite automaton (NFA) that matches a template from its first required word to its last.

    Leading and trailing optional text does not affect whether a document contains the license.
    """

    def __init__(self, template: str):
        self.opening: list[bytes] = []
        self._moves: list[dict[bytes, set[int]]] = [defaultdict(set)]
        # Track the states reachable after the part of the template parsed so far.
        states, optional_stack = {0}, []
        parts = [*_MARKUP.split(template), None, None]
        for text, tag, attributes in zip(
            parts[::3], parts[1::3], parts[2::3], strict=True
        ):
            words = split_words(text.encode(), ALPHANUMERIC_TRANSLATION)
            if not self.opening and not optional_stack:
                self.opening = words
            if self.opening:
                states = self._add_words(states, words)
            if tag == "beginOptional":
                optional_stack.append(states)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError(
                        "The template ends an optional region that it did not begin."
                    )
                states = states | optional_stack.pop()
            elif tag == "var" and self.opening:
                states = self._add_replaceable(states, attributes)
        if optional_stack or not self.opening:
            raise ValueError(
                "A template needs mandatory wording and must end its optional regions."
            )
        self._accepting = states

    def match(self, words: Iterable[bytes]) -> int:
        """Return the length of the shortest matching prefix of ``words``, or 0 if there is no match."""
        states = {0}
        for count, word in enumerate(words, 1):
            transitions = [self._moves[state] for state in states]
            states = {
                dst
                for edges in transitions
                for label in (word, _ANY_WORD)
                for dst in edges.get(label, ())
            }
            if not states.isdisjoint(self._accepting):
                return count
            if not states:
                break
        return 0

    def _add_words(self, states: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            next_state = len(self._moves)
            self._moves.append(defaultdict(set))
            for state in states:
                self._moves[state][word].add(next_state)
            states = {next_state}
        return states

    def _add_replaceable(self, states: set[int], attributes: str) -> set[int]:
        pattern = (
            attribute_match[1]
            if (attribute_match := _MATCH_ATTRIBUTE.search(attributes))
            else ".*"
        )
        if _CHOICES.fullmatch(pattern):
            choices = [
                split_words(choice.encode(), ALPHANUMERIC_TRANSLATION)
                for choice in pattern.split("|")
            ]
            return set().union(*[self._add_words(states, choice) for choice in choices])
        length_range = _LENGTH_RANGE.fullmatch(pattern)
        allows_empty = int(length_range[1]) == 0 if length_range else pattern != ".+"
        exit_states = set(states) if allows_empty else set()
        for _ in range(
            (int(length_range[2]) + 1) // 2 if length_range else _DEFAULT_MAX_WORDS
        ):
            states = self._add_words(states, [_ANY_WORD])
            exit_states |= states
        return exit_states
