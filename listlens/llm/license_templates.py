"""Licence templates: wording, optional parts and replaceable parts, as token automata.

A template is text with markup: `[[ ... ]]` encloses words that may be left out, and
`{{name:n}}` stands for up to n words of any kind (an owner, a year, a version). Every
other word is mandatory and must follow in this order. Words are compared as runs of
letters, digits and characters beyond ASCII, with A-Z taken as a-z.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [[1]] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [[2]] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ADVERTISING = """
[[3]] All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by {{organisation:20}}.
"""
_BSD_ENDORSEMENT = """
[[3]] [[4]] Neither the name of {{owner:15}} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY {{owner:15}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
{{owner:15}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC = """
Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND {{owner:15}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{owner:15}} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files [[(the "Software")]], to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice [[(including the next paragraph)]] shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
{{owner:15}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

#: Label and template of each recognised licence text or notice. A licence text counts with
#: its whole mandatory wording only, as one changed condition makes another licence of it.
TEMPLATES = [
    ("all-rights-reserved", "[[Copyright [[c]] {{years and owner:12}}]] All rights reserved"),
    ("apache-2.0", "Licensed under the Apache License [[,]] Version 2.0 [[(the License)]]"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("bsd-4-clause", _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("cc-by-4.0", "Licensed under [[a]] [[the]] [[Creative Commons]] [[CC]] [[Attribution]] BY 4.0 [[International]]"),
    ("cc-by-4.0", "Licensed under [[a]] [[the]] Creative Commons Attribution 4.0 International [[License]]"),
    ("cc-by-nc-4.0", "Licensed under [[a]] [[the]] [[Creative Commons]] [[CC]] BY-NC 4.0 [[International]]"),
    ("cc-by-nc-nd-4.0", "Licensed under [[a]] [[the]] [[Creative Commons]] [[CC]] BY-NC-ND 4.0 [[International]]"),
    ("cc-by-nc-sa-4.0", "Licensed under [[a]] [[the]] [[Creative Commons]] [[CC]] BY-NC-SA 4.0 [[International]]"),
    ("cc-by-nd-4.0", "Licensed under [[a]] [[the]] [[Creative Commons]] [[CC]] BY-ND 4.0 [[International]]"),
    ("cc-by-sa-4.0", "Licensed under [[a]] [[the]] [[Creative Commons]] [[CC]] BY-SA 4.0 [[International]]"),
    ("gpl-2.0", "licensed under the [[terms of the]] GNU General Public License [[,]] [[as published by the Free Software Foundation]] [[,]] version 2"),
    ("gpl-3.0", "licensed under the [[terms of the]] GNU General Public License [[,]] [[as published by the Free Software Foundation]] [[,]] version 3"),
    ("isc", _ISC),
    ("mit", _MIT),
    ("mit", "Licensed under the MIT License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License [[,]] v. 2.0"),
]

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"(\[\[)|(\]\])|\{\{[^:}]*:(\d+)\}\}")


@dataclass(frozen=True)
class Automaton:
    """A template as states 0 to final, read word by word.

    moves: per state, the state that each word leads to; skips: per state, those that it
    also stands for, as what lies between is optional; open_states: states that any
    word leads on from.
    """

    label: str
    moves: tuple[tuple[str, int] | None, ...]
    skips: tuple[tuple[int, ...], ...]
    open_states: frozenset[int]
    n_mandatory: int

    @property
    def final(self) -> int:
        return len(self.moves)

    def _closure(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            state = waiting.pop()
            if state < self.final:
                new = [s for s in self.skips[state] if s not in states]
                states.update(new)
                waiting += new
        return states

    def first_words(self) -> set[str]:
        """Words that a match can start with; a replaceable part never starts one."""
        return {self.moves[s][0] for s in self._closure({0}) if s < self.final and self.moves[s]}

    def longest_match(self, words: list[str]) -> int:
        """How many words from the first on the longest match takes; 0 without a match."""
        states, longest = self._closure({0}), 0
        for taken, word in enumerate(words, 1):
            states = self._closure({
                s + 1 for s in states if s < self.final and (s in self.open_states or self.moves[s] and self.moves[s][0] == word)})
            if self.final in states:
                longest = taken
            if not states - {self.final}:
                break
        return longest


def compile_template(label: str, template: str) -> Automaton:
    """Read a template's markup. Raises ValueError if a bracket has no partner."""
    moves: list[tuple[str, int] | None] = []
    skips: list[list[int]] = [[]]
    openings, open_states, mandatory, at = [], set(), 0, 0

    def add(move: tuple[str, int] | None) -> None:
        moves.append(move)
        skips.append([])

    for mark in [*_MARKUP.finditer(template), None]:
        for word in WORD.findall(template[at : mark.start() if mark else None].lower()):
            add((word, len(moves) + 1))
            mandatory += not openings
        if mark is None:
            break
        at = mark.end()
        if mark[1]:
            openings.append(len(moves))
        elif mark[2]:
            if not openings:
                raise ValueError(f"{label}: ']]' without '[['")
            skips[openings.pop()].append(len(moves))
        else:
            start = len(moves)
            for _ in range(int(mark[3])):
                open_states.add(len(moves))
                add(None)
            for state in range(start, len(moves)):
                skips[state].append(len(moves))
    if openings:
        raise ValueError(f"{label}: '[[' without ']]'")
    if not mandatory:
        raise ValueError(f"{label}: no mandatory word")
    return Automaton(label, tuple(moves), tuple(map(tuple, skips)), frozenset(open_states), mandatory)
