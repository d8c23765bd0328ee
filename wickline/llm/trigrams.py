"""Trigrams that a text must hold before a regular expression can match it.

A pattern's parse tree gives a Boolean query over trigrams: a sequence needs
all of its parts, a choice needs one of its branches. Case is folded for ASCII
letters, so one index serves patterns that ignore case and those that don't.
"""

from __future__ import annotations

import itertools
import re
from re import _constants as codes
from re import _parser as parser

#: A query is None (no trigram is needed), a trigram, or ("and" | "or", queries).
Query = None | str | tuple

#: A part that can be more strings than this counts as unknown text.
MOST_STRINGS = 64


def fold(text: str) -> str:
    """The text with A to Z in lower case and all else as it was."""
    return text.lower() if text.isascii() else text.translate(_FOLD)


_FOLD = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _all(queries: list[Query]) -> Query:
    queries = list(dict.fromkeys(q for q in queries if q is not None))
    return ("and", tuple(queries)) if len(queries) > 1 else queries[0] if queries else None


def _any(queries: list[Query]) -> Query:
    if not queries or None in queries:
        return None
    queries = list(dict.fromkeys(queries))
    return ("or", tuple(queries)) if len(queries) > 1 else queries[0]


def _needs(strings: set[str]) -> Query:
    """What a text needs if it holds at least one of the strings."""
    needs = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    # A string that needs all that another one needs, and more, adds nothing to the choice.
    needs = {n for n in needs if not any(other < n for other in needs)}
    return _any([_all(sorted(n)) for n in sorted(needs, key=sorted)])


def _class_strings(items: list) -> set[str] | None:
    found: set[str] = set()
    for kind, value in items:
        if kind is codes.LITERAL:
            found.add(fold(chr(value)))
        elif kind is codes.RANGE and value[1] - value[0] < MOST_STRINGS:
            found |= {fold(chr(c)) for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found


def _read(tree) -> tuple[set[str] | None, Query]:
    """All strings a part can be, if they are few, and the trigrams that it needs."""
    run: set[str] | None = {""}
    needed: list[Query] = []
    whole = True
    for kind, value in tree:
        strings, query = None, None
        if kind is codes.LITERAL:
            strings = {fold(chr(value))}
        elif kind is codes.IN:
            strings = _class_strings(value)
        elif kind is codes.SUBPATTERN:
            strings, query = _read(value[3])
        elif kind is codes.BRANCH:
            branches = [_read(branch) for branch in value[1]]
            if all(s is not None for s, _ in branches):
                strings = set().union(*(s for s, _ in branches))
            query = _any([_needs(s) if s is not None else q for s, q in branches])
        elif kind in (codes.MAX_REPEAT, codes.MIN_REPEAT):
            least, most, inner = value
            strings, query = _read(inner)
            if strings is not None and most != codes.MAXREPEAT and most <= 3 and len(strings) ** most <= MOST_STRINGS:
                strings = {"".join(s) for n in range(least, most + 1) for s in itertools.product(strings, repeat=n)}
            else:
                query = (query if strings is None else _needs(strings)) if least else None
                strings = None
        elif kind is codes.AT:
            strings = {""}
        if strings is not None and len(strings) * len(run) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        # Unknown text follows: what the known run needs is settled here.
        whole = False
        needed += [_needs(run), query if strings is None else _needs(strings)]
        run = {""}
    return (run, None) if whole else (None, _all([*needed, _needs(run)]))


def trigram_query(pattern: str) -> Query:
    """The trigrams that every text with a match must hold; None if there are none."""
    strings, query = _read(parser.parse(pattern, re.ASCII))
    return _needs(strings) if strings is not None else query


def trigrams(query: Query) -> set[str]:
    """The trigrams that a query looks up."""
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


class TrigramIndex:
    """An inverted index of some texts: for each trigram a bit set of the texts that hold it."""

    def __init__(self, texts: list[str], wanted: set[str]):
        self._all = (1 << len(texts)) - 1
        folded = [fold(text) for text in texts]
        self._postings = {
            t: int("".join(["1" if t in text else "0" for text in reversed(folded)]) or "0", 2) for t in wanted
        }

    def candidates(self, query: Query) -> int:
        """The bit set of texts that satisfy the query; all of them if it needs no trigram."""
        if query is None:
            return self._all
        if isinstance(query, str):
            return self._postings[query]
        kind, parts = query
        found = self.candidates(parts[0])
        for part in parts[1:]:
            found = found & self.candidates(part) if kind == "and" else found | self.candidates(part)
        return found
