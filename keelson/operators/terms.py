"""Where the terms of a lexicon occur in texts.

All terms go into one automaton, so a text is read once however many terms
there are. Terms may belong to groups, such as languages: a text is then
searched for the terms of its own group only.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = "array<struct<term: string, starts: array<int>, whole: boolean>>"
_PLACES = pa.list_(pa.struct([("term", pa.string()), ("starts", pa.list_(pa.int32())), ("whole", pa.bool_())]))

#: Terms sent to the workers at once; a larger lexicon is searched for in several such parts.
TERMS_AT_ONCE = 100_000


@lru_cache(maxsize=16)
def _automata(shared: Broadcast) -> dict[str, ahocorasick.Automaton]:
    found: dict[str, ahocorasick.Automaton] = {}
    for group, term in shared.value:
        found.setdefault(group, ahocorasick.Automaton()).add_word(term, term)
    for automaton in found.values():
        automaton.make_automaton()
    return found


def _in_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalnum() or text[at] == "_")


def _search(automaton: ahocorasick.Automaton, text: str, overlapping: bool) -> list[dict]:
    found: dict[str, dict] = {}
    for last, term in automaton.iter(text):
        start = last + 1 - len(term)
        own = found.setdefault(term, {"term": term, "starts": [], "whole": False})
        if overlapping or not own["starts"] or start >= own["starts"][-1] + len(term):
            own["starts"].append(start)
        own["whole"] = own["whole"] or not (_in_word(text, start - 1) or _in_word(text, last + 1))
    return list(found.values())


class TermFinder:
    """Finds the distinct terms of a lexicon in texts, case and white space included.

    ``terms`` has a column ``term`` and, where texts are searched for some
    terms only, one that names their ``group``. Null and empty terms are
    left out.
    """

    def __init__(self, terms: DataFrame, group: str | None = None):
        own = F.col(group).cast("string") if group else F.lit("")
        rows = terms.select(own.alias("group"), "term").where("group is not null and term != ''").distinct().toLocalIterator()
        context = terms.sparkSession.sparkContext
        self.parts = []
        while part := [tuple(row) for row in islice(rows, TERMS_AT_ONCE)]:
            self.parts.append(context.broadcast(part))

    def places(self, text: str | Column, group: str | Column | None = None, overlapping: bool = False) -> Column:
        """Each term that occurs in ``text``: where it starts, counted from 0, and whether it stands there as a whole word.

        A whole word has no letter, digit or underscore beside it in at least
        one place. Places of one term do not overlap, the first ones being
        taken, unless ``overlapping`` asks for all. Places of different terms
        may. A null text, or one of an unknown group, has none.
        """
        def column(shared: Broadcast) -> Column:
            @F.arrow_udf(PLACES)
            def search(texts: pa.Array, groups: pa.Array) -> pa.Array:
                automata = _automata(shared)
                pairs = zip(texts.to_pylist(), groups.to_pylist())
                return pa.array([_search(automata[g], t, overlapping) if t and g in automata else [] for t, g in pairs], _PLACES)

            return search(text, F.lit("") if group is None else group)

        return F.concat(F.array().cast(PLACES), *map(column, self.parts))

    def terms(self, text: str | Column, group: str | Column | None = None) -> Column:
        """The terms that occur in ``text``."""
        return F.transform(self.places(text, group), lambda place: place["term"])

    def count(self, text: str | Column, group: str | Column | None = None) -> Column:
        """The number of places of all terms in ``text``."""
        return total_places(self.places(text, group))


def total_places(places: Column) -> Column:
    return F.aggregate(places, F.lit(0), lambda n, place: n + F.size(place["starts"]))
