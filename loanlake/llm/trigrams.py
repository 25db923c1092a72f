"""Build a trigram inverted index and translate regular expressions into Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are
case-insensitive, so one index serves all patterns. Queries may produce false positives, but never
false negatives.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.columns import let, sanitized_text

_MAX_EXACT_STRINGS = 16
_STRIP_BYTES = 1024
# Syntax such as nested classes and \v, which Python accepts but interprets differently from Spark.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(
    r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\\0|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of ``terms``, each a trigram or a subquery. An empty query matches any text."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a Boolean column that is true where an array of trigrams satisfies the query."""
        conditions = (
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, conditions)


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, frozenset().union(*(q.terms if q.needs_all else {q} for q in queries))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _query_from_strings(exact_strings: Iterable[str]) -> TrigramQuery:
    def require_all_trigrams(text: str) -> TrigramQuery:
        return TrigramQuery(
            True, frozenset(text[i : i + 3] for i in range(len(text) - 2))
        )

    return _any_of(map(require_all_trigrams, exact_strings))


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that all matches of ``pattern`` satisfy; ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    return known if isinstance(known, TrigramQuery) else _query_from_strings(known)


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a sequence of regex nodes matches, or a query if there are too many."""
    exact_strings, clauses = {""}, []
    for part in (part for node in nodes for part in _parts(*node)):
        if isinstance(part, TrigramQuery):
            clauses += [_query_from_strings(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            clauses.append(_query_from_strings(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of([*clauses, _query_from_strings(exact_strings)])
        if clauses
        else exact_strings
    )


def _parts(opcode, argument) -> list[set[str] | TrigramQuery]:
    match opcode.name:
        case "LITERAL":
            return [_expand_character_class([(opcode, argument)])]
        case "IN":
            return [_expand_character_class(argument)]
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return []
        case "SUBPATTERN":
            return [_analyze_sequence(argument[-1])]
        case "BRANCH":
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return [set().union(*branches)]
            return [_any_of(map(_as_query, branches))]
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            body_part = _analyze_sequence(body)
            if (min_repeats, max_repeats) == (0, 1) and isinstance(body_part, set):
                return [body_part | {""}]
            required = [body_part] * min(min_repeats, 3)
            return (
                required
                if min_repeats == max_repeats <= 3
                else [*required, MATCH_ALL, *required]
            )
    return [MATCH_ALL]


def _expand_character_class(members: Iterable[tuple]) -> set[str] | TrigramQuery:
    chars = set()
    for opcode, argument in members:
        if opcode.name not in ("LITERAL", "RANGE"):
            return MATCH_ALL
        low, high = argument if opcode.name == "RANGE" else (argument, argument)
        if high > 127:
            return MATCH_ALL
        chars |= {chr(code).lower() for code in range(low, high + 1)}
    return chars if len(chars) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return distinct (``trigram``, ``doc_id``) postings for the byte trigrams of lowercased texts.

    The result is lazy. Store it sorted by trigram to serve repeated searches. If it is queried
    directly, the search filter is pushed below the shuffle and only the requested posting lists
    are built.
    """

    def split_into_chunks(text: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(_STRIP_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(text, start, _STRIP_BYTES + 2)
        )

    # Slicing bytes takes constant time, whereas slicing characters would rescan the text each time.
    lowercase_bytes = F.lower(sanitized_text()).cast("binary")
    return (
        docs.select(
            "doc_id", F.explode(let(lowercase_bytes, split_into_chunks)).alias("strip")
        )
        .filter(F.length("strip") >= 3)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("strip") - 2)))
        .select(
            F.substring("strip", F.col("at"), 3).cast("string").alias("trigram"),
            "doc_id",
        )
        .distinct()
    )


def find_candidate_docs(
    index: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with those query names in ``satisfies``.

    A single aggregation computes the posting list intersections and unions for all queries. Texts
    that share an id, including null, have their trigrams merged, which can only add candidates.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    names = (
        F.when(query.holds(F.col("present")), name) for name, query in queries.items()
    )
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("present"))
        .select(
            "doc_id",
            F.array_compact(F.array(*names)).cast("array<string>").alias("satisfies"),
        )
        .filter(F.size("satisfies") > 0)
    )
