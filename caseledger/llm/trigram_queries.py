"""Compile regular expressions into Boolean trigram queries with no false negatives.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is
three bytes of ASCII-lowercased UTF-8, packed into an integer.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries. An empty conjunction matches every text."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset


Query = int | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query every matching text satisfies; :data:`MATCH_ALL` if no trigram is required."""
    return _as_query(
        _analyse_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else [q] for q in queries)
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(queries: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *(q.parts if isinstance(q, AnyOf) else [q] for q in queries)
    )
    if MATCH_ALL in flattened:
        return MATCH_ALL
    return next(iter(flattened)) if len(flattened) == 1 else AnyOf(flattened)


def _as_query(known: set[bytes] | Query) -> Query:
    """Convert a subpattern's set of exact strings to a query. Queries are returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3], "big") for i in range(len(text) - 2))
        for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple], flags: int) -> set[bytes] | Query:
    return _concatenate_parts(
        [_analyse_node(opcode, argument, flags) for opcode, argument in nodes]
    )


def _concatenate_parts(parts: list[set[bytes] | Query]) -> set[bytes] | Query:
    """Concatenate adjacent exact-string sets up to the size limit, falling back to an AND query."""
    conjuncts, exact_strings = [], {b""}
    for part in parts:
        if not isinstance(part, set):
            conjuncts += [exact_strings, part]
            exact_strings = {b""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_node(opcode: int, argument, flags: int) -> set[bytes] | Query:
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, argument)], flags)
    if opcode is syntax.IN:
        return _expand_character_class(argument, flags)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN:
        _, added_flags, removed_flags, nodes = argument
        inherited_flags = flags & ~re.ASCII if added_flags & re.UNICODE else flags
        return _analyse_sequence(
            nodes, (inherited_flags | added_flags) & ~removed_flags
        )
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(nodes, flags) for nodes in argument[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, nodes = argument
        body = _analyse_sequence(nodes, flags)
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
            return body | {b""}
        # Unrolling more than three repetitions yields no new trigrams.
        unroll_count = min(min_repeats, 3)
        return _concatenate_parts(
            [body] * unroll_count + [MATCH_ALL] * (max_repeats > unroll_count)
        )
    return MATCH_ALL


def _expand_character_class(items: list[tuple], flags: int) -> set[bytes] | Query:
    """Expand a small character class into exact strings, or fall back to :data:`MATCH_ALL`."""
    characters = set()
    for opcode, argument in items:
        if opcode is syntax.LITERAL:
            characters.add(chr(argument))
        elif opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            characters.update(map(chr, range(argument[0], argument[1] + 1)))
        else:
            return MATCH_ALL
    # Unicode case folding goes beyond ASCII; even i, k and s have non-ASCII case variants.
    has_unicode_variants = (
        not c.isascii() or (not flags & re.ASCII and c.lower() in "iks")
        for c in characters
    )
    if len(characters) > _MAX_EXACT_STRINGS or (
        flags & re.IGNORECASE and any(has_unicode_variants)
    ):
        return MATCH_ALL
    return {
        character.encode(errors="surrogatepass").lower() for character in characters
    }
