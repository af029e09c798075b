"""An inverted trigram index for finding the documents that may match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Documents are lowercased
and indexed in blocks of 64 ids, so posting lists are bitmaps that intersect with a bitwise AND.
Postings are split by block, so even a trigram that occurs in every document causes no skew.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import select_texts_with_id

_MAX_LITERAL_EXPANSIONS = 32
# Syntax that Java parses differently from Python: nested character classes, intersections and \v.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query over `parts`, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or None if no required trigram is found."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        return _query_from_sequence(regex_syntax.parse(pattern))
    except re.error:
        return None


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an index with one document bitmap, `members`, per `trigram` and `block`.

    Persist it for reuse across scans. If used directly, only the queried postings are computed.
    """
    trigram = F.col("content").substr(F.col("place"), F.lit(3)).cast("string")
    return (
        select_texts_with_id(docs)
        .select("doc_id", F.lower("text").cast("binary").alias("content"))
        .withColumn(
            "place", F.explode(F.expr("sequence(1, greatest(length(content) - 2, 1))"))
        )
        .groupBy(trigram.alias("trigram"), get_block_id("doc_id").alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(doc_id & 63))")).alias("members"))
        .filter(F.is_valid_utf8("trigram"))
    )


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each `block` containing a candidate, with one bitmap per query in `candidates`."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.array(*map(_evaluate_query, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def get_block_id(doc_id: str) -> Column:
    """Return the id of the block that holds a document's postings."""
    return F.shiftright(F.col(doc_id).cast("long"), 6)


def is_member(doc_id: str, bitmap: Column) -> Column:
    """Check whether a document's bit is set in its block's bitmap."""
    return F.bit_get(bitmap, F.col(doc_id).bitwiseAND(63).cast("int")) == 1


def _evaluate_query(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], F.lit(0))
    bitwise_op = "bitwiseAND" if query.needs_all else "bitwiseOR"
    return reduce(
        lambda acc, x: getattr(acc, bitwise_op)(x), map(_evaluate_query, query.parts)
    )


def _all_of(parts: Iterable[TrigramQuery | str | None]) -> TrigramQuery | None:
    parts = tuple(part for part in parts if part)
    return TrigramQuery(True, parts) if parts else None


def _any_of(parts: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    parts = tuple(parts)
    return TrigramQuery(False, parts) if all(parts) else None


def _query_from_literals(literals: set[str]) -> TrigramQuery | None:
    return _any_of(
        _all_of(literal[start : start + 3] for start in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def _query_from_sequence(items: Iterable[tuple]) -> TrigramQuery | None:
    """Build a query from a parsed regex, expanding literal runs and recursing into the rest."""
    parts, literals = [], {""}
    for opcode, value in items:
        expansions = _expand_literals([(opcode, value)])
        if expansions and len(expansions) * len(literals) <= _MAX_LITERAL_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
            continue
        parts.append(_query_from_literals(literals))
        literals = expansions or {""}
        if (
            opcode.name == "SUBPATTERN"
            or opcode.name.endswith("_REPEAT")
            and value[0] > 0
        ):
            parts.append(_query_from_sequence(value[-1]))
        elif opcode.name == "BRANCH":
            parts.append(_any_of(map(_query_from_sequence, value[-1])))
    return _all_of([*parts, _query_from_literals(literals)])


def _expand_literals(items: Iterable[tuple]) -> set[str] | None:
    """Return a parsed regex's lowercased matches if they form a small ASCII-only set, else None."""
    literals = {""}
    for opcode, value in items:
        if opcode.name == "LITERAL" and value < 128:
            choices = [{chr(value).lower()}]
        elif opcode.name == "IN":
            choices = [_expand_literals([member]) for member in value]
        elif opcode.name == "BRANCH":
            choices = list(map(_expand_literals, value[-1]))
        elif opcode.name == "SUBPATTERN":
            choices = [_expand_literals(value[-1])]
        elif opcode.name.endswith("_REPEAT") and value[:2] == (0, 1):
            choices = [{""}, _expand_literals(value[-1])]
        else:
            return None
        if not all(choices):
            return None
        literals = {
            prefix + suffix for prefix in literals for suffix in set().union(*choices)
        }
        if len(literals) > _MAX_LITERAL_EXPANSIONS:
            return None
    return literals
