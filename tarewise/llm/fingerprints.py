"""Merkle fingerprints of documents.

A document is a tree: clauses (up to a punctuation mark) are its leaves, lines
its paragraphs, runs of paragraphs its sections. Each node's hash is taken over
its children's. A section ends after a paragraph whose own hash is divisible by
four, so an edit moves no section boundary but its own.

The fingerprint writes the tree as ``root:sections:paragraphs:clauses``. The root,
of 128 bits, is taken over the clauses' whole SHA-256 hashes, so that texts have equal
roots only if they are equal. Clauses are written as the first 48 bits of their hashes,
paragraphs and sections as 32 bits, which is enough to find edits between two texts. Where roots differ, the differing
branches tell which paragraphs were edited, and the share of common clauses tells
how alike two texts are.

Everything is SQL expressions over the text. Null counts as the empty text. Long
texts are hashed whole, in time that grows with their length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarewise.llm.expressions import let

_SECTION_ENDS = 4


def _hash(value: Column) -> Column:
    return F.lower(F.hex(F.crc32(value)))


def _clause(hash_: Column) -> Column:
    """The 48 bits of a clause's SHA-256 hash that the fingerprint holds, in eight characters."""
    return F.base64(F.unhex(F.substring(hash_, 1, 12)))


def fingerprint(text: Column) -> Column:
    """The tree of a text as a string."""

    def tree(clauses: Column) -> Column:
        root = F.substring(F.sha2(F.array_join(F.transform(clauses, lambda p: F.array_join(p, ",")), ";"), 256), 1, 32)
        return let(F.transform(clauses, lambda p: F.array_join(F.transform(p, _clause), ",")), lambda leaves: branches(root, leaves))

    def branches(root: Column, leaves: Column) -> Column:
        def joined(hashes: Column) -> Column:
            marked = F.transform(hashes, lambda h: F.concat(F.lower(F.hex(h)), F.when(h % _SECTION_ENDS == 0, ";").otherwise(",")))
            sections = F.transform(F.split(F.array_join(marked, ""), ";"), _hash)
            paragraphs = F.transform(hashes, lambda h: F.lower(F.hex(h)))
            return F.concat_ws(":", root, F.array_join(sections, ","), F.array_join(paragraphs, ","), F.array_join(leaves, ";"))

        return let(F.transform(leaves, F.crc32), joined)

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(F.transform(lines, lambda line: F.transform(F.split(line, r"(?<=[.,;:!?|])"), lambda c: F.sha2(c, 256))), tree)


def _level(print_: Column, level: int) -> Column:
    return F.split(F.split(print_, ":")[level], "[,;]")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are: 1 for equal ones, else twice their common clauses over all their clauses."""

    def share(x: Column, y: Column) -> Column:
        return F.size(F.array_intersect(x, y)) * 2.0 / F.greatest(F.size(x) + F.size(y), F.lit(1))

    def clauses(print_: Column) -> Column:
        # Every line ends in an empty clause, which says nothing.
        return F.array_except(_level(print_, 3), F.array(_clause(F.sha2(F.lit(""), 256))))

    leaves = let(clauses(a), lambda x: let(clauses(b), lambda y: share(x, y)))
    return F.when(a == b, 1.0).otherwise(leaves)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """The positions (from 0) of paragraphs of ``after`` that ``before`` does not hold, found down the differing branches."""

    def positions(old: Column) -> Column:
        found = F.transform(_level(after, 2), lambda h, i: F.when(~F.array_contains(old, h), i))
        return F.filter(found, lambda i: i.isNotNull())

    same = F.substring_index(before, ":", 1) == F.substring_index(after, ":", 1)
    return F.when(same, F.array().cast("array<int>")).otherwise(let(F.array_distinct(_level(before, 2)), positions))
