"""Merkle-tree fingerprints of texts, as column expressions.

A text is a tree: its sections are its lines, a section's paragraphs end at sentence marks (or
after ``PARAGRAPH_CHARS`` characters, so that text without marks is divided too). Paragraph hashes
are hashed into section hashes and those into the root. A fingerprint holds the root and the
paragraph hashes by section, so equal roots mean equal texts, and two fingerprints alone show
which branches differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_CHARS = 40
_HEX = 8


def _paragraphs(section: Column) -> Column:
    return F.regexp_extract_all(section, F.lit(f"[^.!?]{{1,{PARAGRAPH_CHARS}}}[.!?]*|[.!?]+"), F.lit(0))


def _short_hash(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value).bitwiseAND(F.lit(0xFFFFFFFF))), _HEX, "0")


def fingerprint(text: Column) -> Column:
    """``root:section.section...``: the SHA-256 root (32 hex digits), then each section's paragraph hashes.

    A null text counts as empty. The root is taken over the section hashes, each the SHA-256 of its
    paragraphs' hashes, and over the text's own SHA-256, so that equal roots mean equal texts and
    not just equal short hashes.
    """
    whole = F.coalesce(text, F.lit(""))
    sections = F.transform(
        F.split(whole, "\n", -1), lambda s: F.array_join(F.transform(_paragraphs(s), _short_hash), "")
    )
    body = F.array_join(sections, ".")
    return F.concat(F.substring(F.sha2(F.concat(section_root(body), F.sha2(whole, 256)), 256), 1, 32), F.lit(":"), body)


def section_root(body: Column) -> Column:
    """SHA-256 over the section hashes of a fingerprint's body."""
    return F.sha2(F.array_join(F.transform(F.split(body, r"\.", -1), lambda s: F.sha2(s, 256)), ""), 256)


def _leaves(print_: Column) -> Column:
    return F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit(f"[0-9A-F]{{{_HEX}}}"), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """Share (0 to 1) of two fingerprints' distinct paragraphs that both have; 1 where the roots are equal."""
    a, b = F.array_distinct(_leaves(left)), F.array_distinct(_leaves(right))
    total = F.size(a) + F.size(b)
    shared = 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(total, F.lit(1))
    same = F.substring_index(left, ":", 1) == F.substring_index(right, ":", 1)
    return F.when(same, 1.0).otherwise(F.least(shared, F.lit(1.0)))


def differing_sections(left: Column, right: Column) -> Column:
    """Numbers (from 0) of the sections of ``right`` that are not sections of ``left``: where it was edited."""
    old = F.split(F.substring_index(left, ":", -1), r"\.", -1)
    new = F.split(F.substring_index(right, ":", -1), r"\.", -1)
    numbered = F.transform(new, lambda s, i: F.when(~F.array_contains(old, s), i))
    same = F.substring_index(left, ":", 1) == F.substring_index(right, ":", 1)
    return F.when(same, F.array().cast("array<int>")).otherwise(F.filter(numbered, lambda i: i.isNotNull()))
