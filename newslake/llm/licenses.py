"""Licence scan: notice phrases and identifier tags, and the licence expressions behind the tags."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.words import ALPHANUMERIC, blocks, text_bytes

#: Phrases that are always counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notice phrases.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
TAG_WORDS = "spdx license identifier"
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
#: How tightly the operators of a licence expression bind.
BINDING = {"or": 1, "and": 2, "with": 3}
_CANONICAL = bytes(int(c) or 32 for c in ALPHANUMERIC)


def license_label(name: str) -> str:
    """An identifier as a label: lower case, without ``-only``, ``-or-later``, ``+`` and a final ``.0``."""
    return re.sub(r"(-only|-or-later|\+)$", "", name.lower()).removesuffix(".0")


def parse_expression(text: str) -> list[str] | None:
    """A licence expression in postfix order by the shunting-yard method; None if there is none.

    The expression ends at the first word that can't continue it, as a tag's line may go on.
    """
    output, waiting, operand_next, depth = [], [], True, 0
    for token in _TOKEN.findall(text):
        word = token.lower()
        if word in BINDING and not operand_next:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == "(" and operand_next:
            waiting.append(token)
            depth += 1
        elif token == ")" and depth and not operand_next:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif operand_next and token not in "()" and word not in BINDING:
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next or depth:
        return None
    return output + waiting[::-1]


def evaluate(postfix: list[str], allowed: set[str]) -> bool:
    """Whether the ``allowed`` labels suffice: all of an ``and``, one of an ``or``, the licence before a ``with``."""
    values = []
    for token in postfix:
        if token in BINDING:
            right, left = values.pop(), values.pop()
            values.append(left if token == "with" else left and right if token == "and" else left or right)
        else:
            values.append(license_label(token) in allowed)
    return values[0]


def expression_labels(postfix: list[str]) -> set[str]:
    """Labels of all licences of an expression; what follows a ``with`` is an exception, not a licence."""
    values = []
    for token in postfix:
        if token in BINDING:
            right, left = values.pop(), values.pop()
            values.append(left if token == "with" else left | right)
        else:
            values.append({license_label(token)})
    return values[0]


def phrase_automaton() -> ahocorasick.Automaton:
    """Finds every phrase between spaces; a match gives (label, number of words, whether it is a base phrase)."""
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES, TAG_WORDS: None}.items():
        found.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan_text(data: bytes, phrases: ahocorasick.Automaton, allowed: set[str]) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score, permitted) of a text in UTF-8."""
    words = data.translate(_CANONICAL).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, places, covered, end, tagged = set(), set(), [], 0, 0, False
    spaces, counted = 0, 0
    for at, (label, size, is_base) in phrases.iter(line):
        # Matches come in the order of their ends, so each stretch is counted once.
        spaces, counted = spaces + line.count(" ", counted, at), at
        last = spaces - 1
        first = last - size + 1
        covered += max(0, last + 1 - max(end, first))
        end = max(end, last + 1)
        tagged |= label is None
        if label:
            labels.add(label)
        if is_base:
            base.add(label)
            places.append(first)
    permitted = None
    if tagged:
        found = [parse_expression(e) for e in _TAG.findall(data.decode("utf-8", "replace"))]
        found = [e for e in found if e]
        labels.update(*map(expression_labels, found))
        permitted = all(evaluate(e, allowed) for e in found) if found else None
    joined = [",".join(sorted(x)) for x in (base, labels)]
    return len(words), len(places), min(places, default=None), max(places, default=None), *joined, covered / max(len(words), 1), permitted


def scan_licenses(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: tuple[str, ...] = ("mit", "apache-2", "bsd", "cc-by")
) -> DataFrame:
    """One row a document with the licence notices of its whole text.

    Columns: the id, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and ``last_word``
    (their first and last start), ``base_labels``, ``labels`` (with those of further phrases and
    tags), ``score`` (share of the words that belong to notices) and ``permitted``: whether every tag's
    expression can be met with the ``allowed`` labels; null without a readable tag.

    A null text is an empty one: no words, no labels, a score of 0. Rows that repeat give a row
    each; extra columns are ignored.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permitted"]
    kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.bool_()]

    def run(batches):
        phrases, accepted = phrase_automaton(), set(allowed)
        for batch in batches:
            for part in blocks(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                raw, cuts = data.tobytes(), offsets.tolist()
                found = zip(*(scan_text(raw[a:b], phrases, accepted) for a, b in zip(cuts, cuts[1:])))
                columns = [pa.array(c, k) for c, k in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", *names])

    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, permitted boolean"
    )
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
