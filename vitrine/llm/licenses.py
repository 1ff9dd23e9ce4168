"""Detect license notices and SPDX tags in text with a single Aho-Corasick pass and no shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from vitrine.llm.batches import RaggedArray, as_bytes, with_text_columns
from vitrine.llm.hashing import byte_classes, token_spans
from vitrine.llm.license_expressions import (
    RESTRICTION_SCORES,
    UNKNOWN,
    MalformedExpressionError,
    evaluate,
    read_tokens,
    to_postfix,
)

# Normalized notice phrases (lowercase, no punctuation) mapped to their license labels.
BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_PHRASES = BASE_LICENSE_PHRASES | {
    "all rights reserved": "all-rights-reserved",
    "alle rechte vorbehalten": "all-rights-reserved",
    "todos los derechos reservados": "all-rights-reserved",
    "tous droits réservés": "all-rights-reserved",
    "apache 2 0 license": "apache-2",
    "apache license 2 0": "apache-2",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution": "cc-by",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gplv2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gplv3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit licence": "mit",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WORD_BYTE_CLASSES = byte_classes(_SEPARATORS)
_TAG_DELIMITER_PATTERN = re.compile(rb"""[ \t:="']*""")

_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


def _build_automaton() -> Automaton:
    automaton = Automaton()
    for phrase in (*LICENSE_PHRASES, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: Automaton, words: list[bytes]
) -> Iterator[tuple[int, int, str]]:
    """Yield the start word index, exclusive end word index and phrase of each match."""
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    prev_end = n_words = 0
    for end, phrase in automaton.iter(padded_text):
        n_words += padded_text.count(" ", prev_end, end)
        prev_end = end
        yield n_words - len(phrase.split()), n_words, phrase


def _parse_spdx_tag(lowercase_text: bytes, tag_end: int) -> tuple[float, set[str], int]:
    """Parse the expression after an SPDX tag and return its restriction score, labels and word count."""
    try:
        postfix = to_postfix(
            read_tokens(
                lowercase_text,
                _TAG_DELIMITER_PATTERN.match(lowercase_text, tag_end).end(),
            )
        )
    except MalformedExpressionError:
        return RESTRICTION_SCORES[UNKNOWN], {UNKNOWN}, 0
    return *evaluate(postfix), len(
        " ".join(postfix).encode().translate(_TO_SPACES).split()
    )


def _scan_text(automaton: Automaton, text: bytes) -> tuple:
    lowercase_text = text.lower()
    words = lowercase_text.translate(_TO_SPACES).split()
    matches = sorted(
        _find_matches(automaton, words), key=lambda match: (match[0], -match[1])
    )
    if any(phrase == SPDX_TAG for *_, phrase in matches):
        word_ends = sum(
            token_spans(
                RaggedArray.of_lengths(
                    np.frombuffer(lowercase_text, np.uint8), [len(lowercase_text)]
                ),
                _WORD_BYTE_CLASSES,
            )
        )
    findings, covered_end = [], 0
    for start, end, phrase in matches:
        if phrase == SPDX_TAG:
            restriction, labels, n_words = _parse_spdx_tag(
                lowercase_text, word_ends[end - 1]
            )
            end += n_words
        elif end > covered_end:
            restriction, labels = RESTRICTION_SCORES[LICENSE_PHRASES[phrase]], {
                LICENSE_PHRASES[phrase]
            }
        elif phrase in BASE_LICENSE_PHRASES:
            restriction, labels = 0.0, {LICENSE_PHRASES[phrase]}
        else:
            continue
        covered_end = max(covered_end, end)
        findings.append((start, phrase, sorted(labels), restriction))
    labels = sorted(
        {label for _, _, finding_labels, _ in findings for label in finding_labels}
    )
    return (
        len(words),
        findings,
        labels,
        max((restriction for *_, restriction in findings), default=0.0),
    )


def _scan_batch(texts: pa.Array) -> pa.Array:
    automaton = _build_automaton()
    return pa.array(
        [_scan_text(automaton, text) for text in as_bytes(texts)], _SCAN_RESULT_TYPE
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses mentioned anywhere in each document's ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores
    punctuation. Adds the following columns, overwriting any existing columns with the same names:

    - ``n_words``: the word count.
    - ``findings``: the zero-based start ``word``, ``phrase``, ``labels`` and ``restriction`` of each match.
    - ``labels``: all detected labels, sorted.
    - ``score``: the maximum restriction, from 0 (no findings) to 1 (all rights reserved).

    An SPDX tag is scored by evaluating its expression; unrecognized licenses and malformed expressions are labeled
    ``unknown``. Phrases nested in a longer phrase or in an expression are skipped, except for base phrases, which
    are still reported but with restriction 0. Null text is treated as empty. Each row is processed independently.
    """
    return with_text_columns(docs, _scan_batch, _SCAN_RESULT_TYPE)
