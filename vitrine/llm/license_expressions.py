"""License restriction scores, and parsing and evaluation of SPDX license expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

UNKNOWN = "unknown"

# Scores range from 0 (unrestricted) to 1 (no use permitted).
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "public-domain", "unlicense"], 0.1),
    **dict.fromkeys(["apache-2", "bsd", "cc-by", "isc", "mit", "zlib"], 0.2),
    **dict.fromkeys(["epl", "lgpl", "mpl"], 0.5),
    **dict.fromkeys(["agpl", "cc-by-sa", "gfdl", "gpl", "gpl-2", "gpl-3"], 0.7),
    UNKNOWN: 0.8,
    **dict.fromkeys(["cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd"], 0.9),
    "all-rights-reserved": 1.0,
}

# Multiplier applied to the restriction score of a license that has a WITH exception.
_WITH_EXCEPTION = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9]+(?:[.-][a-z0-9]+)*\+?)")
_LABELS_LONGEST_FIRST = sorted(RESTRICTION_SCORES, key=len, reverse=True)


class MalformedExpressionError(ValueError):
    """Raised when the input is not a valid license expression."""


def get_license_family(identifier: str) -> str:
    """Return the license family of a lowercase SPDX identifier, e.g. ``gpl-3`` for ``gpl-3.0-or-later``."""
    families = (
        label for label in _LABELS_LONGEST_FIRST if identifier.startswith(label)
    )
    return next(
        (label for label in families if not identifier[len(label) :][:1].isalnum()),
        UNKNOWN,
    )


def read_tokens(lowercase_text: bytes, start: int) -> Iterator[str]:
    """Yield identifiers, operators and parentheses from offset ``start`` until the first unrecognized character."""
    while token := _TOKEN.match(lowercase_text, start):
        yield token[1].decode()
        start = token.end()


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert the leading expression to postfix with the shunting-yard algorithm, ignoring any trailing text."""
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output += iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpressionError("a licence or a closing bracket is missing")
    return output + operator_stack[::-1]


def evaluate(postfix: Iterable[str]) -> tuple[float, set[str]]:
    """Return the restriction score and license labels of a postfix expression.

    OR takes the lower score, AND takes the higher score, and WITH discounts the score of its left operand.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = get_license_family(token)
            stack.append((RESTRICTION_SCORES[label], {label}))
            continue
        (right, right_labels), (left, left_labels) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left * _WITH_EXCEPTION, left_labels))
        else:
            stack.append(
                (
                    max(left, right) if token == "and" else min(left, right),
                    left_labels | right_labels,
                )
            )
    return stack.pop()
