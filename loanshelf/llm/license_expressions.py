"""Parse and evaluate licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND BSD-3-Clause)``.

Operator precedence, from highest to lowest, is ``WITH``, ``AND``, ``OR``. Parsing is case-insensitive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (no reuse). Identifiers are assigned to a
# family by longest prefix match.
RESTRICTION_SCORES = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "bsl": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "cc-by": 0.2,
    "cddl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "eupl": 0.6,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 0.8
# An exception grants extra rights, so it scales the licence's restriction score by this factor.
_EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_IDENTIFIER = re.compile(r"[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?")
_TOKEN = re.compile(rf"{_IDENTIFIER.pattern}|\S")


@dataclass(frozen=True)
class LicenseTerms:
    """The licences that apply to reuse, and their combined restriction score."""

    restriction: float
    licenses: frozenset[str]


def get_restriction_score(identifier: str) -> float:
    name = identifier.removesuffix("+") + "-"
    families = [
        family for family in RESTRICTION_SCORES if name.startswith(family + "-")
    ]
    return (
        RESTRICTION_SCORES[max(families, key=len)]
        if families
        else UNKNOWN_RESTRICTION_SCORE
    )


def to_postfix(text: str) -> list[str]:
    """Convert the expression at the start of ``text`` to postfix notation using the shunting-yard algorithm.

    Parsing stops at the first token that can't continue the expression, such as ``*/`` or a word of prose. Raises
    ``ValueError`` if the expression is incomplete at that point.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, depth = True, 0
    for match in _TOKEN.finditer(text.lower()):
        token = match[0]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif (
            expects_operand
            and token not in _PRECEDENCE
            and _IDENTIFIER.fullmatch(token)
        ):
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
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("incomplete licence expression")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> LicenseTerms:
    """Return the least restrictive terms available: ``OR`` picks the less restrictive operand and ``AND`` combines
    both. Raises ``ValueError`` if an operand of ``WITH`` isn't a single identifier."""
    stack: list[tuple[LicenseTerms, bool]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(
                (LicenseTerms(get_restriction_score(token), frozenset([token])), True)
            )
            continue
        (right, right_is_identifier), (left, left_is_identifier) = (
            stack.pop(),
            stack.pop(),
        )
        if token == "or":
            terms = min(left, right, key=lambda operand: operand.restriction)
        elif token == "and":
            terms = LicenseTerms(
                max(left.restriction, right.restriction), left.licenses | right.licenses
            )
        elif left_is_identifier and right_is_identifier:
            terms = LicenseTerms(left.restriction * _EXCEPTION_FACTOR, left.licenses)
        else:
            raise ValueError("WITH must join a licence and an exception")
        stack.append((terms, False))
    return stack[0][0]


def extract_identifiers(postfix: list[str]) -> set[str]:
    return set(postfix) - set(_PRECEDENCE)
