"""License classification and SPDX license expression evaluation."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Ordered from least to most restrictive. Unknown licenses must be treated as the most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
    "unknown",
)

# Maps each license family label to its category and a prefix regex for its lowercase SPDX identifiers.
_LICENSE_FAMILIES = {
    "cc0": ("public-domain", "cc0"),
    "unlicense": ("public-domain", "unlicense"),
    "public-domain": ("public-domain", "cc-pddc|pddl"),
    "mit": ("permissive", "mit|x11"),
    "bsd": ("permissive", "0?bsd"),
    "isc": ("permissive", "isc"),
    "apache": ("permissive", "apache"),
    "zlib": ("permissive", "zlib"),
    "boost": ("permissive", "bsl"),
    "python": ("permissive", "python|psf"),
    "cc-by": ("permissive", "cc-by(?!-nc|-nd|-sa)"),
    "lgpl": ("weak-copyleft", "lgpl"),
    "mpl": ("weak-copyleft", "mpl"),
    "epl": ("weak-copyleft", "epl"),
    "cddl": ("weak-copyleft", "cddl"),
    "gpl": ("copyleft", "gpl"),
    "agpl": ("copyleft", "agpl"),
    "gfdl": ("copyleft", "gfdl"),
    "eupl": ("copyleft", "eupl"),
    "odbl": ("copyleft", "odbl"),
    "cc-by-sa": ("copyleft", "cc-by-sa"),
    "cc-by-nc": ("restricted", "cc-by-nc"),
    "cc-by-nd": ("restricted", "cc-by-nd"),
    "source-available": ("restricted", "busl|sspl|elastic|polyform"),
    "all-rights-reserved": ("proprietary", "licenseref-proprietary"),
    "other": ("unknown", ".*"),
}
_FAMILY_PATTERN = re.compile(
    "|".join(rf"({pattern})(?![a-z])" for _, pattern in _LICENSE_FAMILIES.values())
)
_LABELS = tuple(_LICENSE_FAMILIES)

# SPDX exceptions that allow linking to a copyleft work without inheriting its license.
_LINKING_EXCEPTION = re.compile(
    r"(?i)classpath-|gcc-|font-|linux-syscall-note|.*linking-"
)
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


class LicenseEvaluation(NamedTuple):
    """The labels of all licenses in an expression and the least restrictive category that satisfies it."""

    labels: list[str]
    terms: str


def get_license_category(label: str) -> str:
    """Return the category of a license family, or 'unknown' for an unrecognized label."""
    return _LICENSE_FAMILIES.get(label, _LICENSE_FAMILIES["other"])[0]


def label_of(identifier: str) -> str:
    """Return the license family label for an SPDX identifier, or 'other' if no family matches."""
    return _LABELS[_FAMILY_PATTERN.match(identifier.lower()).lastindex - 1]


def evaluate_license_expression(expression: str) -> LicenseEvaluation:
    """Evaluate the SPDX expression at the start of a string, ignoring case. Raise ``ValueError`` if it is invalid.

    OR takes the less restrictive category and AND the more restrictive. WITH a linking exception downgrades copyleft
    to weak copyleft.
    """
    labels, stack = [], []

    def resolve_rank(operand: str | int) -> int:
        """Resolve an operand to its category rank. Deferred because the operator decides if it is a license or an exception."""
        if isinstance(operand, int):
            return operand
        labels.append(label_of(operand))
        return LICENSE_CATEGORIES.index(get_license_category(labels[-1]))

    for token in to_postfix(list(_tokenize_expression(expression))):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "WITH":
            stack.append(
                (min if token == "OR" else max)(resolve_rank(left), resolve_rank(right))
            )
        elif isinstance(left, int) or isinstance(right, int):
            raise ValueError("WITH joins one licence and one exception")
        else:
            rank = resolve_rank(left)
            is_downgraded = LICENSE_CATEGORIES[
                rank
            ] == "copyleft" and _LINKING_EXCEPTION.match(right)
            stack.append(
                LICENSE_CATEGORIES.index("weak-copyleft") if is_downgraded else rank
            )
    category = LICENSE_CATEGORIES[resolve_rank(stack.pop())]
    return LicenseEvaluation(sorted(set(labels)), category)


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm, which handles deep nesting without recursion."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in ("(", *tokens, ")"):
        if (token == ")" or token in _PRECEDENCE) == expects_operand or (
            output and not operator_stack
        ):
            raise ValueError(f"unexpected {token!r} in a licence expression")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            while _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]:
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
    if operator_stack:
        raise ValueError("a bracket is left open in a licence expression")
    return output


def _tokenize_expression(text: str) -> Iterator[str]:
    """Yield tokens until the expression is complete and no operator follows, ignoring trailing comment markers or prose."""
    position, depth, is_complete = 0, 0, False
    while match := _TOKEN.match(text, position):
        token = match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        if is_complete and token not in _PRECEDENCE:
            return
        yield token
        depth += (token == "(") - (token == ")")
        position = match.end()
        is_complete = depth == 0 and token not in _PRECEDENCE
