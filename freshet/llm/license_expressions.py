"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, and the terms they impose."""

import re

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
)

# License families by category. Labels are assigned to a family by longest prefix match.
FAMILIES_BY_CATEGORY = {
    "public-domain": ("cc0", "unlicense", "0bsd"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "copyleft": ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    "restricted": ("cc-by-nc", "cc-by-nd", "busl", "sspl", "proprietary"),
}
# Exceptions that allow other works to use a copyleft work without inheriting its license.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "bison-exception",
    "font-exception",
    "linux-syscall-note",
)

_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in FAMILIES_BY_CATEGORY.items()
    for family in families
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.ASCII | re.IGNORECASE
)


class MalformedExpressionError(ValueError):
    """Raised when the text is not a valid license expression."""


def to_license_label(identifier: str) -> str:
    """Normalize an SPDX identifier to a label, e.g. ``GPL-3.0-or-later`` to ``gpl-3``."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())


def get_license_category(label: str) -> str:
    """Return the category of a license label, or ``unknown`` if no family matches."""
    families = (
        family for family in _CATEGORY_BY_FAMILY if f"{label}-".startswith(f"{family}-")
    )
    return _CATEGORY_BY_FAMILY.get(max(families, key=len, default=None), "unknown")


def to_postfix(text: str, start: int = 0) -> list[str]:
    """Convert the expression at ``start`` to postfix notation using the shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1].lower(), match.end()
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
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpressionError("a licence or a closing parenthesis is missing")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> tuple[str, list[str]]:
    """Return the least restrictive category that satisfies a postfix expression, and its sorted license labels."""
    stack: list[tuple[str, list[str]]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(
                (
                    get_license_category(to_license_label(token)),
                    [to_license_label(token)],
                )
            )
            continue
        (right, right_labels), (left, labels) = stack.pop(), stack.pop()
        if token != "with":
            labels.extend(right_labels)
            stack.append(
                (
                    (min if token == "or" else max)(
                        left, right, key=LICENSE_CATEGORIES.index
                    ),
                    labels,
                )
            )
        elif len(labels) == len(right_labels) == 1:
            has_linking_exception = left == "copyleft" and right_labels[0].startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(("weak-copyleft" if has_linking_exception else left, labels))
        else:
            raise MalformedExpressionError("WITH joins one licence and one exception")
    category, labels = stack.pop()
    return category, sorted(set(labels))
