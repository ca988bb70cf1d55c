"""Statistical tests of whether a token could have been drawn uniformly from its encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of common key encodings, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper-hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper-base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(char_classes))}
    for name, char_classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that covers the token's characters, if any. Plain numbers and words return None."""
    symbols = set(token)
    is_word = symbols.isdisjoint(digits) and (token[1:].islower() or token.isupper())
    if token.isdigit() or is_word:
        return None
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the p-value for the hypothesis that the token is random, combining four tests with Fisher's method."""
    alphabet_size = len(_SYMBOL_VALUES[encoding])
    values = [_SYMBOL_VALUES[encoding][symbol] for symbol in token]
    p_values = [
        *uniformity_tests(token, ENCODINGS[encoding]),
        runs_test(values, alphabet_size),
        serial_correlation_test(values, alphabet_size),
    ]
    if min(p_values) == 0:
        return 0.0
    return chi_squared_tail(-2 * sum(map(math.log, p_values)), 2 * len(p_values))


def uniformity_tests(token: str, char_classes: tuple[str, ...]) -> tuple[float, float]:
    """Return the p-values of two independent Pearson chi-squared tests: between character classes and within them.

    The between-class test has few degrees of freedom, so it has statistical power even on short tokens.
    """
    counts = Counter(token)
    alphabet_size = sum(map(len, char_classes))
    class_totals = {
        chars: total
        for chars in char_classes
        if (total := sum(counts[symbol] for symbol in chars))
    }
    between = sum(
        total**2 * alphabet_size / (len(token) * len(chars))
        for chars, total in class_totals.items()
    )
    within = sum(
        counts[symbol] ** 2 * len(chars) / total
        for chars, total in class_totals.items()
        for symbol in chars
    )
    return (
        chi_squared_tail(between - len(token), len(char_classes) - 1),
        chi_squared_tail(
            within - len(token), sum(map(len, class_totals)) - len(class_totals)
        ),
    )


def runs_test(values: list[int], alphabet_size: int) -> float:
    """Return the p-value for the hypothesis that values switch between alphabet halves with probability 0.5."""
    n_pairs = len(values) - 1
    n_changes = sum(
        (2 * prev < alphabet_size) != (2 * curr < alphabet_size)
        for prev, curr in pairwise(values)
    )
    return chi_squared_tail((2 * n_changes - n_pairs) ** 2 / n_pairs, 1)


def serial_correlation_test(values: list[int], alphabet_size: int) -> float:
    """Return the p-value for the hypothesis that consecutive values are uncorrelated."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    lag_product_sum = sum(
        (prev - mean) * (curr - mean) for prev, curr in pairwise(values)
    )
    return chi_squared_tail((lag_product_sum / variance) ** 2 / (len(values) - 1), 1)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Evaluate the chi-squared survival function at ``statistic`` using the incomplete gamma recurrence."""
    if statistic <= 0:
        return 1.0
    x = statistic / 2
    base_term = math.erfc(math.sqrt(x)) if dof % 2 else 0.0
    shapes = (k / 2 for k in range(dof % 2, dof, 2))
    return min(
        base_term
        + sum(
            math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
            for shape in shapes
        ),
        1.0,
    )
