"""Statistical tests of whether a token was sampled uniformly from its encoding's alphabet.

All tests are column expressions that run in time linear in the token length.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.llm.expressions import constant, let

# The first matching pattern determines a token's encoding. The single-case base32 and base36
# patterns require a digit; otherwise long words would often pass the tests.
ENCODINGS = (
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("upper hex", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "[A-Z]*+[2-7][2-7A-Z]*", "234567" + ascii_uppercase),
    ("upper base36", "[A-Z]*+[0-9][0-9A-Z]*", digits + ascii_uppercase),
    ("base36", "[a-z]*+[0-9][0-9a-z]*", digits + ascii_lowercase),
    ("base62", "[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    ("base64", "[+/0-9A-Za-z]+", "+/" + digits + ascii_uppercase + ascii_lowercase),
    ("base64url", "[-_0-9A-Za-z]+", "-_" + digits + ascii_uppercase + ascii_lowercase),
    ("mixed base64", ".*", "+/-_" + digits + ascii_uppercase + ascii_lowercase),
)
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return the index in `ENCODINGS` of the narrowest encoding that matches the token."""
    matches = [
        F.when(token.rlike(f"^{pattern}$"), index)
        for index, (_, pattern, _) in enumerate(ENCODINGS)
    ]
    return F.coalesce(*matches)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Run all randomness tests on the token and combine their p-values with Simes' method."""
    alphabet = constant([symbols for _, _, symbols in ENCODINGS], "array<string>")[
        encoding
    ]
    alphabet_size = F.length(alphabet).cast("double")
    mean = (alphabet_size + 1) / 2
    stddev = F.sqrt((alphabet_size * alphabet_size - 1) / 12)
    standardized = F.transform(
        F.split(token, ""), lambda symbol: (F.instr(alphabet, symbol) - mean) / stddev
    )
    p_values = let(
        let(standardized, _adjacent_products),
        lambda products: F.array(
            _symbol_uniformity_test(token, alphabet),
            _class_uniformity_test(token, alphabet),
            _runs_test(products),
            _serial_correlation_test(products),
        ),
    )
    return let(
        F.sort_array(p_values),
        lambda ranked: F.array_min(
            F.transform(ranked, lambda p, i: p * F.size(ranked) / (i + 1))
        ),
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test for uniform symbol frequencies."""
    length, size = F.length(token), F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.length(F.replace(token, symbol)),
    )
    statistic = (
        _array_sum(F.transform(counts, lambda count: F.pow(count, 2))) * size / length
        - length
    )
    return _chi_squared_tail(statistic, size - 1)


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test on character class frequencies.

    Grouping into digits, uppercase, lowercase and punctuation gives the test power on short tokens.
    """

    def chi_squared_term(char_class: Column) -> Column:
        prob = F.regexp_count(alphabet, char_class) / F.length(alphabet)
        observed = F.regexp_count(token, char_class)
        return let(
            prob * F.length(token),
            lambda expected: F.try_divide(F.pow(observed - expected, 2), expected),
        )

    class_terms = F.array_compact(
        F.array(*[chi_squared_term(F.lit(regex)) for regex in _CHARACTER_CLASSES])
    )
    return let(
        class_terms,
        lambda terms: _chi_squared_tail(_array_sum(terms), F.size(terms) - 1),
    )


def _runs_test(products: Column) -> Column:
    """Return the p-value of a runs test.

    In a random token, about half of the adjacent symbol pairs cross the alphabet's midpoint.
    """
    n_pairs = F.size(products)
    n_crossings = F.size(F.filter(products, lambda product: product < 0))
    return _two_sided_p_value((2.0 * n_crossings - n_pairs) / F.sqrt(n_pairs))


def _serial_correlation_test(products: Column) -> Column:
    """Return the p-value of a test for lag-1 autocorrelation between symbols."""
    return _two_sided_p_value(_array_sum(products) / F.sqrt(F.size(products)))


def _adjacent_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)), lambda value, i: value * values[i]
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty transformation.

    This relies on the cube root of the statistic being approximately normal.
    """
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _normal_tail(F.abs(z))


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to within 0.0002 with Page's formula."""
    return let(
        z,
        lambda x: (1 - F.tanh(math.sqrt(2 / math.pi) * (x + 0.044715 * F.pow(x, 3))))
        / 2,
    )
