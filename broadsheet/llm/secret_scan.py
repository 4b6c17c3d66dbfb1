"""Detect and redact credentials using known patterns and randomness tests on long tokens.

Ordinary words and identifiers, especially short ones, sometimes pass the randomness tests. A first
pass therefore builds a corpus-wide histogram of p-values by encoding and length, and fits a
threshold per group to control the false discovery rate. Only built-in functions are used, and only
the histogram counts are shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.expressions import (
    constant,
    let,
    merge_spans,
    replace_spans,
    prefix_scan,
    span,
)
from broadsheet.llm.frames import repartition_if_small, text_or_empty
from broadsheet.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value


class SecretRule(NamedTuple):
    """A regex rule for detecting secrets.

    Capture group `group` holds the secret. It must end where the match of `pattern` ends, and
    counts only if it has at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def secret_length(self, match: Column) -> Column:
        """Return the length of the secret in a match, or null if it is below `min_length`."""
        length = F.length(F.regexp_extract(match, self.pattern, self.group))
        return F.when(length >= self.min_length, length)


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM_KIND)

MIN_TOKEN_LENGTH = 20
# Candidate thresholds, strictest first. Tokens at or above the first are assumed to be random.
P_VALUE_THRESHOLDS = (0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001)

_TOKEN_PATTERN = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
# Length bucket boundaries grow by a factor of √2; the last bucket is unbounded.
_NUM_LENGTH_BUCKETS = 8


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add a `secrets` column of findings in the full text, sorted by `start`, then `KINDS` order.

    Each finding has a `kind` and the `start` and exclusive `end` of its match, in code points. The
    secret itself begins at `secret_start`, which differs from `start` only when the match has a
    prefix such as `password=`. Findings of the same kind never overlap; different kinds may. Null
    and empty texts have no findings. Only `text` is read, all rows are preserved, and an existing
    `secrets` column is overwritten.
    """
    docs = repartition_if_small(docs)
    thresholds = constant(fit_thresholds(docs, false_discovery_rate), "array<double>")

    def length_if_random(token: Column) -> Column:
        is_random = let(
            _test_randomness(token),
            lambda test: test["p_value"] >= thresholds[test["group"]],
        )
        return F.when(is_random, F.length(token))

    findings = [
        _locate_findings(rule.kind, rule.pattern, rule.secret_length) for rule in RULES
    ]
    ordered = F.sort_array(
        F.concat(
            *findings, _locate_findings(RANDOM_KIND, _TOKEN_PATTERN, length_if_random)
        )
    )
    return docs.withColumn(
        "secrets", F.transform(ordered, lambda finding: finding.dropFields("order"))
    )


def redact_secrets(scanned: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
    """Redact the `find_secrets` findings in `text`, merging overlaps, and drop `secrets`."""
    spans = F.transform(
        "secrets", lambda finding: span(finding["secret_start"], finding["end"])
    )
    redacted = replace_spans(F.split("text", ""), merge_spans(spans), replacement)
    text = F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    return scanned.withColumn("text", text).drop("secrets")


def fit_thresholds(docs: DataFrame, false_discovery_rate: float) -> list[float]:
    """Return the minimum p-value to report for each (encoding, length bucket) group."""
    thresholds_met = F.filter(
        F.lit(list(P_VALUE_THRESHOLDS)), lambda threshold: threshold <= F.col("p_value")
    )
    histogram_df = (
        docs.select(F.explode(_extract_matches(_TOKEN_PATTERN)).alias("token"))
        .select(F.inline(F.array(_test_randomness(F.col("token")))))
        .groupBy("group", F.array_max(thresholds_met))
        .count()
    )
    counts = defaultdict(Counter)
    for group, threshold, count in histogram_df.collect():
        counts[group][threshold] = count
    groups = range(len(ENCODINGS) * _NUM_LENGTH_BUCKETS)
    return [choose_threshold(counts[group], false_discovery_rate) for group in groups]


def choose_threshold(counts: Mapping[float, int], false_discovery_rate: float) -> float:
    """Return the lowest threshold whose estimated false discovery rate is within the target.

    `counts` holds token counts keyed by the strictest threshold met. Random tokens have uniform
    p-values, so the count above the first threshold predicts the counts at lower thresholds
    (Storey, 2002). Any excess beyond one standard deviation is treated as false positives.
    """
    n_random = (counts.get(P_VALUE_THRESHOLDS[0], 0) + 1) / (1 - P_VALUE_THRESHOLDS[0])
    n_reported = 0
    best_threshold = P_VALUE_THRESHOLDS[0]
    for threshold in P_VALUE_THRESHOLDS:
        n_reported += counts.get(threshold, 0)
        max_expected = n_random * (1 - threshold) + math.sqrt(
            n_random * (P_VALUE_THRESHOLDS[0] - threshold)
        )
        if n_reported - max_expected <= false_discovery_rate * n_reported:
            best_threshold = threshold
    return best_threshold


def _test_randomness(token: Column) -> Column:
    log_length_ratio = F.log2(F.length(token) / MIN_TOKEN_LENGTH)
    length_bucket = F.least(
        F.floor(2 * log_length_ratio), F.lit(_NUM_LENGTH_BUCKETS - 1)
    )
    return let(
        infer_encoding(token),
        lambda encoding: F.struct(
            (encoding * _NUM_LENGTH_BUCKETS + length_bucket).cast("int").alias("group"),
            randomness_p_value(token, encoding).alias("p_value"),
        ),
    )


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)


def _locate_findings(
    kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return a finding for each match with a non-null `secret_length`.

    Offsets come from a prefix sum over the lengths of the matches and the gaps between them.
    """

    def measure_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("whole"), secret_length(match).alias("secret")
        )

    def build_finding(length: Column, end: Column) -> Column:
        finding = F.struct(
            (end - length["whole"]).alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            F.lit(kind).alias("kind"),
            (end - length["secret"]).alias("secret_start"),
            end.alias("end"),
        )
        return F.when(length["secret"].isNotNull(), finding)

    def locate_matches(lengths: Column) -> Column:
        gaps = F.split(text_or_empty(), pattern)
        deltas = F.zip_with(
            gaps, lengths, lambda gap, length: F.length(gap) + length["whole"]
        )
        has_secret = F.array_max(lengths["secret"]).isNotNull()
        ends = F.when(has_secret, prefix_scan(deltas, lambda a, b: a + b)).otherwise(
            F.array()
        )
        return F.array_compact(F.zip_with(lengths, ends, build_finding))

    return let(F.transform(_extract_matches(pattern), measure_match), locate_matches)
