"""Decision lists learned by sequential covering. Each rule is grown on one split of the data and pruned on the other.

This is incremental reduced-error pruning (Fuernkranz and Widmer, 1994). Spark aggregates the examples, and the driver
collects only one small histogram per condition.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_RULES = 12
MAX_CONDITIONS = 3
MIN_PRECISION = 0.75
_BINS_PER_DOUBLING = 32
# Bins are evenly spaced up to about this distance from zero, and grow geometrically beyond it.
_LINEAR_RANGE = 0.05


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return (
            F.col(self.statistic) > self.threshold
            if self.above
            else F.col(self.statistic) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is valid SQL."""

    conditions: tuple[Condition, ...] = ()

    def column(self) -> Column:
        return functools.reduce(
            operator.and_,
            (condition.column() for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build one ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    initial = F.when(F.lit(False), F.lit(None).cast("string"))
    return functools.reduce(
        lambda acc, rule: acc.when(rule.column(), str(rule)), rules, initial
    )


def learn_rules(
    examples: DataFrame,
    feature_cols: Sequence[str],
    max_rules: int = MAX_RULES,
    max_conditions: int = MAX_CONDITIONS,
    min_precision: float = MIN_PRECISION,
) -> list[Rule]:
    """Learn ordered rules that predict ``target`` from ``feature_cols``, which must be non-null.

    Rows flagged ``pruning`` are not used to grow rules. ``examples`` is scanned repeatedly, so materialize it first.
    Learning stops at the first rule that falls below ``min_precision`` on the rows not covered by earlier rules.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        candidate = _grow_rule(
            examples.filter("NOT pruning"), feature_cols, max_conditions
        )
        rule = (
            _prune_rule(examples, candidate, min_precision)
            if candidate.conditions
            else None
        )
        if rule is None:
            break
        rules.append(rule)
        examples = examples.filter(~rule.column())
    return rules


def _grow_rule(
    examples: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the condition with the highest information gain while the gain is positive."""
    values = F.expr(
        f"posexplode(array({', '.join(f'double({name})' for name in feature_cols)})) AS (statistic, value)"
    )
    bin_index = F.expr(
        f"floor(asinh(value / {_LINEAR_RANGE}) * {_BINS_PER_DOUBLING} / ln(2)) AS bin"
    )
    agg_exprs = (
        "min(value) AS least",
        "max(value) AS most",
        "count_if(target) AS hits",
        "count(*) AS rows",
    )
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        covered_df = examples.filter(rule.column()).select("target", values)
        histogram = sorted(
            covered_df.groupBy("statistic", bin_index)
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        score, best = max(
            _iter_candidate_splits(histogram, feature_cols),
            key=operator.itemgetter(0),
            default=((0, 0), None),
        )
        if score[0] <= 0:
            break
        rule = Rule((*rule.conditions, best))
    return rule


def _iter_candidate_splits(
    histogram: list[Row], feature_cols: Sequence[str]
) -> Iterator[tuple[tuple[float, int], Condition]]:
    """Yield each split between adjacent bins, in both directions, scored by gain with gap width as the tiebreaker."""
    for feature_index, group in groupby(histogram, operator.attrgetter("statistic")):
        bins = list(group)
        total_positives = sum(bucket.hits for bucket in bins)
        total_rows = sum(bucket.rows for bucket in bins)
        positives = rows = 0
        for lower, upper in pairwise(bins):
            positives = positives + lower.hits
            rows = rows + lower.rows
            threshold = _choose_round_threshold(lower.most, upper.least)
            for above, true_positives, covered in (
                (False, positives, rows),
                (True, total_positives - positives, total_rows - rows),
            ):
                if true_positives:
                    gain = true_positives * math.log2(
                        true_positives * total_rows / (covered * total_positives)
                    )
                    yield (gain, upper.bin - lower.bin), Condition(
                        feature_cols[feature_index], above, threshold
                    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Choose a threshold with few significant digits in the middle half of the interval, on the bins' asinh scale."""
    start, end = (math.asinh(value / _LINEAR_RANGE) for value in (low, high))
    q1, midpoint, q3 = (
        _LINEAR_RANGE * math.sinh(start + (end - start) * fraction)
        for fraction in (0.25, 0.5, 0.75)
    )
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            threshold
            for threshold in candidates
            if q1 <= threshold <= q3 and low <= threshold < high
        ),
        low,
    )


def _prune_rule(examples: DataFrame, rule: Rule, min_precision: float) -> Rule | None:
    """Return the rule prefix with the best pruning-set accuracy among those that meet ``min_precision``.

    Ties go to the shortest prefix. Return None if no prefix qualifies.
    """
    prefixes = [
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    ]
    agg_exprs = [
        F.expr(
            f"struct(count_if({prefix} AND pruning AND target) - count_if({prefix} AND pruning AND NOT target) AS net, "
            f"count_if({prefix} AND target) AS hits, count_if({prefix}) AS rows)"
        )
        for prefix in prefixes
    ]
    scores = {
        prefix: counts.net
        for prefix, counts in zip(prefixes, examples.agg(*agg_exprs).collect()[0])
        if counts.net >= 0 and (counts.hits + 1) / (counts.rows + 2) >= min_precision
    }
    return max(scores, key=scores.get, default=None)
