"""Probabilistic record linkage using the Fellegi-Sunter model (JASA 1969).

Each candidate pair is described by an agreement level per field. Spark counts the pairs per agreement pattern, and
expectation-maximization runs on those counts, so its input has only one row per pattern.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior strength as a pseudocount of pairs, so the prior dominates only when there is little data.
_PRIOR_PAIRS = 10.0
_MAX_STEPS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Comparison:
    """A field's agreement ``level`` (zero-based, null if unknown) and the prior m- and u-probabilities per level."""

    level: Column
    among_matches: tuple[float, ...]
    among_others: tuple[float, ...]


def with_comparison_levels(
    pairs: DataFrame, comparisons: Mapping[str, Comparison]
) -> DataFrame:
    """Add an agreement level column for each comparison, named after the comparison."""
    return pairs.withColumns(
        {name: comparison.level for name, comparison in comparisons.items()}
    )


def with_match_probability(
    pairs: DataFrame, comparisons: Mapping[str, Comparison], certain: str
) -> DataFrame:
    """Add ``match_probability`` to pairs with agreement levels. Pairs flagged ``certain`` count as known matches."""
    patterns = sorted(
        pairs.fillna(-1, list(comparisons))
        .groupBy(*comparisons, certain)
        .count()
        .collect()
    )
    table = np.array(patterns, dtype=np.int64).reshape(-1, len(comparisons) + 2)
    prior_logit, weights = _fit_match_weights(
        table[:, :-2], table[:, -2] == 1, table[:, -1], list(comparisons.values())
    )
    terms = (
        f"nvl(get(array({', '.join(f'{weight!r}D' for weight in level_weights.tolist())}), {name}), 0)"
        for name, level_weights in zip(comparisons, weights)
    )
    return pairs.withColumn(
        "match_probability",
        F.expr(
            f"IF({certain}, 1D, 1 / (1 + exp(-({prior_logit!r}D + {' + '.join(terms)}))))"
        ),
    )


def _fit_match_weights(
    levels: np.ndarray,
    certain: np.ndarray,
    counts: np.ndarray,
    fields: list[Comparison],
) -> tuple[float, list[np.ndarray]]:
    """Estimate the prior log odds of a match and each field's per-level match weights by expectation-maximization."""

    def log_probs(
        field_index: int, pair_counts: np.ndarray, prior: tuple[float, ...]
    ) -> np.ndarray:
        known = levels[:, field_index] >= 0
        totals = np.bincount(
            levels[known, field_index], pair_counts[known], len(prior)
        ) + _PRIOR_PAIRS * np.array(prior)
        return np.log(totals / totals.sum())

    matches = non_matches = np.zeros(len(counts))
    for _ in range(_MAX_STEPS):
        prior_logit = float(np.log((matches.sum() + 1) / (non_matches.sum() + 1)))
        weights = [
            log_probs(index, matches, field.among_matches)
            - log_probs(index, non_matches, field.among_others)
            for index, field in enumerate(fields)
        ]
        # The appended zero is the weight for level -1 (unknown agreement).
        logits = prior_logit + sum(
            np.append(weight, 0)[levels[:, index]]
            for index, weight in enumerate(weights)
        )
        expected_matches = counts * np.where(certain, 1, 1 / (1 + np.exp(-logits)))
        if np.allclose(expected_matches, matches, rtol=_TOLERANCE, atol=0):
            break
        matches, non_matches = expected_matches, counts - expected_matches
    return prior_logit, weights
