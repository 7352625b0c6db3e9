"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the remaining examples, then pruned and validated on the other
third. If it is accepted, the examples it covers are removed before the next rule is learned.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_COMPARISONS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a statistic with a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy array or a Spark column."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. Each rule is a conjunction of conditions."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Return the text of the first rule matching the `statistics` struct, or null if none do."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                operator.and_, [cond.holds(statistics[cond.statistic]) for cond in rule]
            )
            case_expr = case_expr.when(matches, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the `positive` examples. Examples must be in random order.

    A rule must cover at least `min_support` positives and reach `min_precision`, both overall and
    on its pruning set. The list is empty unless both classes are present.
    """
    rules = []
    remaining = np.ones(len(positive), bool)
    while positive[remaining].any() and not positive[remaining].all():
        holdout = np.zeros_like(remaining)
        for class_mask in (positive, ~positive):
            holdout[np.flatnonzero(remaining & class_mask)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(statistics, positive, remaining & ~holdout),
            statistics,
            positive,
            holdout,
        )
        covered = remaining & _coverage_mask(rule, statistics)
        covered_labels = [
            positive[mask] for mask in (covered, covered & holdout) if mask.any()
        ]
        meets_precision = all(
            labels.mean() >= min_precision for labels in covered_labels
        )
        if not (rule and meets_precision and positive[covered].sum() >= min_support):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(
    rule: Sequence[Condition], statistics: Mapping[str, np.ndarray]
) -> np.ndarray:
    return np.logical_and.reduce(
        [cond.holds(statistics[cond.statistic]) for cond in rule]
    )


def _grow_rule(
    statistics: Mapping[str, np.ndarray], positive: np.ndarray, mask: np.ndarray
) -> Rule:
    """Add the highest-gain condition until only positives are covered or no gain is possible."""
    rule = []
    while not positive[mask].all():
        candidates = [
            candidate
            for name, values in statistics.items()
            for candidate in _find_best_conditions(name, values[mask], positive[mask])
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        mask = mask & _coverage_mask([condition], statistics)
    return tuple(rule)


def _find_best_conditions(
    name: str, values: np.ndarray, positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (FOIL gain, relative margin, condition) for the best split in each direction.

    The margin breaks ties in gain: a wider gap around the threshold generalizes better.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_positive = np.cumsum(np.bincount(inverse, positive))[:-1]
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    counts = {
        "<=": (n_positive, n_covered),
        ">": (positive.sum() - n_positive, len(values) - n_covered),
    }
    best = []
    for comparison, (n_positive, n_covered) in counts.items():
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / positive.mean()
        )
        lower, upper = unique_values[gains.argmax() :][:2]
        condition = Condition(name, comparison, float(lower + upper) / 2)
        best.append(
            (
                round(gains.max(), 9),
                (upper - lower) / (abs(upper) + abs(lower)),
                condition,
            )
        )
    return best


def _prune_rule(
    rule: Rule,
    statistics: Mapping[str, np.ndarray],
    positive: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Drop trailing conditions if that increases covered positives minus negatives within `mask`."""

    def score_prefix(length: int) -> tuple[int, int]:
        labels = positive[mask & _coverage_mask(rule[:length], statistics)]
        return 2 * labels.sum() - len(labels), length

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
