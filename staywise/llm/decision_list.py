"""Decision list learning by sequential covering, based on Cohen, "Fast effective rule induction" (1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Statistics | Column) -> np.ndarray | Column:
        """Evaluate the condition on feature arrays or a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the label to predict when they all match."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def holds(self, features: Statistics | Column) -> np.ndarray | Column:
        """Evaluate the rule on feature arrays or a struct column."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match determines the prediction. ``str()`` returns a Spark SQL expression."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Column) -> Column:
        """Return the predicted label for a struct column of features."""
        return self._first(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Column) -> Column:
        """Return the first matching rule as text, or null if the default applies."""
        return self._first(
            features, [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _first(self, features: Column, values: Sequence, default: Column) -> Column:
        cases = F.when(F.lit(False), default)
        for rule, value in zip(self.rules, values, strict=True):
            cases = cases.when(rule.holds(features), value)
        return cases.otherwise(default)

    def __str__(self) -> str:
        cases = "".join(f"  WHEN {rule} THEN {rule.verdict}\n" for rule in self.rules)
        return (
            f"CASE\n{cases}  ELSE {self.default}\nEND" if cases else str(self.default)
        )


def learn_decision_list(
    features: Statistics, labels: np.ndarray, min_support: int = 3
) -> DecisionList:
    """Learn rules that cover the minority class. The default is the majority class, or true on a tie.

    Each rule is grown on two thirds of the uncovered examples and pruned on the rest. Learning stops at
    the first rule with at most 50% precision on the pruning set, or with fewer than ``min_support``
    true positives across both sets. Examples should be in random order.
    """
    default = bool(2 * labels.sum() >= len(labels))
    positive = labels != default
    uncovered = np.ones(len(labels), bool)
    rules = []
    while (uncovered & positive).sum() >= min_support:
        rank_in_class = np.where(
            positive, np.cumsum(uncovered & positive), np.cumsum(uncovered & ~positive)
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        conditions = _grow_rule(features, positive, uncovered & ~prune_mask)
        candidates = [
            Rule(tuple(conditions[:length]), not default)
            for length in range(1, len(conditions) + 1)
        ]
        margins = [
            np.where(positive, 1, -1)[prune_mask & rule.holds(features)].sum()
            for rule in candidates
        ]
        if max(margins, default=0) <= 0:
            break
        rule = candidates[np.argmax(margins)]
        if (uncovered & positive & rule.holds(features)).sum() < min_support:
            break
        rules.append(rule)
        uncovered &= ~rule.holds(features)
    return DecisionList(tuple(rules), default)


def _grow_rule(
    features: Statistics, positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until only positive examples are covered."""
    conditions = []
    while (covered & positive).any() and (covered & ~positive).any():
        splits = [
            _find_best_split(name, values[covered], positive[covered])
            for name, values in features.items()
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, positive: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, relative gap around the threshold, and condition for a feature's best split."""
    unique_values, bin_ids = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    total_below = np.cumsum(np.bincount(bin_ids))[:-1]
    positives_below = np.cumsum(np.bincount(bin_ids, positive))[:-1]
    covered_counts = np.stack([total_below, len(values) - total_below])
    true_positives = np.stack([positives_below, positive.sum() - positives_below])
    gains = true_positives * np.log(
        np.maximum(true_positives, 1) / covered_counts / positive.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    low, high = unique_values[split_index : split_index + 2].tolist()
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(name, bool(above), _round_number_between(low, high)),
    )


def _round_number_between(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )
