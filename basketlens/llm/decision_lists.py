"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995).

Each iteration grows a conjunction of threshold conditions on two thirds of the examples, prunes it
on the other third, and removes the examples it covers. The result is a short, interpretable list.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        return np.all(
            [condition.holds(examples) for condition in self.conditions], axis=0
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule_sql(rules: Sequence[Rule]) -> str:
    """Return a CASE expression for the text of the first matching rule, or null if none match."""
    branches = "".join(f"WHEN {rule} THEN '{rule}' " for rule in rules)
    return f"CASE {branches}END" if rules else "CAST(NULL AS STRING)"


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive examples.

    The list ends before the first rule that covers fewer than `min_support` new positives, or
    whose precision on the holdout (pruning) set is below `min_precision`.
    """
    rng = np.random.default_rng(0)
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    while (uncovered & is_positive).sum() >= min_support:
        holdout_mask = np.zeros_like(uncovered)
        for class_mask in (is_positive, ~is_positive):
            holdout_mask[
                rng.permutation(np.flatnonzero(uncovered & class_mask))[::3]
            ] = True
        conditions = _grow_rule(examples, is_positive, uncovered & ~holdout_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, examples, is_positive, holdout_mask)
        covered = rule.covers(examples) & uncovered
        holdout_labels = is_positive[covered & holdout_mask]
        meets_precision = (
            len(holdout_labels) > 0 and holdout_labels.mean() >= min_precision
        )
        if not meets_precision or is_positive[covered].sum() < min_support:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until no negative is covered or none helps."""
    conditions = []
    while not is_positive[covered].all():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(
                feature, values[covered], is_positive[covered]
            )
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[0])[1])
        covered = covered & conditions[-1].holds(examples)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best positive-gain split in each direction as (score, condition) pairs.

    Scores compare by information gain, with ties broken by the wider normalized gap.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not is_positive.any():
        return []
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, is_positive))[:-1]
    splits = []
    for above in (False, True):
        row_counts = len(values) - rows_below if above else rows_below
        positive_counts = (
            is_positive.sum() - positives_below if above else positives_below
        )
        gains = positive_counts * np.log(
            np.maximum(positive_counts, 1) / row_counts / is_positive.mean()
        )
        best_index = gains.argmax()
        low, high = unique_values[best_index : best_index + 2].tolist()
        if gains[best_index] > 1e-9:
            score = gains[best_index], (high - low) / values.std()
            splits.append(
                (score, Condition(feature, above, _pick_round_threshold(low, high)))
            )
    return splits


def _pick_round_threshold(low: float, high: float) -> float:
    """Return a value with few significant digits in the middle half of the interval, else `low`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_positive: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the rule prefix with the lowest holdout error, preferring the shortest on ties."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    example_scores = np.where(is_positive, 1, -1) * holdout_mask
    return max(prefixes, key=lambda rule: example_scores[rule.covers(examples)].sum())
