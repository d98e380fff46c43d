"""An interpretable, rule-based quality classifier over text statistics.

Candidate rules are the decision paths of boosted trees, and L1 regularization selects and weights a
small subset (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). The rules
compile to a single Spark expression, so stored statistics can be rescored without a Python UDF.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.logistic import fit_logistic
from tickwire.llm.rule_trees import Rule, generate_candidate_rules
from tickwire.llm.sampling import (
    filter_binary_labels,
    sample_by_hash,
    join_labelled_texts,
)
from tickwire.llm.text_statistics import STATISTICS, compute_text_statistics

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
L1_PENALTY = 1.0


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose logit is ``intercept`` plus the weights of all matching rules."""

    weights: dict[Rule, float]
    intercept: float

    def compile(self, statistics: Column) -> Column:
        """Build a native Spark expression that scores a struct of statistics from 0 to 1."""
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``statistics`` for every row, even if its id is null.

        A null or empty text is scored with all statistics equal to 0.
        """
        stats_df = docs.select(
            "doc_id", compute_text_statistics("text").alias("statistics")
        )
        score = self.compile(F.col("statistics"))
        return stats_df.select("doc_id", score.alias("score"), "statistics")

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    lasso: float = L1_PENALTY,
) -> RuleEnsemble:
    """Fit a rule ensemble on documents whose ``doc_id`` has a ``label`` of 1 (good) or 0.

    Samples at most ``max_examples`` labels and collects only the labels and text statistics to the
    driver. A larger ``lasso`` selects fewer rules. Rows with a null id or label are ignored, and
    identical examples are deduplicated. With no labels, every score is 0.5.
    """
    examples = join_labelled_texts(
        docs, sample_by_hash(filter_binary_labels(labels), "doc_id", max_examples)
    )
    stats_df = examples.select(
        "label", compute_text_statistics("text").alias("statistics")
    )
    table = stats_df.select("label", "statistics.*").distinct().toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    is_good = table["label"].to_numpy()

    # Deduplicate rules that match the same examples, keeping the first, which is the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in generate_candidate_rules(statistics, is_good):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    feature_rows = [np.flatnonzero(_evaluate_rule(rule, statistics)) for rule in rules]
    weights, intercept = fit_logistic(feature_rows, is_good, lasso)
    return RuleEnsemble(
        {rules[i]: float(weights[i]) for i in np.flatnonzero(weights)}, intercept
    )


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.test(statistics) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced binary tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
