"""Readable quality rules learned from labelled text statistics.

The result is a decision list: rules are tried in order and the first whose
conditions all hold decides. It is applied as one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.text_statistics import add_statistics, ratios

# Labelled texts that rules are learned from, at most.
SAMPLE = 20_000
# A rule may reject texts only if at least this share of those it meets is bad.
PRECISION = 0.9
# Thresholds tried for each measure: this many of its quantiles.
CUTS = 64


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold`` or, with ``above`` false, ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<='} {self.threshold:.6g}"


class DecisionList:
    """Ordered rules, each a conjunction of conditions that rejects a text."""

    def __init__(self, rules: list[list[Condition]]):
        self.rules = rules

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, r)) for r in self.rules) \
            + "\nelse keep"

    def rejected_by(self) -> Column:
        """Number of the first rule that rejects the text, from 1; null if none does."""
        measures, verdict = ratios(), None
        for number, rule in enumerate(self.rules, 1):
            holds = F.lit(True)
            for c in rule:
                value = measures[c.measure]
                holds = holds & (value >= c.threshold if c.above else value <= c.threshold)
            verdict = (F if verdict is None else verdict).when(holds, number)
        return F.lit(None).cast("int") if verdict is None else verdict


def _met(values: np.ndarray, names: list[str], rule: list[Condition]) -> np.ndarray:
    met = np.ones(len(values), bool)
    for c in rule:
        column = values[:, names.index(c.measure)]
        met &= column >= c.threshold if c.above else column <= c.threshold
    return met


def _grow(values: np.ndarray, bad: np.ndarray, names: list[str]) -> list[Condition]:
    """Add the condition with the highest information gain until only bad texts are met."""
    rule, inside = [], np.ones(len(bad), bool)
    while inside.any() and not bad[inside].all():
        share = bad[inside].mean()
        best = (0.0, None, None)
        for i, name in enumerate(names):
            column = values[:, i]
            for cut in np.unique(np.quantile(column[inside], np.linspace(0, 1, CUTS))):
                for above in (True, False):
                    met = inside & (column >= cut if above else column <= cut)
                    hits = int((met & bad).sum())
                    if not hits or share == 0:
                        continue
                    gain = hits * (np.log2(hits / met.sum()) - np.log2(share))
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(name, above, float(cut)), met
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[2]
    return rule


def _prune(rule: list[Condition], values: np.ndarray, bad: np.ndarray,
           names: list[str]) -> list[Condition]:
    """The leading conditions that serve best on texts the rule was not grown on."""
    def worth(length: int) -> float:
        met = _met(values, names, rule[:length])
        hits = int((met & bad).sum())
        return (hits - (int(met.sum()) - hits)) / max(1, int(met.sum()))

    return rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else []


def cover(values: np.ndarray, bad: np.ndarray, names: list[str],
          precision: float = PRECISION) -> list[list[Condition]]:
    """Sequential covering: learn a rule, set aside the texts it meets, repeat.

    Every third text is held back to prune rules and to judge them; learning
    ends with the first rule that is not precise enough there.
    """
    rules, left = [], np.ones(len(bad), bool)
    held = np.arange(len(bad)) % 3 == 2
    while (left & bad & ~held).any():
        grow, judge = left & ~held, left & held
        rule = _prune(_grow(values[grow], bad[grow], names), values[judge], bad[judge], names)
        met = _met(values, names, rule) & left
        if not rule or not (met & bad).any() or bad[met].mean() < precision \
                or (met & judge).any() and bad[met & judge].mean() < precision:
            break
        rules.append(rule)
        left &= ~met
    return rules


def learn_rules(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                precision: float = PRECISION) -> DecisionList:
    """Learn rules from up to ``sample`` labelled texts, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0: bad, 1: good; null is
    ignored). Without bad examples the list is empty and keeps every text.
    """
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (add_statistics(texts)
            .select("doc_id", "quality", *[c.alias(n) for n, c in ratios().items()])
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").collect())
    if not rows:
        return DecisionList([])
    values = np.array([r[2:] for r in rows], float)
    return DecisionList(cover(values, np.array([r[1] == 0 for r in rows]), list(ratios()),
                              precision))


def apply_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics and ``rejected_by``: the first rule met, or null.

    Null and empty texts are judged as texts without words. Input columns with
    these names are replaced.
    """
    return add_statistics(documents).withColumn("rejected_by", rules.rejected_by())
