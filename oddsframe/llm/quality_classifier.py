"""A text quality score learned from trusted good texts and unlabelled web text.

Bad texts need no labels: the classifier minimises the non-negative unbiased
risk of positive-unlabelled learning (Kiryo et al., 2017). It is fitted on all
texts: their measures are stored once, and each step of the fit is one Spark
aggregate over them. The model is a small set of weights, so scoring a corpus
is a Spark expression over text statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.text_statistics import add_statistics, ratios
from oddsframe.llm.texts import write_down

# Each measure enters as ramps that start at these shares of the unlabelled texts.
KNOTS = (0.0, 0.05, 0.5, 0.8, 0.9, 0.95)
# Weight of the squared weights in the fit.
DECAY = 1e-4
# The fit ends when a step promises to lower the risk by less than this, or after so many steps.
TOLERANCE, PASSES = 1e-5, 30


@dataclass
class QualityModel:
    """Ramps ``(measure, start, scale)`` with a weight each, and an intercept."""

    ramps: list[tuple[str, float, float]]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability that a text is good, from the measures of its statistics."""
        measures = ratios()
        total = F.lit(self.intercept)
        for (name, start, scale), weight in zip(self.ramps, self.weights):
            total = total + F.greatest(F.lit(0.0), F.least(
                F.lit(1.0), (measures[name] - start) / scale)) * weight
        return 1 / (1 + F.exp(-total))


@dataclass
class Risk:
    """A risk under some weights, and its slope and curvature there."""

    value: float
    slope: np.ndarray
    curve: np.ndarray


def find_ramps(measured: DataFrame) -> list[tuple[str, float, float]]:
    """Ramps between the quantiles ``KNOTS`` of every measure over all texts."""
    names = list(ratios())
    found = measured.agg(*[F.percentile_approx(n, [*KNOTS, 1.0]).alias(n) for n in names]).first()
    marks = {n: sorted(set(found[n] or [])) for n in names}
    return [(n, a, b - a) for n in names for a, b in zip(marks[n], marks[n][1:])]


def measure_risks(measured: DataFrame, ramps: list[tuple[str, float, float]], weights: np.ndarray,
                  prior: float) -> tuple[Risk, Risk]:
    """The risks of taking good texts for bad and bad ones for good, with the logistic loss.

    ``weights`` ends in the intercept. The first risk is measured on the trusted
    texts. The second is what remains of all texts once the share ``prior`` of
    good ones is taken out. Tasks add up their own texts: only sums are shuffled.
    """
    size = len(weights)

    def add_up(batches):
        sums = np.zeros((2, 2 + 2 * size + size * size))
        for batch in batches:
            columns = {n: batch[n].to_numpy(zero_copy_only=False) for n in {r[0] for r in ramps}}
            every = np.stack([*[np.clip((columns[n] - start) / scale, 0, 1)
                                for n, start, scale in ramps], np.ones(len(batch))], 1)
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for i, x in enumerate((every, every[trusted])):
                logit = x @ weights
                chance = 1 / (1 + np.exp(-logit))
                sums[i] += np.concatenate([
                    [len(x), np.logaddexp(0, logit).sum()], x.sum(axis=0), chance @ x,
                    ((x.T * (chance * (1 - chance))) @ x).ravel()])
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(sums.size), pa.int32()),
                                          "value": sums.ravel()})

    rows = (measured.mapInArrow(add_up, "at int, value double")
            .groupBy("at").agg(F.sum("value")).collect())
    sums = np.array([value for _, value in sorted(rows)]).reshape(2, -1)
    means = sums[:, 1:] / sums[:, :1]
    (any_loss, _, any_slope, any_curve), (loss, mean, slope, curve) = (
        np.split(m, [1, 1 + size, 1 + 2 * size]) for m in means)
    any_curve, curve = any_curve.reshape(size, size), curve.reshape(size, size)
    good = Risk(prior * (loss[0] - mean @ weights) + DECAY / 2 * weights @ weights,
                prior * (slope - mean) + DECAY * weights, prior * curve + DECAY * np.eye(size))
    return good, Risk(any_loss[0] - prior * loss[0], any_slope - prior * slope,
                      any_curve - prior * curve)


def fit_risk(measured: DataFrame, ramps: list[tuple[str, float, float]], prior: float
             ) -> np.ndarray:
    """Weights that minimise the non-negative risk: the first, plus the second where positive.

    With the logistic loss this sum is convex. Where the second risk would turn
    negative (the model has begun to fit single texts), it enters with the share
    of its slope that keeps it at zero. Each step is Newton's, halved until the
    risk falls.
    """
    weights, share = np.zeros(len(ramps) + 1), 1.0
    good, bad = measure_risks(measured, ramps, weights, prior)
    for _ in range(PASSES):
        curve = good.curve + share * bad.curve
        to_good, to_bad = np.linalg.solve(curve, np.stack([good.slope, bad.slope], 1)).T
        share = float(np.clip((bad.value - bad.slope @ to_good)
                              / max(bad.slope @ to_bad, 1e-12), 0, 1))
        step = -(to_good + share * to_bad)
        before = good.value + max(0, bad.value)
        expected = before - good.value - good.slope @ step - max(0, bad.value + bad.slope @ step)
        while expected > TOLERANCE:
            new = measure_risks(measured, ramps, weights + step, prior)
            if new[0].value + max(0, new[1].value) < before:
                break
            step, expected = step / 2, expected / 2
        else:
            break
        weights, (good, bad) = weights + step, new
    # Sums are added in any order; rounding makes the weights alike in every run.
    return np.round(weights, 6)


def share_of_good(good: int, labelled: int) -> float:
    """A careful estimate of the share of good texts: three standard errors below that of labels.

    Too low a share only makes the scores of good texts less sure. Too high a
    one makes the fit take bad texts for good to reach it.
    """
    share = min(good / labelled, 0.99)
    return max(share - 3 * (share * (1 - share) / labelled) ** 0.5, share / 2)


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all ``documents``, of which those labelled good are trusted.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Its rows labelled 0
    only enter the estimate of the share of good texts. Without labels every
    text scores one half.
    """
    known = labels.where("quality is not null and doc_id is not null")
    counts = known.agg(F.count("*"), F.sum((F.col("quality") == 1).cast("int"))).first()
    if not counts[1]:
        return QualityModel([], [], 0.0)
    prior = share_of_good(counts[1], counts[0])
    good = known.where("quality = 1").select("doc_id", F.lit(True).alias("_good")).distinct()
    measured = write_down(
        add_statistics(documents.select("doc_id", "text"))
        .select("doc_id", *[c.alias(n) for n, c in ratios().items()]).join(good, "doc_id", "left")
        .select(*ratios(), F.coalesce("_good", F.lit(False)).alias("trusted")), "text-measures")
    if measured.where("trusted").isEmpty():
        return QualityModel([], [], 0.0)
    ramps = find_ramps(measured)
    weights = fit_risk(measured, ramps, prior)
    return QualityModel(ramps, weights[:-1].tolist(), float(weights[-1]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) to every document.

    Null and empty texts are scored as texts without words. Input columns
    named ``score`` or like a text statistic are replaced.
    """
    return add_statistics(documents).withColumn("score", model.score())
