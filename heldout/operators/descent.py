"""Fixed-step full-batch gradient descent for linear models (the "descent job").

Every iteration is one pass over the training rows, packed into matrix blocks,
that computes the mean gradient of *all* requested variants at once, so a
sweep of k models costs one pass per iteration, not k.  Only sums (one double
per weight and variant) come back to the driver.

``average_local_fits`` needs a few passes only: each task descends on its own
blocks, and the weights of all tasks are averaged after every pass.

Updates, with margin m = w.x + b, s = 2y - 1 and step e_t = step / sqrt(t) (or constant):

========  ===============================
loss      row factor r
========  ===============================
hinge     -s if s*m < 1 else 0
logistic  1/(1 + exp(-m)) - y
squared   m - y
========  ===============================

g = mean(r x).  Penalty none: w <- w - e g; l2: w <- (1 - e lambda) w - e g;
l1: u = w - e g, w <- sign(u) max(0, |u| - e lambda).  An intercept, when
fitted, starts at 0, follows b <- b - e mean(r) and is never penalised.
Squared loss can also be trained from sufficient statistics (see
``heldout.operators.least_squares.descend_on_gram``), which needs one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions.vectors import dot_literal
from heldout.operators.blocks import Block, MatrixBlocks, pack_columns

LOSSES = ("hinge", "logistic", "squared")
PENALTIES = ("none", "l1", "l2")


@dataclass(frozen=True)
class Descent:
    """One linear model trained by fixed-step descent."""

    name: str
    loss: str
    penalty: str = "none"
    reg: float = 0.0
    step: float = 1.0
    iterations: int = 20
    intercept: bool = False
    decay: bool = True  # step / sqrt(t), or else a constant step

    def __post_init__(self):
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}")
        if self.penalty not in PENALTIES:
            raise ValueError(f"unknown penalty {self.penalty!r}")
        if self.iterations < 0 or self.step <= 0:
            raise ValueError("iterations must be >= 0 and step > 0")


@dataclass
class LinearModel:
    """Fitted linear weights: prediction margin = intercept + weights . x."""

    name: str
    weights: np.ndarray
    intercept: float = 0.0

    def margin(self, xs: Sequence[Column]) -> Column:
        return dot_literal(xs, self.weights.tolist(), self.intercept)


def penalised_update(w: np.ndarray, g: np.ndarray, eta: float, penalty: str, reg: float) -> np.ndarray:
    if penalty == "none":
        return w - eta * g
    if penalty == "l2":
        return (1.0 - eta * reg) * w - eta * g
    u = w - eta * g
    return np.sign(u) * np.maximum(0.0, np.abs(u) - eta * reg)


def sigmoid(m: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-m)) without overflow for large negative margins."""
    out = np.empty_like(m, dtype=float)
    pos = m >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-m[pos]))
    e = np.exp(m[~pos])
    out[~pos] = e / (1.0 + e)
    return out


def _row_factor_np(loss: str, m: np.ndarray, y: np.ndarray) -> np.ndarray:
    if loss == "hinge":
        s = 2.0 * y - 1.0
        return np.where(s * m < 1.0, -s, 0.0)
    if loss == "logistic":
        return sigmoid(m) - y
    return m - y


def mean_gradients(blocks: MatrixBlocks, losses: Sequence[str], weights: Sequence[np.ndarray],
                   intercepts: Sequence[float]) -> tuple[int, np.ndarray]:
    """(n, k x (d + 1) mean gradients) of k linear models over ``blocks`` in one pass."""
    k, d = len(losses), blocks.width
    w, b = np.array(weights, dtype=float).reshape(k, d).T, np.array(intercepts, dtype=float)

    def partial(parts: Iterator[Block]) -> np.ndarray:
        gradients, n = np.zeros((k, d + 1)), 0
        for block in parts:
            margins = block.times(w) + b
            factors = np.column_stack([_row_factor_np(loss, margins[:, i], block.y) for i, loss in enumerate(losses)])
            gradients[:, :d] += block.columns_times(factors).T
            gradients[:, d] += factors.sum(axis=0)
            n += len(block.y)
        return np.append(gradients, n)

    total = blocks.sums(k * (d + 1) + 1, partial)
    n = int(round(total[-1]))
    if n == 0:
        raise ValueError("descent needs at least one training row")
    return n, total[:-1].reshape(k, d + 1) / n


def _checked(specs: Sequence[Descent], width: int) -> dict[str, LinearModel]:
    """A model of zeros for each spec."""
    if len({s.name for s in specs}) != len(specs):
        raise ValueError("spec names must be unique")
    return {s.name: LinearModel(s.name, np.zeros(width), 0.0) for s in specs}


def _step(model: LinearModel, spec: Descent, t: int, gradient: np.ndarray, reg_factors: dict[str, np.ndarray]) -> None:
    """Move ``model`` by step ``t`` along the mean gradient, whose last entry is the intercept's."""
    eta = spec.step / math.sqrt(t) if spec.decay else spec.step
    reg = spec.reg * reg_factors[spec.penalty] if spec.penalty in reg_factors else spec.reg
    model.weights = penalised_update(model.weights, gradient[:-1], eta, spec.penalty, reg)
    if spec.intercept:
        model.intercept = model.intercept - eta * float(gradient[-1])
    if not (np.all(np.isfinite(model.weights)) and math.isfinite(model.intercept)):
        raise ArithmeticError(f"descent diverged for {spec.name} at iteration {t}")


def descend(blocks: MatrixBlocks, specs: Sequence[Descent],
            reg_factors: dict[str, np.ndarray] | None = None) -> dict[str, LinearModel]:
    """Train every spec on the same blocks, one pass for all of them per iteration.

    ``reg_factors`` optionally scales the penalty per coordinate, by penalty
    kind ('l1' or 'l2'); standardised training uses it to keep the penalty on
    the original weights.  Raises when any weight stops being finite.
    """
    models = _checked(specs, blocks.width)
    for t in range(1, max((s.iterations for s in specs), default=0) + 1):
        active = [s for s in specs if t <= s.iterations]
        _, gradients = mean_gradients(blocks, [s.loss for s in active], [models[s.name].weights for s in active],
                                      [models[s.name].intercept for s in active])
        for spec, gradient in zip(active, gradients):
            _step(models[spec.name], spec, t, gradient, reg_factors or {})
    return models


def average_local_fits(blocks: MatrixBlocks, specs: Sequence[Descent], reg_factors: dict[str, np.ndarray] | None = None,
                       passes: int = 5) -> dict[str, LinearModel]:
    """Train every spec in ``passes`` passes, whatever its number of iterations.

    In a pass, each task takes all iterations on each of its blocks, one block
    after the other, from the weights that the pass began with; the weights of
    all tasks are then averaged by their rows.  Steps shrink from pass to pass.
    The result is near that of full-batch descent if rows are stored in no
    particular order, but depends on how they are dealt to blocks.
    """
    models, d = _checked(specs, blocks.width), blocks.width
    for turn in range(1, passes + 1):
        def partial(parts: Iterator[Block], turn: int = turn) -> np.ndarray:
            own = {name: LinearModel(name, m.weights.copy(), m.intercept) for name, m in models.items()}
            n, blocks_seen = 0, 0
            for block in parts:
                for spec in specs:
                    model = own[spec.name]
                    for t in range(1, spec.iterations + 1):
                        margin = block.times(model.weights[:, None])[:, 0] + model.intercept
                        factor = _row_factor_np(spec.loss, margin, block.y) / len(block.y)
                        _step(model, spec, (turn + blocks_seen) * t, np.append(block.columns_times(factor[:, None]), factor.sum()),
                              reg_factors or {})
                n, blocks_seen = n + len(block.y), blocks_seen + 1
            return np.concatenate([*[np.append(m.weights, m.intercept) * n for m in own.values()], [n]])

        total = blocks.sums(len(specs) * (d + 1) + 1, partial)
        if not total[-1]:
            raise ValueError("descent needs at least one training row")
        for spec, mean in zip(specs, total[:-1].reshape(-1, d + 1) / total[-1]):
            models[spec.name] = LinearModel(spec.name, mean[:d], float(mean[d]))
    return models


def fit_descent(df: DataFrame, x_cols: Sequence[str], label: str, specs: Sequence[Descent]) -> dict[str, LinearModel]:
    """Train every spec on ``df`` (scalar feature columns ``x_cols``, numeric ``label``), whose rows are packed first."""
    return descend(pack_columns(df, x_cols, label), specs)


def fit_descent_standardized(df: DataFrame, x_cols: Sequence[str], label: str,
                             specs: Sequence[Descent], passes: int | None = None) -> dict[str, LinearModel]:
    """Descent run on centred, unit-variance features, returned as weights of the original features.

    The objective is unchanged (the penalty still applies to the original
    weights, through per-coordinate penalty factors); only the geometry of the
    steps improves, which matters when features have very different scales.
    Every spec must fit an intercept, which absorbs the centring.  With
    ``passes``, tasks descend on their own and their weights are averaged.
    """
    if not all(s.intercept for s in specs):
        raise ValueError("standardised descent needs an intercept in every spec")
    row = df.agg(*[F.avg(F.col(c).cast("double")) for c in x_cols],
                 *[F.stddev_pop(F.col(c).cast("double")) for c in x_cols]).first()
    d = len(x_cols)
    mu = np.array([0.0 if v is None else float(v) for v in row[:d]])
    sd = np.array([0.0 if v is None else float(v) for v in row[d:]])
    live = sd > 0
    safe = np.where(live, sd, 1.0)
    z = df.select(*[(((F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))) if ok else F.lit(0.0)).alias(c)
                    for c, m, s, ok in zip(x_cols, mu, safe, live)], F.col(label))
    factors = {"l1": np.where(live, 1.0 / safe, 0.0), "l2": np.where(live, 1.0 / safe ** 2, 0.0)}
    blocks = pack_columns(z, x_cols, label)
    fitted = average_local_fits(blocks, specs, factors, passes) if passes else descend(blocks, specs, factors)
    out = {}
    for name, m in fitted.items():
        w = np.where(live, m.weights / safe, 0.0)
        out[name] = LinearModel(name, w, m.intercept - float(np.sum(w * mu)))
    return out
