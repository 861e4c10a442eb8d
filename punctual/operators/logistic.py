"""L2-regularized logistic regression by Newton's method, one pass per iteration.

The objective is the mean log-loss plus ||w||^2 / (2 C n), intercept not
penalised; it is strictly convex, so its optimum is unique.  With few
features, Newton's method reaches it to machine precision in a handful of
iterations, each one pass over the rows: every task adds up the gradient,
Hessian and loss of its Arrow batches (numpy inside the task), these sums are
added up by a grouped aggregation, and only the (d + 1)^2 numbers of the
Hessian reach the driver, where the small linear system is solved.  A
quasi-Newton solver needs tens of passes for the same precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LogisticModel:
    coefficients: np.ndarray
    intercept: float
    iterations: int = 0

    def margin(self, col: str = "features") -> Column:
        w = F.array(*[F.lit(float(v)) for v in self.coefficients])
        dot = F.aggregate(F.zip_with(F.col(col), w, lambda x, c: x * c), F.lit(0.0), lambda acc, v: acc + v)
        return dot + F.lit(float(self.intercept))

    def probability(self, col: str = "features") -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(col)))

    def to_dict(self) -> dict:
        return {"coefficients": [float(v) for v in self.coefficients], "intercept": float(self.intercept)}

    @classmethod
    def from_dict(cls, d: dict) -> "LogisticModel":
        return cls(coefficients=np.array(d["coefficients"], dtype=float), intercept=float(d["intercept"]))


def _slopes(z: np.ndarray, y: np.ndarray, loss: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's loss and its first and second derivative by the margin ``z``, for labels 0/1."""
    if loss == "squared_hinge":
        sign = 2 * y - 1
        short = np.maximum(1 - sign * z, 0)
        return short**2, -2 * sign * short, 2.0 * (short > 0)
    p = 1.0 / (1.0 + np.exp(-z))
    return np.logaddexp(0.0, z) - y * z, p - y, p * (1.0 - p)


def _pass(
    rows: DataFrame, beta: np.ndarray, loss: str = "log", lift: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Sum of log-loss, gradient and Hessian (labels 0/1) over all rows at ``beta``."""
    d1 = len(beta)
    upper = np.triu_indices(d1)  # the Hessian is symmetric

    def partial(batches):
        values = np.zeros(2 + d1 + len(upper[0]))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            x = np.hstack([lift(x) if lift else x, np.ones((len(pdf), 1))])
            y = pdf["label"].to_numpy(dtype=np.float64)
            total, first, second = _sums(x, y, beta, loss)
            values += np.concatenate([[total, float(len(y))], first, second[upper]])
        if values[1]:
            yield pd.DataFrame({"pos": np.arange(len(values), dtype=np.int32), "v": values})

    sums = rows.mapInPandas(partial, "pos int, v double").groupBy("pos").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros(2 + d1 + len(upper[0]))
    out[sums["pos"].to_numpy()] = sums["v"].to_numpy()
    hessian = np.zeros((d1, d1))
    hessian[upper] = hessian.T[upper] = out[2 + d1 :]
    return out[0], out[2 : 2 + d1], hessian, int(out[1])


def _sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray, loss: str) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum of the loss, its gradient and its Hessian over the given rows (the last column of ``x`` is 1)."""
    each, first, second = _slopes(x @ beta, y, loss)
    weighted = x * np.sqrt(second)[:, None]
    return float(each.sum()), x.T @ first, weighted.T @ weighted


def _newton(evaluate, beta: np.ndarray, C: float, max_iter: int, tol: float) -> LogisticModel:
    """Minimise the penalised mean loss, whose sums over all rows ``evaluate`` gives for any coefficients."""
    d1 = len(beta)
    penalty = np.ones(d1)
    penalty[-1] = 0.0
    loss_sum, g, h, n = evaluate(beta)
    lam = 1.0 / (C * n) if n else 0.0

    def objective(loss_sum, b):
        return loss_sum / n + 0.5 * lam * float(np.sum(penalty * b * b))

    obj = objective(loss_sum, beta)
    it = 0
    for it in range(1, max_iter + 1):
        grad = g / n + lam * penalty * beta
        hess = h / n + lam * np.diag(penalty)
        step = np.linalg.solve(hess + 1e-14 * np.eye(d1), grad)
        t = 1.0
        while True:
            cand = beta - t * step
            c_loss, c_g, c_h, _ = evaluate(cand)
            c_obj = objective(c_loss, cand)
            if c_obj <= obj - 1e-4 * t * float(grad @ step) or t < 1e-6 or not math.isfinite(obj):
                break
            t *= 0.5
        if c_obj > obj:
            break
        moved = np.max(np.abs(cand - beta))
        beta, obj, g, h = cand, c_obj, c_g, c_h
        if moved <= tol * (1.0 + np.max(np.abs(beta))):
            break
    return LogisticModel(coefficients=beta[:-1], intercept=float(beta[-1]), iterations=it)


def fit_matrix(x: np.ndarray, y: np.ndarray, C: float, max_iter: int = 100, tol: float = 1e-12, loss: str = "log") -> LogisticModel:
    """The fit of ``fit_logistic`` on rows that one task holds."""
    x = np.hstack([x, np.ones((len(x), 1))])
    return _newton(lambda beta: (*_sums(x, y, beta, loss), len(y)), np.zeros(x.shape[1]), C, max_iter, tol)


def fit_logistic(
    rows: DataFrame,
    C: float,
    width: int,
    max_iter: int = 100,
    tol: float = 1e-12,
    loss: str = "log",
    start: np.ndarray | None = None,
    lift: Callable[[np.ndarray], np.ndarray] | None = None,
    keep: bool = True,
) -> LogisticModel:
    """Fit on (features array<double>, label 0/1) rows; exact optimum of the penalised mean loss.

    ``loss`` may be "squared_hinge", which gives a linear support vector
    classifier; ``start`` (coefficients, then the intercept) saves passes when a
    similar model is known.  ``lift`` maps a matrix of features to the ``width``
    columns to fit on; they are made anew in each pass, so a wide map takes no
    memory for all rows.  Without ``keep`` the rows are not stored between passes,
    for those that come from a stored table."""
    start = np.zeros(width + 1) if start is None else start
    data = rows.select("features", F.col("label").cast("double").alias("label"))
    if keep:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    model = _newton(lambda beta: _pass(data, beta, loss, lift), start, C, max_iter, tol)
    if keep:
        data.unpersist()
    return model
