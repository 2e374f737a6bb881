"""A small feed-forward network in NumPy, run inside Spark tasks for
training and scoring.

Parameters travel as one flat float64 vector (2,625 numbers for 7→64→32→1)
so an epoch ships them to every task and averages them back with one
aggregation.  The maths here is a helper run on the rows of one partition
or one Arrow batch; partitioning, shuffling and averaging are Spark's.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def layer_sizes(n_in: int, hidden=(64, 32)) -> list[int]:
    return [n_in, *hidden, 1]


def n_params(sizes) -> int:
    return sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:]))


def unflatten(flat: np.ndarray, sizes):
    """``[(W, b), ...]`` views of the flat vector; ``W`` has shape (in, out)."""
    out, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        w = flat[at : at + a * b].reshape(a, b)
        at += a * b
        out.append((w, flat[at : at + b]))
        at += b
    return out


def init_params(sizes, seed: int) -> np.ndarray:
    """Uniform in ±1/sqrt(fan_in) for weights and biases, seeded."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(a)
        parts.append(rng.uniform(-bound, bound, size=a * b))
        parts.append(rng.uniform(-bound, bound, size=b))
    return np.concatenate(parts)


def forward(flat: np.ndarray, sizes, x: np.ndarray) -> np.ndarray:
    """Logits of the rows of ``x``."""
    h = x
    layers = unflatten(flat, sizes)
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def gradient(flat: np.ndarray, sizes, x: np.ndarray, y: np.ndarray, pos_weight: float) -> np.ndarray:
    """Gradient of :func:`loss_and_grad`'s loss, without the loss itself, which no training step needs."""
    layers = unflatten(flat, sizes)
    last = len(layers) - 1
    acts = [x]
    for i, (w, b) in enumerate(layers):
        h = acts[-1] @ w
        h += b
        acts.append(np.maximum(h, 0.0, out=h) if i < last else h)
    sig = 1.0 / (1.0 + np.exp(-acts[-1][:, 0]))
    delta = (((pos_weight * y + (1.0 - y)) * sig - pos_weight * y) / x.shape[0])[:, None]
    grad = np.empty_like(flat)
    for i, (gw, gb) in reversed(list(enumerate(unflatten(grad, sizes)))):
        np.matmul(acts[i].T, delta, out=gw)
        delta.sum(axis=0, out=gb)
        if i > 0:
            delta = delta @ layers[i][0].T
            delta *= acts[i] > 0
    return grad


def loss_and_grad(flat: np.ndarray, sizes, x: np.ndarray, y: np.ndarray, pos_weight: float):
    """Mean class-weighted binary cross-entropy on logits, and its gradient.

    loss = mean(-(w·y·log σ(z) + (1 - y)·log(1 - σ(z)))) with w the positive
    weight; computed with log-sum-exp forms so large logits stay finite.
    """
    z = forward(flat, sizes, x)
    loss = np.mean(pos_weight * y * np.logaddexp(0.0, -z) + (1.0 - y) * np.logaddexp(0.0, z))
    return float(loss), gradient(flat, sizes, x, y, pos_weight)


def adamw_step(p, g, m, v, t, lr=1e-3, wd=1e-4, b1=0.9, b2=0.999, eps=1e-8):
    """One decoupled-weight-decay Adam step in place; ``t`` counts from 1."""
    p *= 1.0 - lr * wd
    m *= b1
    m += (1.0 - b1) * g
    v *= b2
    v += (1.0 - b2) * g * g
    m_hat = m / (1.0 - b1**t)
    v_hat = v / (1.0 - b2**t)
    p -= lr * m_hat / (np.sqrt(v_hat) + eps)


def train_rows(p, m, v, t, sizes, x, y, pos_weight, batch, rng, lr, wd) -> int:
    """One pass over ``x`` in shuffled batches; returns the number of steps."""
    order = rng.permutation(x.shape[0])
    steps = 0
    for start in range(0, len(order), batch):
        idx = order[start : start + batch]
        steps += 1
        adamw_step(p, gradient(p, sizes, x[idx], y[idx], pos_weight), m, v, t + steps, lr, wd)
    return steps


def probability_column(flat, sizes, features: str = "scaled") -> Column:
    """Probability of each row's positive class, computed over Arrow batches
    with one matrix product per layer; the parameters travel with the task."""
    params = np.asarray(flat, dtype=np.float64)
    width = sizes[0]

    @F.pandas_udf("double")
    def probability(x: pd.DataFrame) -> pd.Series:
        z = forward(params, sizes, x.to_numpy(dtype=np.float64))
        return pd.Series(np.exp(-np.logaddexp(0.0, -z)))

    return probability(F.struct(*[F.col(features)[i].alias(f"x{i}") for i in range(width)]))
