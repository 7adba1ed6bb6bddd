"""Logistic regression on hashed features, learned with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    """``rate`` and ``smoothing`` set each coordinate's step, ``l1`` drops weak features, ``l2`` shrinks the rest."""

    bits: int = 18
    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 0.5
    l2: float = 1.0
    passes: int = 4


class Learner:
    """The accumulated gradients of each coordinate; weights follow from them in closed form."""

    def __init__(self, settings: Settings):
        self.settings = settings
        self.pull = np.zeros((1 << settings.bits) + 1)
        self.squares = np.zeros((1 << settings.bits) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        s, pull = self.settings, self.pull[at]
        size = np.maximum(np.abs(pull) - s.l1, 0.0)
        return -np.sign(pull) * size / ((s.smoothing + np.sqrt(self.squares[at])) / s.rate + s.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float, importance: float = 1.0) -> None:
        """One step on an example with distinct features ``at``."""
        weights = self.weights(at)
        gradient = importance * (sigmoid(weights @ values) - label) * values
        squares = self.squares[at]
        grown = squares + gradient * gradient
        self.pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.settings.rate * weights
        self.squares[at] = grown


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


#: Turns a column of texts into (text, feature, value) arrays in text order, features distinct within a text.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
TEXTS_AT_ONCE = 256


def _trainer(featurize: Featurizer, settings: Settings):
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                text, feature, value = featurize(part["text"])
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
                for i, (order, label) in enumerate(zip(part["order"].to_pylist(), part["label"].to_pylist())):
                    own = slice(bounds[i], bounds[i + 1])
                    examples.append((order, label, np.append(feature[own], 1 << settings.bits).astype(np.int32),
                                     np.append(value[own], 1.0).astype(np.float32)))
        examples.sort(key=lambda e: (e[0], e[1]))
        positive = sum(e[1] for e in examples)
        learner = Learner(settings)
        if 0 < positive < len(examples):
            # both classes pull alike, up to a factor that keeps rare labels from dominating
            lift = min(4.0, (len(examples) - positive) / positive) ** 0.5
            for _ in range(settings.passes):
                for _, label, at, value in examples:
                    learner.learn(at, value, label, lift if label else 1.0)
        else:
            learner.pull[-1] = -np.sign(positive - 0.5) * (settings.l1 + 4.0 * (1 / settings.rate + settings.l2))
        weights = learner.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])
    return run


def train(examples: DataFrame, featurize: Featurizer, settings: Settings, sample: int = 24_000,
          part: int = 6_000) -> np.ndarray:
    """Weights learned from ``examples`` (``order`` bigint, ``text``, ``label`` 0 or 1); the last is the intercept.

    Examples are shuffled by ``order``. About ``sample`` of them are used if there
    are more. Parts of about ``part`` examples are learned in separate tasks, and
    the weights are averaged, so neither a task nor the driver holds more than a
    part or one weight vector. Without examples all weights are zero.
    """
    size = 1 << settings.bits
    examples = examples.where("label is not null and text is not null")
    count = examples.count()
    share = min(1.0, sample / max(count, 1))
    parts = max(1, round(count * share / part))
    spread = F.pmod("order", F.lit(1_000_000))
    drawn = examples.where(spread < share * 1_000_000).withColumn("part", F.pmod(F.xxhash64("order"), F.lit(parts)))
    learned = (drawn.groupBy("part").applyInArrow(_trainer(featurize, settings), "feature long, weight double")
               .groupBy("feature").agg((F.sum("weight") / parts).alias("weight")).toPandas())
    weights = np.zeros(size + 1)
    weights[learned["feature"].to_numpy(dtype=np.int64)] = learned["weight"]
    return weights
