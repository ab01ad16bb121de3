"""A text-quality classifier learned from trusted positives and unlabelled text.

Good documents are labelled; of the rest nothing is assumed but that they mix
good and bad. The share of good ones among them is estimated first. The
classifier then minimises the non-negative unbiased risk of positive and
unlabelled learning: the unlabelled text stands for the bad class after the
good class's share of its loss is taken off, and that difference is kept from
falling below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import byte_text, training
from playstats.session import table_path

KEEP_SCORE = 0.3
_FEATURES = 136
_WORD = ~byte_text.SPACE


def text_features(data: np.ndarray) -> np.ndarray:
    """Numbers that describe the form of a text, not its topic.

    The share of each ASCII character and of non-ASCII bytes, the share of
    upper case among letters, of words that repeat the one before, of distinct
    words, of words in repeated three-word windows, the mean word length, the
    compression ratio and the length.
    """
    n = len(data)
    if not n:
        return np.zeros(_FEATURES, np.float32)
    bytes_seen = np.bincount(data, minlength=256) / n
    words = byte_text.word_hashes(data, _WORD)
    count = max(len(words), 1)
    letters = bytes_seen[0x41:0x5B].sum() + bytes_seen[0x61:0x7B].sum()
    repeats = byte_text.covered(np.flatnonzero(byte_text.repeated(byte_text.window_hashes(words, 3))), 3, len(words))
    form = [bytes_seen[128:].sum(),
            bytes_seen[0x41:0x5B].sum() / letters if letters else 0.0,
            float(np.count_nonzero(words[1:] == words[:-1])) / count,
            len(byte_text.distinct(words)) / count,
            repeats.sum() / count,
            min(n / count, 100.0) / 10,
            len(zstandard.ZstdCompressor(level=1).compress(data.tobytes())) / n,
            np.log1p(n)]
    return np.concatenate((np.sqrt(bytes_seen[:128]), form)).astype(np.float32)


def features(texts: pa.Array) -> pa.Array:
    rows = [text_features(data) for data in byte_text.byte_arrays(texts)]
    return pa.array(rows, pa.list_(pa.float32()))


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    class_prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(_standard(rows, self.mean, self.scale) @ self.weights + self.bias)


def _standard(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((rows - mean) / scale, -6, 6)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, epochs: int, rate: float,
             decay: float, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Adam on the logistic loss; with a prior the non-negative risk, without one plain positive-versus-unlabelled."""
    x = np.zeros(positive.shape[1] + 1)
    first, second, steps = np.zeros_like(x), np.zeros_like(x), 0
    add_one = lambda rows: np.hstack((rows, np.ones((len(rows), 1))))
    positive, unlabelled = add_one(positive), add_one(unlabelled)
    batches = max(1, len(unlabelled) // 512)
    for epoch in range(epochs):
        parts = zip(np.array_split(rng.permutation(len(positive)), batches),
                    np.array_split(rng.permutation(len(unlabelled)), batches))
        for p, u in parts:
            if not len(p) or not len(u):
                continue
            good, mixed = positive[p], unlabelled[u]
            up, down = _sigmoid(good @ x), _sigmoid(mixed @ x)
            as_good = good.T @ (up - 1) / len(p)  # gradient of the loss of positives taken as good
            as_bad = good.T @ up / len(p)  # and as bad
            rest = mixed.T @ down / len(u)
            if prior is None:
                slope = as_good + rest
            else:
                loss_bad = np.mean(-np.log(1 - down + 1e-12)) - prior * np.mean(-np.log(1 - up + 1e-12))
                slope = prior * as_good + (rest - prior * as_bad) if loss_bad >= 0 else prior * as_bad - rest
            slope[:-1] += decay * x[:-1]
            steps += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope ** 2
            x = x - rate * (1 - epoch / epochs) * (first / (1 - 0.9 ** steps)) / (np.sqrt(second / (1 - 0.999 ** steps)) + 1e-8)
    return x[:-1], float(x[-1])


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """The share of positives among the unlabelled.

    Above any score, the unlabelled hold at least the positives' share of
    that region; the region where the two shares come closest bounds the prior. Thin
    regions are read with a margin for chance.
    """
    cuts = np.quantile(positive_scores, np.linspace(0, 0.9, 91))
    p = np.array([(positive_scores >= c).mean() for c in cuts])
    u = np.array([(unlabelled_scores >= c).mean() for c in cuts])
    margin = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(positive_scores)) + 1 / np.sqrt(len(unlabelled_scores)))
    best = int(np.argmin((u + margin) / p))
    return float(np.clip(u[best] / p[best], 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, class_prior: float | None = None, epochs: int = 100,
        rate: float = 0.03, decay: float = 1e-5, seed: int = 11) -> QualityModel:
    """Train on the features of trusted positives and of unlabelled texts."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, mixed = _standard(positive, mean, scale), _standard(unlabelled, mean, scale)
    if class_prior is None:
        p, u = rng.permutation(len(good)), rng.permutation(len(mixed))
        w, b = _descend(good[p[::2]], mixed[u[::2]], None, 15, rate, 1e-3, rng)
        rest = (p[1::2], u[1::2]) if len(p) > 1 and len(u) > 1 else (p, u)
        class_prior = estimate_prior(good[rest[0]] @ w + b, mixed[rest[1]] @ w + b)
    w, b = _descend(good, mixed, class_prior, epochs, rate, decay, rng)
    return QualityModel(mean, scale, w, b, class_prior)


def train_quality_model(docs: DataFrame, labels: DataFrame, positives: int = 4000,
                        unlabelled: int = 8000) -> QualityModel | None:
    """Fit on at most ``positives`` documents labelled good and ``unlabelled`` others.

    ``labels`` has doc_id and quality (1 for good). Labels come only from
    outside the held-out fold. Null ids and qualities are not learned from.
    Returns None if there is no usable positive or no document at all.
    """
    usable = training.for_training(F.col("doc_id"))
    good = training.sample_ids(labels.filter(usable & (F.col("quality") == 1)), positives)
    others = training.sample_ids(docs.filter(usable), unlabelled)

    def rows(ids: DataFrame, most: int) -> np.ndarray:
        found = training.fetch_texts(docs, ids, most).select(F.arrow_udf(features, "array<float>")("text").alias("f")).toArrow()["f"]
        return np.array(found.to_pylist(), np.float64).reshape(-1, _FEATURES)

    p, u = rows(good, positives), rows(others, unlabelled)
    return fit(p, u) if len(p) and len(u) else None


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 to keep) to every document.

    Scores come from whole texts alone; a null text scores as an empty one.
    Without a model nothing is known against any document: all score 1.
    Added columns replace columns of the same name.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_features(data) for data in byte_text.byte_arrays(texts)]
        return pa.array(model.scores(np.array(rows, np.float64)) if rows else [], pa.float64())

    scored = docs.withColumn("score", F.lit(1.0) if model is None else score(F.col(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and score the quality of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", training.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
