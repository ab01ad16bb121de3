"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the mean of the embeddings of its subwords, and a linear softmax on
top gives the language. Both are trained by stochastic gradient descent in
numpy on a bounded sample of labelled documents. A part of that sample is
kept back to calibrate the probabilities and to find the confidence below
which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import byte_text, training
from playstats.session import table_path

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
_SIZES = (3, 4, 5)
_BLOCK = 1 << 17

# Everything but letters (ASCII letters and all non-ASCII characters) becomes a blank.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def subword_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Hash buckets of the 3 to 5 byte pieces of each word, a blank marking its ends, in blocks."""
    text = np.concatenate(([0x20], _LETTERS.take(byte_text.lower(data)), [0x20])).astype(np.uint8)
    for start in range(0, len(text), _BLOCK):
        block = text[start:start + _BLOCK + max(_SIZES) - 1].astype(np.uint64)
        for size in _SIZES:
            n = min(len(block) - size + 1, _BLOCK)
            if n <= 0:
                continue
            code, inside = np.full(n, size, np.uint64), np.ones(n, bool)
            for k in range(size):
                code = code * np.uint64(257) + block[k:k + n]
                if 0 < k < size - 1:
                    inside &= block[k:k + n] != 0x20
            yield ((code[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Trained parameters; small and of fixed size, so they travel with each task.

    ``bucket_scores`` holds, for each language, the embedding of every bucket
    times the softmax weights: the mean of these over a text equals the
    weights applied to its mean embedding, with less to add up.
    """

    languages: tuple[str, ...]
    bucket_scores: np.ndarray
    bias: np.ndarray
    temperature: float
    min_confidence: float

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in subword_buckets(data):
            total += [scores[buckets].sum(dtype=np.float64) for scores in self.bucket_scores]
            count += len(buckets)
        return _softmax((total / max(count, 1) + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on labelled texts, one language per text.

    One text in five is kept back for calibration: a temperature that makes
    the probabilities fit, and the lowest confidence from which on 99 percent
    of the predictions are right.
    """
    languages = tuple(sorted(set(labels)))
    target = np.array([languages.index(label) for label in labels], np.int64)
    bags = []
    for text in texts:
        counts = np.zeros(BUCKETS)
        for buckets in subword_buckets(np.frombuffer(text.encode(), np.uint8)):
            counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        bags.append((used, (counts[used] / max(counts.sum(), 1)).astype(np.float32)))

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(bags))
    kept_back = order[:len(order) // 5] if len(order) >= 20 else order
    learned = order[len(order) // 5:] if len(order) >= 20 else order
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            used, share = bags[i]
            if not len(used):
                continue
            mean = share @ embeddings[used]
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Scaled so that the mean itself moves by one step, however many subwords share it.
            embeddings[used] -= step * np.outer(share / (share @ share), back)

    logits = np.array([bags[i][1] @ embeddings[bags[i][0]] @ weights + bias for i in kept_back])
    truth = target[kept_back]
    rows = np.arange(len(truth))
    temperatures = np.geomspace(1, 16, 36)
    losses = [-np.log(_softmax(logits / t)[rows, truth] + 1e-12).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    scores = _softmax(logits / temperature)
    best = scores.max(axis=1)
    ranked = np.argsort(-best)
    accuracy = np.cumsum(scores.argmax(axis=1)[ranked] == truth[ranked]) / (rows + 1)
    reliable = np.flatnonzero(accuracy >= 0.99)
    limit = 1.0 if not len(reliable) else 0.0 if reliable[-1] == len(truth) - 1 else best[ranked[reliable[-1]]]
    return LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), bias, temperature, float(limit))


def train_language_model(docs: DataFrame, per_language: int = 250) -> LanguageModel:
    """Fit on at most ``per_language`` whole documents of each language outside the held-out fold.

    ``docs`` has doc_id, text and lang. Rows without a text, an id or a
    language are not learned from. Without any usable row the model knows no
    language and every prediction is undetermined.
    """
    usable = docs.filter(training.for_training(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    ids = training.sample_ids(usable, per_language, "lang")
    rows = (usable.select("doc_id", "text", "lang").join(F.broadcast(ids), ["doc_id", "lang"])
            .dropDuplicates(["doc_id", "lang"]).orderBy("lang", "doc_id").collect())
    return fit([row.text for row in rows], [row.lang for row in rows]) if rows else LanguageModel(
        (), np.zeros((0, BUCKETS), np.float32), np.zeros(0), 1.0, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document, from its whole text alone.

    ``lang_pred`` is the likeliest language and ``score`` its calibrated
    probability. A text that is null or has no letter is ``und`` with score 0.
    ``accepted`` is false for those and for scores under the model's
    confidence limit. Added columns replace columns of the same name.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts)), pa.array([0.0] * len(texts))],
                                              ["lang_pred", "score"])
        found = [model.probabilities(data) for data in byte_text.byte_arrays(texts)]
        best = [int(np.argmax(p)) for p in found]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()),
             pa.array([float(p[i]) for p, i in zip(found, best)], pa.float64())], ["lang_pred", "score"])

    text = F.col(text_col)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_found", predict(F.lower(text))).withColumn("_letter", has_letter)
            .withColumns({"lang_pred": F.when(F.col("_letter"), F.col("_found.lang_pred")).otherwise(UNDETERMINED),
                          "score": F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0)})
            .withColumn("accepted", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= model.min_confidence))
            .drop("_found", "_letter"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the language of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = train_language_model(docs)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", training.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
