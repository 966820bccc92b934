"""Document quality from attention-based multiple-instance learning.

Only whole documents are labelled, but junk may fill just a part of one. Every passage of a text is
encoded, a gated attention network weighs the passages, and the weighted mean of their encodings is scored. Encoder, attention and
scorer are trained together on the documents' labels (Ilse, Tomczak and Welling, 2018).

A passage is described by how often each kind of character and pair of kinds occurs, how long its words are and how often they repeat. These
figures need no vocabulary, so they work for any language and are computed for whole texts at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.text_arrays import Texts, lower_ascii, span_hashes, text_slices, word_spans
from shoplens.llm.toxicity import labelled_sample

#: Words in a passage.
PASSAGE = 64


def _kinds() -> np.ndarray:
    """Kinds of bytes: each ASCII character that is no letter for itself, lower and upper case, and bytes of other characters."""
    kinds = np.full(256, 3)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[[9, 10, 13, 32]] = 0, 1, 2, 4
    punctuation = [byte for byte in range(33, 127) if not chr(byte).isalnum()]
    kinds[punctuation] = 5 + np.arange(len(punctuation))
    return kinds


_KIND = _kinds()
_KINDS = int(_KIND.max()) + 1
#: Kinds with all punctuation as one, for pairs.
_CLASS = np.minimum(_KIND, 5)


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of each text, and each passage's text; a text without words is one passage of zeros."""
    starts, ends = word_spans(texts.data, texts.offsets)
    bounds = np.searchsorted(starts, texts.offsets)
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE))
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.append(0, np.cumsum(counts))
    total = first[-1]
    word_text = np.repeat(np.arange(len(counts)), np.diff(bounds))
    passage = first[word_text] + (np.arange(len(starts)) - bounds[word_text]) // PASSAGE
    words = np.bincount(passage, minlength=total)

    # White space after a word belongs to the word's passage.
    owner = np.searchsorted(starts, np.arange(len(texts.data)), "right") - 1
    at = passage[np.maximum(owner, 0)] if len(starts) else np.zeros(len(texts.data), np.int64)
    size = np.maximum(np.bincount(at, minlength=total), 1)[:, None]
    kinds = np.bincount(at * _KINDS + _KIND[texts.data], minlength=total * _KINDS).reshape(total, _KINDS)
    classes = _CLASS[texts.data]
    pairs = np.bincount(at[1:] * 36 + classes[:-1] * 6 + classes[1:], minlength=total * 36).reshape(total, 36)

    hashes = span_hashes(lower_ascii(texts.data), starts, ends)
    repeats = np.bincount(passage[1:][(hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])], minlength=total)
    order = np.lexsort((hashes, passage))
    fresh = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1]))[:len(starts)]
    distinct = np.bincount(passage[order][fresh], minlength=total)
    length = np.bincount(passage, ends - starts, total)
    divisor = np.maximum(words, 1)
    figures = np.stack([repeats / divisor, distinct / divisor, length / divisor / 10, words / PASSAGE], axis=1)
    features = np.concatenate([np.sqrt(kinds / size), np.sqrt(pairs / size), figures], axis=1).astype(np.float32)
    features[words == 0] = 0
    return features, text


class Model(NamedTuple):
    """The network's weights: encoder, the two halves of the gated attention, its output, and the scorer."""

    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    score: np.ndarray
    score_bias: np.ndarray

    def forward(self, features: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, ...]:
        """Encodings, attention's halves and weights, pooled encodings and probabilities."""
        encoded = np.tanh(features @ self.encode + self.encode_bias)
        attended, gated = np.tanh(encoded @ self.attend), 1 / (1 + np.exp(-encoded @ self.gate))
        weight = np.exp(np.clip((attended * gated) @ self.weigh, -30, 30))
        weight /= np.bincount(text, weight, texts)[text]
        pooled = np.add.reduceat(encoded * weight[:, None], np.searchsorted(text, np.arange(texts)))
        return encoded, attended, gated, weight, pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.score + self.score_bias, -30, 30)))


def train(documents: list[str], labels: np.ndarray, width: int = 24, epochs: int = 150, rate: float = 0.01) -> Model:
    """Fit the network with Adam on the cross-entropy, both labels weighing the same.

    Without documents of both labels every text gets the same score: the share of good ones.
    """
    labels = np.asarray(labels, np.float64)
    random = np.random.default_rng(11)
    parts = [passage_features(texts) for texts in text_slices(pa.array(documents, pa.string()))]
    inputs = parts[0][0].shape[1] if parts else _KINDS + 40
    model = Model(random.normal(0, 1 / np.sqrt(inputs), (inputs, width)), np.zeros(width), *random.normal(0, 1 / np.sqrt(width), (2, width, width)),
                  random.normal(0, 1 / np.sqrt(width), width), random.normal(0, 1 / np.sqrt(width), width), np.zeros(1))
    if not 0 < labels.sum() < len(labels):
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return model._replace(score=np.zeros(width), score_bias=np.array([np.log(share / (1 - share))]))
    features = np.concatenate([own for own, _ in parts])
    text = np.cumsum(np.concatenate([np.append(1, np.diff(own)) for _, own in parts])) - 1
    importance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    first, second = ([np.zeros_like(part) for part in model] for _ in range(2))
    for step in range(1, epochs + 1):
        encoded, attended, gated, weight, pooled, probability = model.forward(features, text, len(labels))
        error = importance * (probability - labels)
        to_pooled = error[:, None] * model.score
        to_weight = weight * ((encoded - pooled[text]) * to_pooled[text]).sum(axis=1)
        to_product = to_weight[:, None] * model.weigh
        to_attended, to_gated = to_product * gated * (1 - attended ** 2), to_product * attended * gated * (1 - gated)
        to_encoded = weight[:, None] * to_pooled[text] + to_attended @ model.attend.T + to_gated @ model.gate.T
        to_encoded *= 1 - encoded ** 2
        slopes = (features.T @ to_encoded, to_encoded.sum(axis=0), encoded.T @ to_attended, encoded.T @ to_gated,
                  (attended * gated).T @ to_weight, pooled.T @ error, error.sum(keepdims=True))
        updated = []
        for part, slope, mean, spread in zip(model, slopes, first, second):
            slope = slope + 1e-5 * part
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope ** 2 - spread)
            updated.append(part - rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8))
        model = Model(*updated)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, most: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``docs`` with a new column ``score``: the probability that the text is good.

    ``labels`` gives 0 or 1 for some ids; the network is trained on at most ``most`` documents of each label. NULL, empty and wordless
    texts are one passage without features and get one and the same score. Rows with a NULL id are scored but teach nothing, repeated rows get
    the same score, and other columns are kept. Without labels of both kinds all texts score the same.
    """
    texts, marks = labelled_sample(docs, labels, most, id_col, text_col, label_col)
    model = docs.sparkSession.sparkContext.broadcast(train(texts, np.array(marks)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.value.forward(*passage_features(part), part.last - part.first)[-1] for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn("score", score(F.col(text_col)))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. The third of ids whose CRC-32 leaves 1 is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
