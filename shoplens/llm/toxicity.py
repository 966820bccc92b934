"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel compares two words by the subsequences of ORDER characters they share, each weighted
down by the stretch it covers, so "idxiot" and "idioot" stay close to "idiot". Punctuation inside words is
skipped, and words spelt out letter by letter are read as one. The Nyström method maps a word to
its kernel values with a set of landmark words, whitened, and a linear SVM is trained on these vectors.

Training sees the sentences of labelled documents. A sentence takes its document's label at first; after
that, only the most toxic sentence of a toxic document keeps it, and each document's score is that of its worst sentence, which is that
of the sentence's worst word.

The kernel is a sum over subsequences and everything after it is linear, so the trained machine folds into
one weight for each subsequence. Scoring a word is a few table look-ups, and every word of every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm.text_arrays import Texts, lower_ascii, text_slices, word_spans

#: Characters in a subsequence.
ORDER = 4
#: Weight of each character that a subsequence stretches over.
DECAY = 0.75
#: Longer words are read in overlapping windows of this length, which fit a 64-bit integer.
LONGEST = 12
#: Words of clean documents that each training round adds.
HARDEST = 2000
_BITS = 5
#: Texts that score this much or more count as toxic.
TOXIC = 0.3


def _symbols() -> np.ndarray:
    """Bytes as numbers below 31: 0 for punctuation and white space, then letters, digits and other characters by their last bytes."""
    table = np.zeros(256, np.uint64)
    table[97:123] = np.arange(1, 27)
    table[48:58] = 27
    table[128:192] = 28 + np.arange(64) % 3
    return table


_SYMBOL = _symbols()
#: Stands before a word's first character.
_OPENING = 31


def read_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every word's text and its characters, packed into an integer; words of fewer than three characters are left out."""
    data = lower_ascii(texts.data)
    starts, ends = word_spans(data, texts.offsets)
    if not len(starts):
        return starts, starts.astype(np.uint64)
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    single = ends - starts == 1
    joined = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1) & (text[1:] == text[:-1])
    opens = np.append(True, ~joined)
    starts, ends, text = starts[opens], ends[np.append(~joined, True)], text[opens]
    codes = _SYMBOL[data]
    kept = np.append(0, np.cumsum(codes > 0))
    codes = np.append(codes[codes > 0], np.zeros(LONGEST, np.uint64))
    starts, ends, found = kept[starts], kept[ends], []
    opening = 1
    while len(starts):
        packed = np.full(len(starts), _OPENING * opening, np.uint64)
        for place in range(LONGEST - opening):
            packed |= np.where(starts + place < ends, codes[np.minimum(starts + place, len(codes) - 1)] << np.uint64(_BITS * (place + opening)), np.uint64(0))
        usable = ends - starts > 2
        found.append((text[usable], packed[usable]))
        longer = ends - starts > LONGEST - opening
        text, starts, ends, opening = text[longer], starts[longer] + LONGEST // 2, ends[longer], 0
    return tuple(map(np.concatenate, zip(*found)))


@lru_cache(maxsize=None)
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of a subsequence in a word of ``length``, and their weights."""
    places = np.array(list(combinations(range(length), ORDER)), np.int64).reshape(-1, ORDER)
    return places, DECAY ** (places[:, -1] - places[:, 0] + 1.0)


def subsequences(words: np.ndarray, cells: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of packed words, some at a time: their rows, their subsequences' numbers and the weights, scaled to a kernel of 1 with itself."""
    for length in range(ORDER, LONGEST + 1):
        rows = np.flatnonzero((words >> np.uint64(_BITS * (length - 1)) > 0) & (words >> np.uint64(min(63, _BITS * length)) == 0))
        places, weights = _places(length)
        for part in np.array_split(rows, len(rows) * len(places) // cells + 1) if len(rows) else ():
            symbols = np.stack([(words[part] >> np.uint64(_BITS * place)).astype(np.int64) & 31 for place in range(length)], axis=1)
            codes = sum(symbols[:, places[:, place]] << _BITS * place for place in range(ORDER))
            # A subsequence that occurs twice counts as one with the sum of the weights.
            order = np.argsort(codes, axis=1)
            ordered, own = np.take_along_axis(codes, order, 1), weights[order]
            heads = np.append(np.ones((len(part), 1), bool), ordered[:, 1:] != ordered[:, :-1], axis=1).ravel()
            sums = np.add.reduceat(own.ravel(), np.flatnonzero(heads))
            norms = np.bincount(np.repeat(np.arange(len(part)), len(places))[heads], sums ** 2, len(part))
            yield part, codes, weights / np.sqrt(norms)[:, None]


class Model(NamedTuple):
    """A weight for each subsequence, and how a text's worst word becomes a probability."""

    weights: np.ndarray
    slope: float
    intercept: float

    def decisions(self, words: np.ndarray) -> np.ndarray:
        """The decision value of each packed word."""
        values = np.zeros(len(words))
        for rows, codes, weights in subsequences(words):
            values[rows] = (self.weights[codes] * weights).sum(axis=1)
        return values

    def worst_words(self, texts: Texts) -> np.ndarray:
        """Each text's highest decision value; NaN for a text without words."""
        worst = np.full(len(texts.offsets) - 1, np.nan)
        text, words = read_words(texts)
        distinct, word = np.unique(words, return_inverse=True)
        np.fmax.at(worst, text, self.decisions(distinct)[word])
        return worst

    def probabilities(self, worst: np.ndarray) -> np.ndarray:
        """A text without words scores like one whose words share nothing with any landmark's."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.nan_to_num(worst, nan=-1.0) + self.intercept, -30, 30)))


def _linear_svm(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights and bias that minimise the squared hinge loss, by Newton steps on the rows inside the margin."""
    signs, solution, inside = 2.0 * labels - 1, np.zeros(features.shape[1] + 1), None
    for _ in range(30):
        now = signs * (features @ solution[:-1] + solution[-1]) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        products, sums = penalty * np.eye(len(solution)), np.zeros(len(solution))
        for part in np.array_split(np.flatnonzero(inside), len(features) // 5000 + 1):
            rows = np.append(features[part], np.ones((len(part), 1)), axis=1).astype(np.float64)
            products += (rows * weights[part, None]).T @ rows
            sums += (weights[part] * signs[part]) @ rows
        solution = np.linalg.solve(products, sums)
    return solution


def _logistic(values: np.ndarray, labels: np.ndarray, share: float, penalty: float = 1e-4) -> tuple[float, float]:
    """Slope and intercept of the logistic curve with the least penalised loss, where a ``share`` of all texts is toxic."""
    middle, spread = values.mean(), values.std() + 1e-9
    inputs = np.stack([(values - middle) / spread, np.ones(len(values))], axis=1)
    signs, weights = np.where(labels, 1.0, -1.0), np.where(labels, share / max(labels.sum(), 1), (1 - share) / max((~labels).sum(), 1))

    def loss(solution: np.ndarray) -> float:
        return float(weights @ np.logaddexp(0, -signs * (inputs @ solution)) + penalty / 2 * solution @ solution)

    solution = np.zeros(2)
    for _ in range(50):
        expected = 1 / (1 + np.exp(-inputs @ solution))
        slope = inputs.T @ (weights * (expected - labels)) + penalty * solution
        step = np.linalg.solve((inputs * (weights * expected * (1 - expected))[:, None]).T @ inputs + penalty * np.eye(2), slope)
        while np.abs(step).max() > 1e-9 and loss(solution - step) > loss(solution):
            step /= 2
        solution = solution - step
    return float(solution[0] / spread), float(solution[1] - solution[0] * middle / spread)


def _evidence(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Likelihood-ratio statistic of each word's counts in toxic and clean documents; 0 for words that toxic ones don't prefer."""
    def fit(found: np.ndarray, of: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return found * np.log(share) + (of - found) * np.log(1 - share)

    shared = (toxic + clean) / (all_toxic + all_clean)
    apart = fit(toxic, all_toxic, toxic / all_toxic) + fit(clean, all_clean, clean / all_clean)
    gain = 2 * (apart - fit(toxic, all_toxic, shared) - fit(clean, all_clean, shared))
    return np.where(toxic / all_toxic > clean / all_clean, gain, 0)


def _sentences(texts: Texts) -> Texts:
    """The same bytes cut into sentences."""
    data = texts.data
    stops = np.isin(data, np.frombuffer(b".!?", np.uint8)) & np.append(np.isin(data[1:], np.frombuffer(b" \t\r\n", np.uint8)), True)
    offsets = np.union1d(texts.offsets, np.flatnonzero(stops | (data == 10)) + 1)
    return texts._replace(offsets=offsets)


def train(documents: list[str], labels: np.ndarray, share: float = 0.1, landmarks: int = 256, rounds: int = 5, penalty: float = 1e-4) -> Model:
    """Fit the machine on labelled documents; ``share`` is how many of all documents are toxic, whatever these hold.

    Without documents of both labels every text gets the same score: the share of toxic ones.
    """
    labels = np.asarray(labels, bool)
    if labels.all() or not labels.any():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Model(np.zeros(1 << ORDER * _BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    found, sentences = [], 0
    for texts in text_slices(pa.array(documents, pa.string())):
        parts = _sentences(texts)
        sentence, words = read_words(parts)
        document = np.searchsorted(texts.offsets, parts.offsets[sentence], "right") - 1 + texts.first
        found.append((document, sentence + sentences, words))
        sentences += len(parts.offsets)
    document, sentence, words = map(np.concatenate, zip(*found))
    distinct, word = np.unique(words, return_inverse=True)
    if not len(distinct):
        return train([], labels[:0], share)
    # In how many documents of either kind each word occurs.
    pairs = np.unique(word * len(documents) + document)
    marks = labels[pairs % len(documents)]
    toxic, clean = (np.bincount(pairs[own] // len(documents), minlength=len(distinct)) for own in (marks, ~marks))

    # Landmarks: the words that tell most about the label, and as many others.
    random = np.random.default_rng(7)
    telling = np.argsort(clean / clean.sum() - toxic / toxic.sum(), kind="stable")[:landmarks // 2]
    chosen = distinct[np.union1d(telling, random.permutation(len(distinct))[:landmarks // 2])]
    parts = list(subsequences(chosen))
    known = np.unique(np.concatenate([codes.ravel() for _, codes, _ in parts]))
    place = np.full(1 << ORDER * _BITS, len(known))
    place[known] = np.arange(len(known))
    table = np.zeros((len(known) + 1, len(chosen)), np.float32)  # the last row is for subsequences that no landmark has
    for rows, codes, weights in parts:
        np.add.at(table, (place[codes], rows[:, None]), weights)

    def kernel(words: np.ndarray) -> np.ndarray:
        values = np.empty((len(words), len(chosen)), np.float32)
        for rows, codes, weights in subsequences(words, 50_000):
            values[rows] = np.matmul(weights.astype(np.float32)[:, None], table[place[codes]])[:, 0]
        return values

    values, vectors = np.linalg.eigh(kernel(chosen).astype(np.float64))
    whiten = (vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])).astype(np.float32)

    # Words of clean documents only are many and alike: some stand for all, and each round adds those that it takes for toxic.
    pool = np.union1d(np.union1d(telling, np.flatnonzero(toxic > 1)), random.permutation(len(distinct))[:5 * HARDEST])
    features = kernel(distinct[pool]) @ whiten
    # Only words that several toxic documents share, and few clean ones, can make a text toxic: some labels have another reason.
    leaning = (toxic > 1) & (toxic / labels.sum() > 4 * (clean + 1) / (~labels).sum())
    leaning |= ~leaning.any()
    # The first suspect of a toxic document is its word with the most evidence, if that is more than chance explains.
    evidence = np.where(leaning, _evidence(toxic, clean, labels.sum(), (~labels).sum()), 0)
    suspect = evidence > np.log(len(distinct))
    most = np.zeros(len(documents))
    np.maximum.at(most, document, evidence[word])
    positive = labels[document] & (suspect if suspect.any() else leaning)[word] & (evidence[word] == most[document])
    for _ in range(rounds):
        toxic = np.bincount(word[positive], minlength=len(distinct))
        fresh = np.setdiff1d(np.flatnonzero(toxic), pool)
        pool, features = np.append(pool, fresh), np.append(features, kernel(distinct[fresh]) @ whiten, axis=0)
        rows = np.append(np.flatnonzero(toxic[pool]), np.flatnonzero(clean[pool]))
        signs = np.repeat([1, 0], [np.count_nonzero(toxic[pool]), np.count_nonzero(clean[pool])])
        weights = np.append(np.sqrt(toxic[pool][toxic[pool] > 0]), np.sqrt(clean[pool][clean[pool] > 0]))
        weights /= np.bincount(signs, weights)[signs]
        solution = _linear_svm(features[rows], signs, weights, penalty)
        model = Model(np.append((table @ (whiten @ solution[:-1]))[:-1], 0)[place].astype(np.float32), 1.0, 0.0)
        decisions = model.decisions(distinct)
        # The most toxic sentence of each toxic document, and in it the words that make it so.
        worst = np.full(len(documents), -np.inf)
        np.maximum.at(worst, document, decisions[word])
        worst_sentences = np.unique(sentence[decisions[word] == worst[document]])
        positive = (labels[document] & leaning[word] & np.isin(sentence, worst_sentences)
                    & (decisions[word] >= worst[document] - 0.2))
        hard = np.setdiff1d(np.flatnonzero(clean), pool)
        hard = hard[np.argsort(-decisions[hard], kind="stable")[:HARDEST]]
        pool, features = np.append(pool, hard), np.append(features, kernel(distinct[hard]) @ whiten, axis=0)
    worst = np.concatenate([model.worst_words(texts) for texts in text_slices(pa.array(documents, pa.string()))])
    slope, intercept = _logistic(worst[~np.isnan(worst)], labels[~np.isnan(worst)], share)
    return model._replace(slope=slope, intercept=intercept)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, id_col: str, text_col: str, label_col: str) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``most`` documents of each label, the first by a hash of their id."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most) for label in (0, 1)]
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(chosen[0].union(chosen[1])), "id").orderBy("id", "text").limit(2 * most).collect())
    return [row.text for row in rows], [row.label for row in rows]


def toxicity_scores(docs: DataFrame, labels: DataFrame, most: int = 1000, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """``docs`` with a new column ``score``: the probability that the text is toxic.

    ``labels`` gives 0 or 1 for some ids; the machine is trained on at most ``most`` documents of each label. NULL, empty and
    wordless texts score low. Rows with a NULL id are scored but teach nothing, repeated rows get the same score, and
    other columns are kept. Without any usable label of either kind all texts score the same.
    """
    texts, marks = labelled_sample(docs, labels, most, id_col, text_col, label_col)
    share = labels.where(F.col(label_col).isin(0, 1)).agg(F.avg(label_col)).first()[0]
    model = docs.sparkSession.sparkContext.broadcast(train(texts, marks, share))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.value.probabilities(model.value.worst_words(part)) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn("score", score(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents that no machine is trained on: those whose id's CRC-32 leaves 2."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of all documents that aren't held out."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from training."""
    scored = toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), training_labels(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
