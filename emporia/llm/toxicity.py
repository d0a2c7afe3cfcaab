"""A convolutional text classifier for toxicity, trained here with numpy.

Words are hashed to embedding vectors. Filters over one, two and three words
in a row give each place in the text a value; the greatest value per filter
over the whole text goes into a logistic unit. One insult in a long text is
thus as visible as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import send_small_batches
from emporia.llm.words import ALPHANUMERIC, runs, split_words

# Fitting reads at most so many labelled texts, of at most so many words each.
SAMPLE_TEXTS = 8_000
SAMPLE_WORDS = 5_000
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 15, 8, (1, 2, 3), 8
_PLACES = 1 << 17  # words whose filter values are held at once
_RUN_BYTES = 1 << 20  # of text scored at once
_SEED = 7
_PRIOR_TEXTS = 5  # weigh against what a word's own texts say
_RATE, _WORD_RATE = 0.05, 0.005


@dataclass
class ToxicityModel:
    """``filters[i]`` has a matrix per word for filters of ``WIDTHS[i]`` words."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float]  # by language; the rest use 0.5

    def peaks(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each filter's greatest value per text, at least 0; ``first`` as in Words."""
        out = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS), dtype=np.float32)
        tables = [[self.embedding @ m for m in f] for f in self.filters]
        ends = np.zeros(len(ids), dtype=bool)
        full = np.flatnonzero(np.diff(first))
        ends[first[full + 1] - 1] = True
        for a in range(0, len(ids), _PLACES):
            b = min(len(ids), a + _PLACES)
            texts = full[(first[full] < b) & (first[full + 1] > a)]
            cuts = np.maximum(first[texts], a) - a
            for i, table in enumerate(tables):
                value, inside = table[0][ids[a:b]], np.ones(b - a, dtype=bool)
                for j, part in enumerate(table[1:], 1):  # words beyond the text's end add nothing
                    n = max(0, min(b, len(ids) - j) - a)
                    inside = inside[:n] & ~ends[a + j - 1:a + j - 1 + n]
                    value[:n] += part[ids[a + j:a + j + n]] * inside[:, None]
                peak = np.maximum.reduceat(value, cuts)
                at = slice(i * FILTERS, (i + 1) * FILTERS)
                out[texts, at] = np.maximum(out[texts, at], peak)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of label 1 for each text of a binary array."""
        out = [np.empty(0)]
        for a, b in runs(texts, _RUN_BYTES):
            ids, first = word_ids(texts[a:b])
            out.append(1 / (1 + np.exp(-(self.peaks(ids, first) @ self.weights + self.bias))))
        return np.concatenate(out).astype(float)


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The embedding row of every word, and each text's first word."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    return (words.hashes() % np.uint64(BUCKETS)).astype(np.int32), words.first


def _word_weight(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much the chance of a toxic text rises with each bucket's words, as log odds.

    Words of few texts stay near 0, so that chance finds weigh little.
    """
    seen = np.zeros((2, BUCKETS))
    for ids, y in zip(texts, toxic):
        seen[int(y), np.unique(ids)] += 1
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    chance = (seen[1] + _PRIOR_TEXTS * share) / (seen.sum(0) + _PRIOR_TEXTS)
    return np.log(chance / (1 - chance)) - np.log(share / (1 - share))


def train(texts: list[np.ndarray], toxic: np.ndarray, passes: int | None = None) -> ToxicityModel:
    """Fit a model to texts given as embedding rows, by gradient steps on single texts.

    The first embedding column starts at how telling the bucket's words are,
    so few examples suffice; all weights are then trained together.
    """
    rng = np.random.default_rng(_SEED)
    embedding = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = np.clip(_word_weight(texts, toxic), -5, 5) / 5
    filters = [rng.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0] = np.abs(f[0, 0]) + 0.5
    model = ToxicityModel(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32),
                          float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 10))), {})
    full = [i for i, t in enumerate(texts) if len(t)]
    passes = passes or max(2, min(20, 8_000 // max(1, len(full))))
    squares = [np.full_like(x, 0.1) for x in (embedding, *filters, model.weights)]
    bias_square = 0.1

    def move(x: np.ndarray, square: np.ndarray, at, gradient: np.ndarray,
             rate: float = _RATE) -> None:
        square[at] += gradient ** 2
        x[at] -= rate * gradient / np.sqrt(square[at])

    for i in (i for _ in range(passes) for i in rng.permutation(full)):
        ids = texts[i]
        padded = np.r_[embedding[ids], np.zeros((max(WIDTHS) - 1, SIZE), np.float32)]
        peak, place = np.empty(len(model.weights), np.float32), []
        for k, f in enumerate(filters):
            value = sum(padded[j:j + len(ids)] @ f[j] for j in range(len(f)))
            place.append(value.argmax(0))
            peak[k * FILTERS:(k + 1) * FILTERS] = value[place[-1], np.arange(FILTERS)]
        peak = np.maximum(peak, 0)
        error = 1 / (1 + np.exp(-(peak @ model.weights + model.bias))) - toxic[i]
        back = error * model.weights * (peak > 0)
        move(model.weights, squares[-1], slice(None), error * peak + 1e-4 * model.weights)
        bias_square += error ** 2
        model.bias -= float(_RATE * error / np.sqrt(bias_square))
        for k, f in enumerate(filters):
            for j in range(len(f)):
                at = place[k] + j
                good = np.flatnonzero(at < len(ids))
                if not len(good):
                    continue
                rows, g = ids[at[good]], back[k * FILTERS + good]
                change = np.zeros_like(f[j])
                change[:, good] = embedding[rows].T * g
                unique, where = np.unique(rows, return_inverse=True)
                to_words = np.zeros((len(unique), SIZE), np.float32)
                np.add.at(to_words, where, (f[j][:, good] * g).T)
                move(f, squares[1 + k], j, change)
                move(embedding, squares[0], unique, to_words, _WORD_RATE)
    return model


def _best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that tells the labels apart with fewest mistakes; of equals the nearest to 0.5."""
    values = np.unique(scores)
    middle = np.r_[0.5, (values[1:] + values[:-1]) / 2]
    wrong = [int(((scores >= t) != toxic).sum()) for t in middle]
    return float(min(zip(wrong, np.abs(middle - 0.5), middle))[2])


def fit_toxicity(documents: DataFrame, labels: DataFrame, by_language: int = 200) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) on ``documents`` (doc_id, text, lang).

    Reads at most SAMPLE_TEXTS labelled texts, drawn by a hash of their id;
    texts over SAMPLE_WORDS words are left out of fitting. A fifth of the
    sample sets each language's threshold if it has ``by_language`` texts
    there. Null labels and texts are passed over; without any label of either
    kind every score is low.
    """
    send_small_batches(documents.sparkSession)
    sample = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)

    @F.arrow_udf("binary")
    def to_rows(texts: pa.Array) -> pa.Array:
        ids, first = word_ids(texts)
        return pa.array([ids[a:b].tobytes() if b - a <= SAMPLE_WORDS else None
                         for a, b in zip(first, first[1:])], pa.binary())

    # the sample is bounded above, so it is the side to broadcast
    rows = documents.where("text is not null").select("doc_id", "text", "lang") \
        .join(F.broadcast(sample), "doc_id").limit(SAMPLE_TEXTS) \
        .select("doc_id", "toxic", "lang", to_rows(F.col("text").cast("binary")).alias("ids")).collect()
    # left out here, as Spark would work a filtered column out twice
    rows = sorted((r for r in rows if r.ids is not None), key=lambda r: (r.doc_id, r.ids))
    texts = [np.frombuffer(r.ids, np.int32) for r in rows]
    toxic = np.array([r.toxic for r in rows], dtype=np.int64)
    check = np.arange(len(rows)) % 5 == 4 if len(rows) >= 5 * by_language else np.zeros(len(rows), bool)
    model = train([t for t, c in zip(texts, check) if not c], toxic[~check])
    languages = np.array([str(r.lang) for r in rows])
    for language in np.unique(languages[check]):
        at = np.flatnonzero(check & (languages == language))
        if len(at) >= by_language:
            first = np.r_[0, np.cumsum([len(texts[i]) for i in at])]
            peaks = model.peaks(np.concatenate([texts[i] for i in at]), first)
            scores = 1 / (1 + np.exp(-(peaks @ model.weights + model.bias)))
            model.thresholds[str(language)] = _best_threshold(scores, toxic[at] == 1)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity score of a text column, 0 to 1; null and empty texts get one too."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())
    return score(text.cast("binary"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` (text, lang) whose score is below the threshold of their language."""
    limit = F.lit(0.5)
    for language, threshold in model.thresholds.items():
        limit = F.when(F.col("lang") == language, F.lit(threshold)).otherwise(limit)
    return documents.where(toxicity(F.col("text"), model) < limit)
