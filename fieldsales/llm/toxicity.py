"""Toxicity scores learned from document labels, and the sentences they come from.

Labels say which documents are toxic but not where. A document is therefore a
bag of sentences: it is toxic if at least one sentence is, which the noisy-or of
the sentences' scores expresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.batches import small_batches
from fieldsales.llm.training import labelled_sample
from fieldsales.llm.words import WordVectors

# Words, and the characters that end a sentence.
TOKEN = re.compile(r"\w+|[.!?\n]")
SENTENCE_ENDS = ".!?\n"
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]?")


@dataclass
class Settings:
    """``docs_per_label`` and ``longest_text`` (in characters) bound the training sample, ``buckets`` the model.

    Sentences that score far below ``harmless`` count for almost nothing, however
    many of them a text has.
    """

    docs_per_label: int = 1500
    longest_text: int = 50_000
    buckets: int = 1 << 18
    steps: int = 120
    rate: float = 0.1
    decay: float = 0.2
    least_docs: int = 3
    harmless: float = 0.03
    toxic_from: float = 0.3


def word_features(word: str, buckets: int) -> list[int]:
    """Buckets of a word and of its beginnings, which compounds and inflected forms share."""
    parts = {word, *(f"{word[:n]}-" for n in range(4, 8) if len(word) >= n)}
    return [crc32(part.encode()) % buckets for part in parts]


@dataclass
class ToxicityModel:
    """Weights of word features; a sentence's score is the logistic of their sum."""

    settings: Settings
    weights: np.ndarray
    bias: float

    def words(self) -> WordVectors:
        """Each word's summed weights, and a mark on the characters that end a sentence."""

        def vector(word: str) -> np.ndarray:
            if word in SENTENCE_ENDS:
                return np.array([0, 1], np.float32)
            return np.array([self.weights[word_features(word, self.settings.buckets)].sum(), 0], np.float32)

        return WordVectors(vector, 2)

    def sentence_scores(self, text: str, words: WordVectors) -> np.ndarray:
        """The score of each sentence; an empty one has the score of no words."""
        numbers = words.numbers(TOKEN.findall(text.lower()))
        sentence = np.cumsum(words.values[numbers, 1]).astype(np.int64)
        # A word counts once in a sentence, however often it is repeated there.
        once = np.unique(sentence << 32 | numbers)
        sums = np.bincount(once >> 32, words.values[once & 0xFFFFFFFF, 0], int(sentence.max(initial=0)) + 1)
        return logistic(self.bias + sums)

    def noisy_or(self, scores: np.ndarray) -> float:
        """The probability that at least one sentence is toxic. One without words adds nothing to it."""
        harmless = self.settings.harmless
        parts = suspicion(scores, harmless) - suspicion(logistic(np.array(self.bias)), harmless)
        return float(-np.expm1(np.log1p(-np.maximum(parts, 0)).sum()))


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def suspicion(scores: np.ndarray, harmless: float) -> np.ndarray:
    """A sentence's part in its text's score: close to its own score, but about its square for harmless ones.

    Otherwise the small scores of ordinary sentences would add up, and length
    alone would make a text toxic.
    """
    return np.minimum(scores**2 / (scores + harmless), 1 - 1e-12)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, settings: Settings | None = None) -> ToxicityModel:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``toxic``) and the texts that ``docs`` has for it.

    Executors turn the texts into the features of each sentence. Labels other than
    0 and 1 and documents without a text, or with a longer one than
    ``longest_text``, are left out; of texts that share a doc_id, one is used.
    Without any rows, nothing is toxic.
    """
    settings = settings or Settings()
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample, counts = labelled_sample(known, "toxic", settings.docs_per_label)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_sentence_features(text.as_py(), settings.buckets) for text in batch["text"]]
            columns = [batch["toxic"], *(pa.array([row[i] for row in pairs], pa.binary()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "sentences", "features"])

    # The sample is bounded, so the texts of all other documents stay where they are.
    short = docs.where(F.length("text") <= settings.longest_text).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = short.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.min("text").alias("text")).orderBy("doc_id")
    found = texts.mapInArrow(extract, "toxic int, sentences binary, features binary").collect()
    toxic = np.array([doc.toxic for doc in found], bool)
    # Each label counts as often as in all labelled documents.
    weights = np.array([counts[doc.toxic] for doc in found]) / np.maximum(np.where(toxic, toxic.sum(), (~toxic).sum()), 1)
    bags = [(np.frombuffer(doc.sentences, np.int32), np.frombuffer(doc.features, np.int32)) for doc in found]
    return fit(bags, toxic, weights / max(weights.sum(), 1e-9), settings)


def _sentence_features(text: str, buckets: int) -> tuple[bytes, bytes]:
    """Pairs of a sentence number and a feature of each different word in that sentence."""
    found, sentence = set(), 0
    for word in TOKEN.findall(text.lower()):
        if word in SENTENCE_ENDS:
            sentence += 1
        else:
            found.add((sentence, word))
    pairs = [(at, feature) for at, word in sorted(found) for feature in word_features(word, buckets)]
    both = np.array(pairs, np.int32).reshape(-1, 2)
    return both[:, 0].tobytes(), both[:, 1].tobytes()


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, weights: np.ndarray, settings: Settings) -> ToxicityModel:
    """Gradient descent with adapted rates on the noisy-or's likelihood.

    ``bags`` has for each document the sentence numbers and their features.
    Features found in fewer than ``least_docs`` documents are left out.
    """
    model = ToxicityModel(settings, np.zeros(settings.buckets, np.float32), -8.0)
    if not toxic.any():
        return model
    in_docs = np.zeros(settings.buckets, np.int32)
    for _, features in bags:
        in_docs[np.unique(features)] += 1
    sentence_doc, sentence_of, feature_of, sentences = [], [], [], 0
    for doc, (numbers, features) in enumerate(bags):
        used = in_docs[features] >= settings.least_docs
        count = int(numbers.max(initial=0)) + 1
        sentence_doc.append(np.full(count, doc))
        sentence_of.append(numbers[used] + sentences)
        feature_of.append(features[used])
        sentences += count
    doc_of, sentence_of = np.concatenate(sentence_doc), np.concatenate(sentence_of)
    names = np.flatnonzero(in_docs >= settings.least_docs)
    place = np.zeros(settings.buckets, np.int64)
    place[names] = np.arange(len(names))
    feature_of = place[np.concatenate(feature_of)]
    values = np.zeros(len(names) + 1)
    values[-1] = -4.0
    speed, scale = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, settings.steps + 1):
        scores = logistic(values[-1] + np.bincount(sentence_of, values[feature_of], sentences))
        parts = suspicion(scores, settings.harmless)
        clean = np.exp(np.bincount(doc_of, np.log1p(-parts), len(bags)))
        push = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0) * weights
        near = scores / (scores + settings.harmless)
        growth = near * (2 - near) * scores * (1 - scores) / (1 - parts)
        slope = push[doc_of] * growth
        down = np.append(np.bincount(feature_of, slope[sentence_of], len(names)), slope.sum())
        down[:-1] += settings.decay * weights.mean() * values[:-1]
        speed = 0.9 * speed + 0.1 * down
        scale = 0.99 * scale + 0.01 * down**2
        values -= settings.rate * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
    model.weights[names] = values[:-1]
    model.bias = float(values[-1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and ``sentences`` of every row of ``docs``.

    ``predicted`` is 1 if the score is at least ``toxic_from``; ``sentences`` then
    lists the numbers (from 0) and texts of the sentences that reach that score,
    or of the worst one. Null and empty texts are one sentence without words.
    Only the text counts; repeated rows and null doc_ids are kept.
    """
    kind = pa.list_(pa.struct([("number", pa.int32()), ("sentence", pa.string())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model.words()
        for batch in small_batches(batches):
            scores, places = [], []
            for text in batch["text"]:
                each = model.sentence_scores(text.as_py() or "", words)
                scores.append(model.noisy_or(each))
                toxic = scores[-1] >= model.settings.toxic_from
                places.append(_worst(text.as_py() or "", each, model.settings.toxic_from) if toxic else [])
            predicted = pa.array([int(value >= model.settings.toxic_from) for value in scores], pa.int32())
            columns = [batch["doc_id"], pa.array(scores, pa.float64()), predicted, pa.array(places, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "sentences"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, score double, predicted int, sentences array<struct<number: int, sentence: string>>"
    return rows.mapInArrow(score, schema)


def _worst(text: str, scores: np.ndarray, least: float) -> list[dict]:
    chosen = np.flatnonzero(scores >= min(least, scores.max()))
    sentences = SENTENCE.findall(text)
    return [{"number": int(at), "sentence": sentences[at].strip()} for at in chosen]


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``toxic_from``."""

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = model.words()
        for batch in texts:
            yield pd.Series([model.noisy_or(model.sentence_scores(text or "", words)) for text in batch], dtype=float)

    return docs.where(toxicity(F.col("text").cast("string")) < model.settings.toxic_from)
