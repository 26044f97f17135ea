"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.training import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


@dataclass
class Settings:
    """``docs_per_language`` bounds the training sample, ``buckets`` the size of the model."""

    docs_per_language: int = 500
    buckets: int = 1 << 15
    width: int = 16
    longest: int = 4
    epochs: int = 8
    rate: float = 0.5
    accepted: float = 0.99
    seed: int = 5


def subwords(text: str, settings: Settings) -> np.ndarray:
    """Buckets of all parts of 2 to ``longest`` characters of the text's words, repeats included.

    A space before and after each word counts as one of its characters, so
    beginnings and ends differ from what stands inside. Empty without any letter.
    """
    marked = f" {' '.join(WORD.findall(text.lower()))} "
    if not any(map(str.isalpha, marked)):
        return np.zeros(0, np.int64)
    codes = np.frombuffer(marked.encode("utf-32-le"), "<u4")
    space = codes == ord(" ")
    hashes, in_word, found = codes, np.ones(len(codes), bool), []
    for length in range(2, settings.longest + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + codes[length - 1 :]
        in_word = in_word[:-1]
        if length > 2:
            in_word = in_word & ~space[length - 2 : -1]
        found.append(hashes[in_word])
    mixed = np.concatenate(found) * np.uint32(0x9E3779B1)
    return ((mixed ^ mixed >> np.uint32(15)) % np.uint32(settings.buckets)).astype(np.int64)


@dataclass
class LanguageModel:
    """What was learned. ``scores`` holds each subword's embedding times the output layer."""

    settings: Settings
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def predict(self, text: str) -> tuple[str, float, bool]:
        """A text's language, its probability, and whether it is too low to be relied on."""
        found = subwords(text, self.settings)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0, True
        mean = self.scores[found].mean(axis=0, dtype=np.float64)
        chances = softmax((mean + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.least_score)


def softmax(values: np.ndarray) -> np.ndarray:
    grown = np.exp(values - values.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def train_language_model(labelled: DataFrame, settings: Settings | None = None) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of a bounded sample of ``labelled``.

    Executors count the subwords of each whole sampled text; only the counts
    come to the driver. One in eight texts is held back to fit the temperature
    that makes scores true probabilities, and the least score at which the
    share ``accepted`` of right predictions is still relied on.
    """
    settings = settings or Settings()
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [_subword_counts(text.as_py(), settings) for text in batch["text"]]
            columns = [batch["lang"], *(pa.array([row[i] for row in counted], pa.binary()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "found", "shares"])

    sample, _ = labelled_sample(usable, "lang", settings.docs_per_language)
    rows = sample.orderBy("doc_id").mapInArrow(count, "lang string, found binary, shares binary").collect()
    texts = [(row.lang, np.frombuffer(row.found, np.int32), np.frombuffer(row.shares, np.float32)) for row in rows]
    return fit([text for text in texts if len(text[1])], settings)


def _subword_counts(text: str, settings: Settings) -> tuple[bytes, bytes]:
    found, counts = np.unique(subwords(text, settings), return_counts=True)
    return found.astype(np.int32).tobytes(), (counts / max(counts.sum(), 1)).astype(np.float32).tobytes()


def fit(texts: list[tuple[str, np.ndarray, np.ndarray]], settings: Settings) -> LanguageModel:
    """Stochastic gradient descent, one text at a time, with a falling rate."""
    languages = sorted({lang for lang, _, _ in texts})
    chance = np.random.default_rng(settings.seed)
    inner = chance.uniform(-1, 1, (settings.buckets, settings.width)) / settings.width
    outer = np.zeros((settings.width, len(languages)))
    bias = np.zeros(len(languages))
    order = chance.permutation(len(texts))
    held, used = order[: len(order) // 8], order[len(order) // 8 :]
    steps = settings.epochs * len(used)
    for step, at in enumerate(np.concatenate([chance.permutation(used) for _ in range(settings.epochs)])):
        lang, found, shares = texts[at]
        hidden = shares @ inner[found]
        miss = softmax(hidden @ outer + bias)
        miss[languages.index(lang)] -= 1
        rate = settings.rate * (1 - step / steps)
        back = outer @ miss
        outer -= rate * np.outer(hidden, miss)
        bias -= rate * 0.1 * miss
        # Shares are small, so the embeddings take a step scaled by the number of subwords.
        inner[found] -= rate * len(found) ** 0.5 * np.outer(shares, back)
    model = LanguageModel(settings, languages, (inner @ outer).astype(np.float32), bias, 1.0, 0.0)
    if len(held):
        _calibrate(model, [texts[at] for at in held])
    return model


def _calibrate(model: LanguageModel, held: list[tuple[str, np.ndarray, np.ndarray]]) -> None:
    logits = np.array([shares @ model.scores[found] + model.bias for _, found, shares in held])
    truth = np.array([model.languages.index(lang) for lang, _, _ in held])
    each = np.arange(len(held))
    heats = np.geomspace(0.05, 20, 60)
    # A small doubt about every label keeps scores below 1 where all predictions are right.
    doubt = 1 / (len(held) + 2)
    wanted = np.full(logits.shape, doubt / logits.shape[1])
    wanted[each, truth] += 1 - doubt
    losses = [-(wanted * np.log(softmax(logits / heat) + 1e-12)).sum() for heat in heats]
    model.temperature = float(heats[int(np.argmin(losses))])
    chances = softmax(logits / model.temperature)
    right = chances.argmax(axis=1) == truth
    if right.any():
        model.least_score = float(np.quantile(chances.max(axis=1)[right], 1 - model.settings.accepted))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    ``lang_pred`` is one of the learned languages, or ``und`` with score 0 if the
    text is null or has no letter. ``rejected`` marks scores below those of nearly
    all right predictions. Only the text counts; repeated rows and null doc_ids
    are kept.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py() or "") for text in batch["text"]]
            langs, scores, rejected = zip(*found) if found else ((), (), ())
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double, rejected boolean")
