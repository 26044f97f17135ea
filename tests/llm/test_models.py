"""Held-out accuracy of the trained models, and a sample's shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldsales.llm import jobs
from fieldsales.llm.language_id import identify_languages, train_language_model
from fieldsales.llm.mixing import sample_to_targets
from fieldsales.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model


def test_languages_of_held_out_documents(spark, data_dir, odd_docs, no_docs):
    folder = f"{data_dir}/sf0.01"
    found = jobs.document_languages(spark, folder).where("held_out").join(jobs.documents(spark, folder), "doc_id")
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    model = train_language_model(odd_docs)
    odd = identify_languages(odd_docs, model).collect()
    assert len(odd) == 11 and {row.doc_id for row in odd if row.lang_pred == "und"} == {3, 4, 5}
    assert identify_languages(odd_docs, train_language_model(no_docs)).where("lang_pred = 'und'").count() == 11


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up labelled documents: one sentence of a toxic one holds an invented insult."""
    calm = ["the garden was quiet today", "we walked along the river", "dinner was served at eight", "a letter came by post"]
    rows = []
    for n in range(400):
        sentences = [calm[(n + i) % 4] for i in range(1 + n % 5)]
        if n % 4 == 0:
            sentences.insert(n % len(sentences), f"you are a {('blorg', 'snarkwit', 'snarkhead')[n % 3]} my friend")
        rows.append((n, ". ".join(sentences) + ".", int(n % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_toxic_sentences_are_found(insults, odd_docs, clashing_docs, no_docs):
    model = train_toxicity_model(insults, insults.select("doc_id", "toxic").where("doc_id % 3 > 0 or doc_id < 100"))
    scored = score_toxicity(insults, model).join(insults, "doc_id")
    assert scored.where("predicted <> toxic").count() == 0
    places = scored.where("toxic = 1").select(F.explode("sentences.sentence").alias("s"))
    assert places.where("s not like 'you are a %'").count() == 0
    assert drop_toxic(insults, model).count() == 300
    # Length alone makes no text toxic: 10,000 harmless sentences, and as many blank lines.
    calm = " ".join(row.text for row in insults.where("toxic = 0").collect())
    long = insults.sparkSession.createDataFrame([(1, (calm + " ") * 12), (2, "\n" * 10_000)], "doc_id bigint, text string")
    assert calm.count(".") * 12 > 10_000 and score_toxicity(long, model).where("score < 0.1").count() == 2
    assert score_toxicity(odd_docs, model).where("score between 0 and 1").count() == 11
    assert drop_toxic(clashing_docs, model).columns == clashing_docs.columns
    unlearned = train_toxicity_model(no_docs, no_docs.select("doc_id", F.lit(1).alias("toxic")))
    assert score_toxicity(odd_docs, unlearned).where("predicted = 1").count() == 0


def test_sample_reaches_the_targets(spark, workspace, clashing_docs, no_docs):
    """Invented documents of ten words, most of them from one source and language."""
    kinds = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 10).alias("text"),
        F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "mid").alias("source"),
        F.when(F.col("id") % 7 < 5, "en").otherwise("de").alias("lang"),
    )
    margins = {"source": F.col("source"), "language": F.col("lang")}
    targets = {
        "source": spark.createDataFrame([("big", 2.0), ("mid", 1.0), ("(none)", 1.0)], "value string, share double"),
        "language": spark.createDataFrame([("en", 0.5), ("de", 0.5)], "value string, share double"),
    }
    taken = sample_to_targets(kinds, workspace, margins, keep=0.3, targets=targets).cache()
    assert taken.count() == pytest.approx(12_000, rel=0.03)
    for column, want in (("mix_source", {"big": 0.5, "mid": 0.25, "(none)": 0.25}), ("mix_language", {"en": 0.5, "de": 0.5})):
        shares = {row[0]: row[1] / taken.count() for row in taken.groupBy(column).count().collect()}
        assert shares == pytest.approx(want, abs=0.02)
    odd = sample_to_targets(clashing_docs, workspace, margins, keep=1.0, flatten=1.0, passes=1)
    assert odd.count() == 11 and set(clashing_docs.columns) <= set(odd.columns)
    assert sample_to_targets(no_docs, workspace, margins, passes=1).count() == 0
