"""Ready-to-run jobs over a folder of tables, one for each operation on the corpus.

Each takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``. Vocabulary files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.byte_bpe import encode_documents
from fieldsales.llm.embedding_dedup import link_near_vectors
from fieldsales.llm.language_id import identify_languages, train_language_model
from fieldsales.llm.line_dedup import drop_repeated_lines
from fieldsales.llm.mixing import sample_to_targets, vocabulary_topic
from fieldsales.llm.simhash import simhash_groups
from fieldsales.llm.span_dedup import drop_repeated_spans
from fieldsales.llm.suffix_tree import score_texts
from fieldsales.llm.token_index import find_documents, ids_checksum, read_documents, write_token_shards
from fieldsales.llm.top_k import exact_top_k
from fieldsales.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from fieldsales.llm.training import fold
from fieldsales.llm.workspace import Workspace

END_OF_DOCUMENT = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary_file(name: str) -> bytes:
    """The content of a file in the folder that TOKENIZER_DIR names; tasks get it with their code."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def mix_documents(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Half of the tokens, with the shares of rare sources, languages and topics lifted."""
    margins = {"source": F.col("source"), "language": F.col("lang"), "topic": vocabulary_topic(F.col("text"))}
    return sample_to_targets(docs, workspace, margins)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled for a balanced mixture, with their cell, tokens and probability."""
    docs = documents(spark, folder).select("doc_id", "text", "source", "lang")
    return mix_documents(docs, Workspace(spark, "mixing")).drop("text", "source", "lang")


def document_simhashes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group."""
    groups = simhash_groups(documents(spark, folder), Workspace(spark, "simhash"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document, and a digest of its text without repeated lines."""
    kept = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"), Workspace(spark, "line_dedup"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the bytes decoded from them."""
    return bpe_digests(documents(spark, folder))


def bpe_digests(docs: DataFrame) -> DataFrame:
    """Each text's number of ids, digest of ids and digest of the decoded bytes."""
    decoded = encode_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), decode=True)
    return decoded.select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the documents."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 0
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicate links and group."""
    return link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), Workspace(spark, "embedding_dedup"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Learned from the labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id"), 4) != 2)
    return train_toxicity_model(docs, labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and the sentences behind it."""
    docs = documents(spark, folder)
    scored = score_toxicity(docs, toxicity_model(spark, docs, folder))
    held_out = fold(F.col("doc_id"), 4) == 2
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "sentences")


def deduplicated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier one holds."""
    return drop_repeated_spans(documents(spark, folder).select("doc_id", "text"), Workspace(spark, "span_dedup"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for one row in twenty."""
    return exact_top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def indexed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then read every one back through the index."""
    docs = documents(spark, folder)
    target = Workspace(spark, "token_index").path("tokens")
    stored = write_token_shards(docs, vocabulary_file("word_bpe_49k.json").decode(), END_OF_DOCUMENT, target)
    read = read_documents(find_documents(docs, stored), stored, target, ids_checksum)
    return read.withColumnRenamed("value", "ids_crc32")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by its words' frequencies and by their contexts.

    Both are learned from the documents outside the held-out fold.
    """
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(docs, ~held_out, Workspace(spark, "suffix_tree"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
