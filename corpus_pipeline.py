"""From raw documents to training tokens: filter, de-duplicate, balance and encode.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the documents that it keeps. The last one
returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.byte_bpe import encode_documents
from fieldsales.llm.jobs import documents, mix_documents, toxicity_model, vocabulary_file
from fieldsales.llm.line_dedup import drop_repeated_lines
from fieldsales.llm.simhash import keep_one_per_group, simhash_groups
from fieldsales.llm.toxicity import drop_toxic
from fieldsales.llm.workspace import Workspace


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model trained on the folder's labels doesn't call toxic."""
    return drop_toxic(docs, toxicity_model(spark, docs, folder))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds; n_chars follows the text."""
    kept = drop_repeated_lines(docs, Workspace(spark, "line_dedup"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return keep_one_per_group(docs, simhash_groups(docs, Workspace(spark, "simhash")))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with more even shares of sources, languages and topics."""
    return mix_documents(docs, Workspace(spark, "mixing")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and the digest of the bytes that they decode to."""
    decoded = encode_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), decode=True)
    return decoded.select(
        "doc_id", "token_ids", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line de-duplication", drop_lines_seen_before),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", balance_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again before the next."""
    workspace = Workspace(spark, "pipeline")
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = workspace.keep(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
