"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  :func:`run` writes a
stage's result to shared storage and hands it to the next one, so a failure costs
one stage at most.  All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import bpe, fertility, mixing, secrets, simhash
from viewrank.llm.jobs import DOCUMENTS, vocabulary_file
from viewrank.llm.storage import numbered, stored
from viewrank.llm.vocabularies import PieceVocabulary
from viewrank.sources.tables import read_table


def keep_sound_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their tokenizer-fertility bands."""
    pieces = PieceVocabulary.from_file(vocabulary_file("piece_bpe_32k.model"))
    rows = numbered(docs)
    judged = fertility.judge_documents(rows.select("row", "doc.text", "doc.lang"), pieces, id_col="row")
    return rows.join(judged.where("kept").select("row"), "row", "left_semi").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates."""
    return simhash.one_per_component(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and bring the stated lengths up to date."""
    return secrets.redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents until the sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document of the mix."""
    return bpe.encode_documents(docs, bpe.MergeAutomaton.from_file(vocabulary_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_sound_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
