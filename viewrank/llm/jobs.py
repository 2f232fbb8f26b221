"""Corpus jobs over a folder of Parquet tables, one function of ``(spark, folder)`` each.

Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import (
    bpe, fertility, katz, language, mixing, neighbours, packing, phrases, planes, repeats, search, secrets, simhash
)
from viewrank.llm.storage import shared_folder
from viewrank.llm.vocabularies import PieceVocabulary, SpacelessBpe
from viewrank.sources.tables import read_table

DOCUMENTS = "documents"


def vocabulary_file(name: str) -> str:
    """Path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repeat counts, tokenizer fertility, and whether it is kept."""
    pieces = PieceVocabulary.from_file(vocabulary_file("piece_bpe_32k.model"))
    return fertility.judge_documents(read_table(spark, folder, DOCUMENTS), pieces)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the text they decode to."""
    automaton = bpe.MergeAutomaton.from_file(vocabulary_file("byte_bpe_50k.json"))
    ids = bpe.encode_documents(read_table(spark, folder, DOCUMENTS), automaton)
    return bpe.encoding_digests(bpe.decode_documents(ids, automaton))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its ids start in the written files, their number and checksum."""
    coder = SpacelessBpe.from_file(vocabulary_file("word_bpe_49k.json"))
    files = shared_folder(spark)
    planes.write_ids(read_table(spark, folder, DOCUMENTS), coder, 1, files)
    return planes.id_checksums(planes.read_ids(spark, files))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    copies = mixing.mix_copies(read_table(spark, folder, DOCUMENTS).select("doc_id", "text", "source"))
    return copies.select(
        "doc_id",
        F.col("_mix_size").alias("size"),
        F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"),
        (F.col("_mix_copies") * F.col("_mix_size")).alias("taken"),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, and where all secrets lie."""
    found = secrets.scan_documents(read_table(spark, folder, DOCUMENTS))
    known = F.filter("found", lambda span: span["kind"] != "entropy")
    return found.select(
        "doc_id",
        *map(_number_of, ("assign", "access", "hex")),
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language as told by its text; every third part of the labels is held out."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text", "lang")
    held_out = language.fold(F.col("doc_id"), 3) == 1
    model = language.fit(docs.where(~held_out), "doc_id", "text", "lang")
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, DOCUMENTS))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log-probability under a word-pair model and a baseline; every tenth is held out."""
    docs = read_table(spark, folder, DOCUMENTS)
    return katz.score_documents(docs, language.fold(F.col("doc_id"), 10) == 0)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it stood earlier in the corpus, and a digest of the rest."""
    return repeats.without_repeats(read_table(spark, folder, DOCUMENTS), digest=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other vectors, by cosine, of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark text best."""
    return search.search(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: where it lies in which training sequence, and a checksum of its ids."""
    coder = SpacelessBpe.from_file(vocabulary_file("word_bpe_49k.json"))
    packed = packing.pack_documents(read_table(spark, folder, DOCUMENTS), coder, 1)
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words keep together most."""
    return phrases.mine_phrases(read_table(spark, folder, DOCUMENTS))
