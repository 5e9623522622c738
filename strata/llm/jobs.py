"""Runnable jobs over the tables documents, embeddings, pages, labels and conversations.

Each function takes ``(spark, tables_dir)`` and returns one DataFrame with a row for each
input row or piece. Texts, ids and files are the operators' own results; the jobs reduce
them to digests, so that two runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe,
    centroids,
    chat,
    licenses,
    order_minhash,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    vectors,
    warc,
)
from strata.llm.features import sample_rows
from strata.llm.files import new_folder
from strata.session import ensure_checkpoint_dir
from strata.sources.tables import table_path

#: Tokens in a training sequence.
SEQUENCE = 2048
#: Ends each document in token files and sequences.
END_ID = 0


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and text of all documents."""
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of all documents and what they decode to, as digests."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    return bpe.encode_and_decode(documents(spark, tables_dir), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and return what the files hold."""
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, tables_dir), folder, tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed(documents(spark, tables_dir))


def packed(df: DataFrame) -> DataFrame:
    """The place of each piece of the given documents, with a checksum of its ids."""
    pieces = packing.token_pieces(df, tokenizer("word_bpe_49k.json"), END_ID, SEQUENCE)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.pack(digests, SEQUENCE)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of all documents and the group of near duplicates of each."""
    found = simhash.near_duplicates(documents(spark, tables_dir), distance=2, shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents, and where the fixed phrases stand."""
    phrases = F.filter("detections", lambda one: one["phrase"])
    starts = F.transform(phrases, lambda one: one["start"].cast("long"))
    labels = F.array_sort(F.array_distinct(F.transform(phrases, lambda one: one["label"])))
    return licenses.scan_licenses(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


#: A document is taken to be good from this score on.
GOOD = 0.7
#: A document is taken to be toxic from this likelihood on.
TOXIC = 0.5
#: Kinds of toxicity, found in the toxic documents; ``labels`` has toxicity as a whole.
KINDS = ("kind_1", "kind_2")


#: Labelled documents that a classifier learns from, at most about.
LEARNED = 20_000


def labelled(spark: SparkSession, tables_dir: str, df: DataFrame, label: str, where: Column | None = None) -> DataFrame:
    """Those of the given documents that a classifier learns from: doc_id, text, label.

    They are chosen by a hash of their id from the labels alone (``where`` filters these), so
    their ids are few enough to send to every task, and no other text is moved.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col(label).alias("label"))
    labels = labels.where(F.col("label").isNotNull() & (F.lit(True) if where is None else where))
    ensure_checkpoint_dir(spark)
    found = df.select("doc_id", "text").join(F.broadcast(sample_rows(labels, LEARNED)), "doc_id")
    return found.repartition(8, "doc_id").checkpoint()


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept from training: for a quarter of the keys."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def score_good(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    """The documents with their quality ``score``, learned from those that are labelled."""
    training = labelled(spark, tables_dir, df, "quality", ~held_out())
    return quality.score_quality(df, quality.fit_quality(training))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents."""
    scored = score_good(spark, tables_dir, documents(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def score_toxic(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    """The documents with the likelihoods of each of ``KINDS`` and of ``toxic``."""
    rows = labelled(spark, tables_dir, df, "toxic").withColumnRenamed("label", "toxic")
    return toxicity.score_toxicity(df, toxicity.fit_toxicity(rows, ("toxic",), kinds=KINDS))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of each kind of toxicity of all documents, and whether they are toxic.

    Labels say only that a document is toxic. The kinds that come first in the chain are found
    by which telling words occur together, and may follow languages rather than, say, insults
    and threats.
    """
    scored = score_toxic(spark, tables_dir, documents(spark, tables_dir))
    return scored.select("doc_id", *KINDS, F.col("toxic").alias("score"), (F.col("toxic") >= TOXIC).cast("int").alias("toxic"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of all vectors, and whether a vector stays if one of each group does."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return vectors.near_duplicates(rows).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and return what the archives hold."""
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return order_minhash.compare_neighbours(documents(spark, tables_dir)).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 16 centroids of all vectors, with the distances' sums."""
    found = centroids.cluster(spark.read.parquet(table_path(tables_dir, "embeddings")), clusters=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what can be read back from the text, as digests."""
    said = F.transform("turns", lambda one: F.concat(one["role"], F.lit("\n"), one["text"], F.lit("\n")))
    return chat.read_conversations(chat.format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
