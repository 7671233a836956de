"""The text operators applied to whole tables; each function takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollbook.llm import licenses, lines, mixing, packing, secrets, simhash, subwords, toxicity, vectors
from pollbook.llm import token_files as token_io
from pollbook.llm.rows import read_table
from pollbook.session import checkpoint_folder, run_folder


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> F.Column:
    """Every fifth document by a checksum of its id, kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document, near copies sharing a component."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets per document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = secrets.find_secrets(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secrets.describe(base), 256).alias("base_sha256"),
                        secrets.describe(F.col("spans")).alias("spans"))


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    return toxicity.train(docs, read_table(spark, sf_dir, "labels").filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences."""
    docs = read_table(spark, sf_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, docs, sf_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return lines.drop_repeated_lines(read_table(spark, sf_dir, "documents"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token ids to compressed files, and describes what they hold when read back."""
    path = run_folder(spark, "tokens")
    token_io.write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_io.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def licenses_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence families named in each document, with the paragraphs that name them."""
    checkpoint_folder(spark)
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with equal labels and a cosine of 0.93 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def subword_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and a digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = subwords.encode_documents(read_table(spark, sf_dir, "documents"), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        F.sha2(subwords.decode_ids(F.col("ids"), model), 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, beside the target of its source."""
    return mixing.mix_documents(read_table(spark, sf_dir, "documents")).taken()
