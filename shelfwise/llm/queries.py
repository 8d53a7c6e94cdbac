"""Text jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, exact, middle, near, neighbours, packing, passages, personal, quality, records
from shelfwise.llm.tables import documents, stored, work_path


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    docs = documents(spark, folder).withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return exact.find_copies(docs, ["doc_id", "text_sha256"]).select(
        "row.doc_id", "copies.keep_id", "copies.group_size", "copies.kept", "row.text_sha256")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every encoded text, and of the text decoded from it."""
    vocabulary = bpe.vocabulary_path()
    tokens = bpe.encode_texts(documents(spark, folder), vocabulary, ["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "ids", F.sha2("ids", 256).alias("ids_sha256"),
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"))
    decoded = bpe.decode_ids(tokens, vocabulary, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    docs = documents(spark, folder)
    tokens = bpe.encode_texts(docs, bpe.vocabulary_path(), ["doc_id"]).select("row.doc_id", "ids")
    pieces = packing.cut_documents(tokens).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(pieces, docs.count()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files and list what they hold."""
    path = work_path(spark, "records")
    records.write_records(documents(spark, folder), path,
                          bpe.vocabulary_path(name=records.VOCABULARY))
    index = stored(records.index_records(spark, path), "record-index")
    return records.with_starts(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def held_out(doc_id: str) -> Column:
    """True for the third of all documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a classifier that never saw the held-out third."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out("doc_id"))
    model = quality.train(docs, labels)
    return quality.score(docs, model, ["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each fixed kind, and all spans."""
    found = personal.find_personal(documents(spark, folder), ["doc_id"])

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("row.doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(joined("rules").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats long passages of earlier ones, and what is left."""
    return passages.remove_repeats(documents(spark, folder), ["doc_id"]).select(
        "row.doc_id", "n_words", "n_removed",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near.find_near_copies(documents(spark, folder), ["doc_id"], words=4).select(
        "row.doc_id", "near.n_shingles", "near.component_id", "near.kept")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the example and of
    the text restored from it."""
    examples = middle.rearrange(documents(spark, folder), ["doc_id"])
    restored = middle.restore(F.col("output"), F.col("form"))
    return examples.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    index = neighbours.build_index(vectors, k=10)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return neighbours.nearest(index, vectors.where("vec_id % 100 = 0"), k=10)
