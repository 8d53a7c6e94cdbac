"""Turn a raw document collection into packed training sequences.

Five stages, each working on what the one before it kept: documents of poor
quality go, then exact copies, then near copies; personal data is masked; what
is left is tokenised and packed.  Each stage's rows are written before the next
one reads them.

Every stage takes any row: a null text counts as an empty one, rows may repeat an
id or a whole row, and an empty table gives an empty result.  All but the last
return the columns they were given, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, exact, near, packing, personal, quality
from shelfwise.llm.queries import held_out
from shelfwise.llm.tables import documents, stored

LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below ``LEAST_QUALITY``.

    A score follows from the text alone, so repeated texts go or stay together;
    empty and null texts are scored like others.
    """
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").where(~held_out("doc_id"))
    model = quality.train(documents(spark, sf_dir), labels)
    return quality.score(docs, model, docs.columns).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the greatest id.

    Of rows that repeat this id one stays.  Null and empty texts are one group.
    """
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs,
    the one with the smallest id.

    Of rows that repeat this id one stays.  Texts without words all stay.
    """
    return near.find_near_copies(docs, docs.columns).where("near.kept").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text.

    A null text stays null.  No row is dropped.
    """
    found = personal.find_personal(docs, [c for c in docs.columns if c != "text"], mask=True)
    masked = found.select("row.*", F.col("masked").alias("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a training sequence.

    An empty or null text is its end mark alone.  Rows that repeat an id are packed
    each on its own.
    """
    tokens = bpe.encode_texts(docs, bpe.vocabulary_path(), ["doc_id"]).select("row.doc_id", "ids")
    return packing.place_pieces(packing.cut_documents(tokens), docs.count())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents of a folder to packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
