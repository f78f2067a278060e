"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept. Its result is written as
Parquet and read again, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import packing, personal_data, quality, simhash
from kerbstone.llm.common import prepare, read_table, stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier, learned from the folder's labels, accepts.

    A null text is judged like an empty one. Rows without an id teach nothing but are judged too.
    """
    prepare(spark)
    source = read_table(spark, folder, "documents")
    return quality.keep_good(docs, quality.learn_from_folder(spark, source, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Documents without an id count like any others, but one with an id is kept before them. Of
    several rows with the smallest id, or of a group without ids, the first row stays.
    A column named ``__row`` is reserved.
    """
    prepare(spark)
    # Stored, so that each row keeps its number.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    kept = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(
        F.min(order).alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").drop("__row")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew where ``n_chars`` holds them.

    Null texts stay null, as does their count; ids play no part.
    """
    prepare(spark)
    masked = personal_data.mask(docs, personal_data.learn(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of at most 2048 tokens.

    A null text is packed like an empty one, as a single end mark.
    """
    prepare(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take all documents of a folder of tables through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
