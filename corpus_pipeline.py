"""Turn raw documents into packed training sequences.

Five stages run in order: the quality classifier drops unfit documents, line
dedup cuts passages that occurred before, near-duplicate groups keep one
document each, contaminated documents go, and the rest is packed. Each stage
sees only what the one before it kept, stored as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.decontamination import find_contamination
from surveyspark.llm.lines import remove_repeated_lines
from surveyspark.llm.packing import pack_documents, read_vocabulary, with_checksum
from surveyspark.llm.quality import score_quality, training_labels
from surveyspark.llm.simhash import near_duplicate_groups
from surveyspark.sources.tables import new_run_dir, read_table


def drop_unfit(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are more likely fit for training than not."""
    labels = training_labels(read_table(spark, data_dir, "labels"))
    return score_quality(docs, labels).where("probability >= 0.5").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later occurrences of three-line windows and count the characters anew."""
    cut = remove_repeated_lines(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share an id go or stay together, and rows equal in id and text keep
    one. Documents without an id keep one row for each distinct text.
    """
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(
        ["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a notable share of benchmark text.

    Rows that share an id go or stay together; documents without an id stay.
    """
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id",
                     "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the remaining documents."""
    return with_checksum(pack_documents(docs, read_vocabulary()))


STAGES = [
    ("quality classifier", drop_unfit),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every result is stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
