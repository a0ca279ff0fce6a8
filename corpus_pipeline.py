"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage and the input table directory.
Every stage except the last preserves its input columns. See the ``parcelwatt.llm`` modules for how
nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelwatt.llm.decontamination import drop_contaminated
from parcelwatt.llm.jaccard_join import JaccardJoin
from parcelwatt.llm.jobs import packing_report
from parcelwatt.llm.line_dedup import drop_common_lines
from parcelwatt.llm.quality import filter_by_policy
from parcelwatt.llm.tables import store
from parcelwatt.storage.parquet import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update ``n_chars``. No rows are dropped."""
    return drop_common_lines(docs, length_column="n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return JaccardJoin.prepare(docs).leading_rows()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
