"""Deterministic train/test split of labelled rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

TEST_SPLIT_MODULUS = 5


def with_split(df: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Add ``split_name``: 'unknown' for null labels, 'test' for ids divisible by 5, otherwise 'train'."""
    split_expr = f"""CASE WHEN {label_column} IS NULL THEN 'unknown'
                     WHEN {id_column} % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    return df.withColumn("split_name", expr(split_expr))


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter("split_name = 'train'")
