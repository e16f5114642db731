"""Parquet tables of the squad data set.

Each table lives in ``<folder>/<name>.parquet``.  Readers return the table
as stored; filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_players(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered player records (``futbolistas``)."""
    return read_table(spark, folder, "futbolistas")


def read_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Held shirt numbers (``dorsales``)."""
    return read_table(spark, folder, "dorsales")


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Position lookup with preferred numbers (``posiciones``)."""
    return read_table(spark, folder, "posiciones")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of delivered CSV files (``lineas_csv``)."""
    return read_table(spark, folder, "lineas_csv")
