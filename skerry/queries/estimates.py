"""Approximate link graph metrics, for sizing a run or when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import census, estimates
from skerry.sources.tables import literal_table, read_table


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages and edges."""
    return estimates.approx_graph_size(read_table(spark, data_dir, "web_links"))


def approx_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages account for at least 0.1% of all link endpoints."""
    return estimates.approx_hubs(
        read_table(spark, data_dir, "web_links"), min_share=0.001
    )


def approx_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of connected components without labeling the graph."""
    estimate = census.approx_component_count(read_table(spark, data_dir, "web_links"))
    return literal_table(spark, [(estimate,)], "n_components bigint")


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages within three hops of each page."""
    return estimates.approx_reach(read_table(spark, data_dir, "web_links"), hops=3)
