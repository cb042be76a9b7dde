"""Plans for reply metrics and messaging graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.operators import graph, replies
from appgauge.sources.tables import Sources


def reply_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily message count, 24-hour reply rate and median reply time."""
    return replies.reply_rates(Sources(spark, data_dir).messages())


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users, within which experiment effects can spill over."""
    return graph.messenger_connected_components(Sources(spark, data_dir).messages())


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the messaging graph."""
    return graph.compute_pagerank(Sources(spark, data_dir).messages())
