"""Network and model jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.operators import models, network
from delayscope.sources.tables import TransitTables

# The network's main hub stop, the default origin of reachability.
HUB_STOP = "003000000001"


def run_stop_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.stop_network_components(TransitTables(spark, tables_dir).stop_times)


def run_stop_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.stop_reachability(TransitTables(spark, tables_dir).stop_times, source=HUB_STOP)


def run_severe_delay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.severe_delay_classifier(TransitTables(spark, tables_dir).delays)


def run_delay_minutes_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.delay_minutes_regressor(TransitTables(spark, tables_dir).delays)
