"""Named catalogue and profile jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgframe import schema as S
from kgframe.operators import catalog as C
from kgframe.operators import profile as P
from kgframe.sources.inputs import Inputs


def item_info(spark: SparkSession, folder: str) -> DataFrame:
    """Item catalogue: index, id, name, description."""
    return C.item_info(Inputs(spark, folder).entities())


def scaled_index(spark: SparkSession, folder: str) -> DataFrame:
    return C.scaled_index(Inputs(spark, folder).entities())


def range_shards(spark: SparkSession, folder: str, shards: int = S.DEFAULT_SHARDS) -> DataFrame:
    return C.range_shards(Inputs(spark, folder).entities(), shards)


def property_info_text(spark: SparkSession, folder: str) -> DataFrame:
    return C.property_info_text(Inputs(spark, folder).entities())


def property_info(spark: SparkSession, folder: str) -> DataFrame:
    return C.property_info(Inputs(spark, folder).property_entities())


def property_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return C.property_aliases(Inputs(spark, folder).property_entities())


def property_index(spark: SparkSession, folder: str, base: int = 0) -> DataFrame:
    return C.property_index(Inputs(spark, folder).property_entities(), base)


def entity_terms(spark: SparkSession, folder: str) -> DataFrame:
    return C.entity_terms(Inputs(spark, folder).entities())


def entity_sitelinks(spark: SparkSession, folder: str) -> DataFrame:
    return C.entity_sitelinks(Inputs(spark, folder).entities())


def alias_index(spark: SparkSession, folder: str) -> DataFrame:
    return C.alias_index(Inputs(spark, folder).entities())


def max_alias_length(spark: SparkSession, folder: str) -> DataFrame:
    return C.max_alias_length(Inputs(spark, folder).entities())


def item_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_profile(Inputs(spark, folder).entities())


def mean_statements(spark: SparkSession, folder: str) -> DataFrame:
    return P.mean_statements(Inputs(spark, folder).entities())


def max_first_alias_length(spark: SparkSession, folder: str) -> DataFrame:
    return P.max_first_alias_length(Inputs(spark, folder).property_entities())


def max_statement_id_length(spark: SparkSession, folder: str) -> DataFrame:
    return P.max_statement_id_length(Inputs(spark, folder).property_entities())


def latest_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The newest revision of every entity of the dump."""
    return C.latest_entities(Inputs(spark, folder).entities())
