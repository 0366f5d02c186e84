"""Summaries of a warehouse load, for manual validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.model.warehouse import (
    CUSTOMER_DIMENSION,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCT_DIMENSION,
    Dimension,
)
from tillhouse.operators.joins import shuffled, union_by_name
from tillhouse.sources.database import Snapshot


def join_dimension_versions(facts: DataFrame, warehouse: Snapshot) -> DataFrame:
    """Add the natural key, attributes and start date of each fact's product and customer version.

    The first dimension's string columns go through the second shuffle. Products are joined first
    because their values repeat more often and so compress better.
    """
    for dimension in (PRODUCT_DIMENSION, CUSTOMER_DIMENSION):
        versions = warehouse.read(dimension.table).select(
            dimension.key,
            dimension.member_id,
            *dimension.attributes,
            F.col("valid_from").alias(f"{dimension.name}_valid_from"),
        )
        facts = facts.join(shuffled(versions), dimension.key)
    return facts


def union_dimension_versions(
    versions_by_dimension: dict[Dimension, DataFrame],
) -> DataFrame:
    """Union the versions of both dimensions, using common id, key and name columns."""
    return union_by_name(
        versions.withColumn("dimension", F.lit(dimension.name)).withColumnsRenamed(
            {
                dimension.member_id: "source_id",
                dimension.key: "surrogate_key",
                f"{dimension.name}_name": "member_name",
            }
        )
        for dimension, versions in versions_by_dimension.items()
    )


def summarize_added_members(new_versions: dict[Dimension, DataFrame]) -> DataFrame:
    """Return the new versions of both dimensions in a single DataFrame."""
    return union_dimension_versions(new_versions).select(
        "dimension",
        "source_id",
        "surrogate_key",
        "member_name",
        "city",
        "state_code",
        "category_name",
        "price",
        "valid_from",
        "valid_to",
        "is_active",
    )


def summarize_by_product(warehouse: Snapshot, new_facts: DataFrame) -> DataFrame:
    """Return each product's current price, fact totals and new fact count across its versions."""
    products, facts = warehouse.read_each(DIM_PRODUCT, FACT_SALES)
    sales_totals = facts.groupBy("product_key").agg(
        F.count("*").alias("facts"), money_sum("amount").alias("amount")
    )
    new_fact_counts = new_facts.groupBy("product_key").agg(
        F.count("*").alias("new_facts")
    )
    active_key = F.when(F.col("is_active"), F.col("product_key"))
    return (
        products.join(shuffled(sales_totals), "product_key", "left")
        .join(shuffled(new_fact_counts), "product_key", "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("versions"),
            F.max_by("price", active_key).alias("current_price"),
            F.coalesce(F.sum("facts"), F.lit(0)).alias("facts"),
            F.coalesce(F.sum("new_facts"), F.lit(0)).alias("new_facts"),
            coalesce_zero(money_sum("amount")).alias("amount"),
        )
    )
