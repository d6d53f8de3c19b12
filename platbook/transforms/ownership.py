"""Parcel ownership history derived from deed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.text import cleaned
from platbook.operators.graph import links_by_shared_value, find_roots, with_clusters
from platbook.operators.ordered import ForwardFill, apply_to_ordered_groups
from platbook.sources.scratch import materialize
from platbook.transforms.sales import (
    SALE_ORDER_COLUMNS,
    PARCEL_KEY,
    current_sales,
    find_hot_parcel_keys,
    get_parcel_sales,
)


def get_acquisitions(sales: DataFrame) -> DataFrame:
    """Return dated parcel sales that have a non-blank grantee, with the cleaned grantee as `owner`."""
    with_owner = get_parcel_sales(sales, "grantee").withColumn(
        "owner", cleaned("grantee")
    )
    return with_owner.where(F.col("owner") != "").drop("grantee")


def ownership_periods(sales: DataFrame) -> DataFrame:
    """Return each parcel's continuous ownership periods as half-open intervals [from_date, until_date)."""

    def build_periods(df: DataFrame, forward_fill: ForwardFill) -> DataFrame:
        df = forward_fill(
            df,
            PARCEL_KEY,
            SALE_ORDER_COLUMNS,
            "next",
            F.struct("owner", *SALE_ORDER_COLUMNS),
            reverse=True,
        )
        owner_change = F.when(F.col("next.owner") != F.col("owner"), F.col("next"))
        df = forward_fill(
            df, PARCEL_KEY, SALE_ORDER_COLUMNS, "later", owner_change, reverse=True
        )
        return df.groupBy(
            *PARCEL_KEY, "owner", F.coalesce(owner_change, "later").alias("ended_by")
        ).agg(
            F.min(F.struct(*SALE_ORDER_COLUMNS)).alias("first"),
            F.count("*").alias("sale_count"),
        )

    return apply_to_ordered_groups(
        get_acquisitions(sales), find_hot_parcel_keys(sales), build_periods
    ).select(
        F.col("first.sale_id").alias("first_sale_id"),
        "parcel_id",
        "owner",
        F.col("first.sale_date").alias("from_date"),
        F.col("ended_by.sale_date").alias("until_date"),
        "sale_count",
    )


def title_chains(sales: DataFrame) -> DataFrame:
    """Build the chain of title for each sale.

    A sale's parent is the most recent earlier sale of the parcel to its seller. The chain is `broken` if the
    parcel has earlier sales, but none to that seller.
    """

    def with_parent_sale(df: DataFrame, forward_fill: ForwardFill) -> DataFrame:
        df = forward_fill(
            df, PARCEL_KEY, SALE_ORDER_COLUMNS, "sold_before", F.lit(True)
        )
        parties = df.select(
            "*",
            F.posexplode(F.array(cleaned("grantor"), cleaned("grantee"))).alias(
                "buys", "name"
            ),
        )
        purchase_id = F.when(
            (F.col("buys") == 1) & (F.col("name") != ""), F.col("sale_id")
        )
        filled = forward_fill(
            parties,
            [*PARCEL_KEY, "name"],
            [*SALE_ORDER_COLUMNS, "buys"],
            "parent_sale_id",
            purchase_id,
        )
        return filled.where(F.col("buys") == 0).select(
            "sale_id", "parcel_id", "parent_sale_id", "sold_before"
        )

    edges = apply_to_ordered_groups(
        get_parcel_sales(sales, "grantor", "grantee"),
        find_hot_parcel_keys(sales),
        with_parent_sale,
    )
    return find_roots(edges, "sale_id", "parent_sale_id").select(
        "sale_id",
        "parcel_id",
        "parent_sale_id",
        F.col("root").alias("root_sale_id"),
        F.col("depth").cast("int"),
        (F.isnull("parent_sale_id") & F.isnotnull("sold_before")).alias("broken"),
    )


def parcel_assemblages(sales: DataFrame) -> DataFrame:
    """Group parcels into connected components, linking any that were sold on the same deed."""
    parcel_sales = current_sales(sales, "parcel_id", "sale_date", "liber_page").where(
        F.isnotnull("parcel_id")
    )
    parcel_sales = materialize(
        parcel_sales.select(
            "parcel_id", "sale_date", F.trim("liber_page").alias("page")
        )
    )
    deed_sales = parcel_sales.where(F.isnotnull("sale_date") & (F.col("page") != ""))
    edges = links_by_shared_value(deed_sales, "parcel_id", ["sale_date", "page"])
    return with_clusters(
        parcel_sales.select("parcel_id").distinct(),
        "parcel_id",
        edges,
        "assemblage_id",
        "parcels",
    )
