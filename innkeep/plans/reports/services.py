"""Service reports: demand, staffing, order eligibility and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.money import DECIMAL_SCALE_0, coalesce_zero
from innkeep.functions.rules import status_mismatch
from innkeep.operators.joins import lookup_join
from innkeep.plans.views import orders
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, open_tables


def service_staffing(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the number of customers who ordered each service with the staff who provide it."""
    tables = open_tables(spark, source)

    def count_per_service(
        link_table: str, people_table: str, join_key: str, alias: str
    ) -> DataFrame:
        valid_links = lookup_join(
            tables[link_table].distinct(),
            tables[people_table].select(join_key),
            join_key,
            "left_semi",
        )
        return valid_links.groupBy("service_id").agg(F.count("*").alias(alias))

    customer_counts = count_per_service(
        "service_customer", "hotel_customer", "customer_id", "customers"
    )
    staff_counts = count_per_service(
        "service_personnel", "personnel", "personnel_id", "staff"
    )
    num_customers = coalesce_zero("customers")
    return (
        tables["hotel_service"]
        .join(customer_counts, "service_id", "left")
        .join(staff_counts, "service_id", "left")
        .select(
            "service_id",
            "name",
            num_customers.alias("customers"),
            coalesce_zero("staff").alias("staff"),
            (num_customers * F.col("price")).cast(DECIMAL_SCALE_0).alias("order_value"),
            (num_customers / F.col("staff")).alias("customers_per_staff"),
        )
    )


def staff_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per staff member and service they provide, with the names of both."""
    tables = open_tables(spark, source)
    staff = tables["personnel"].join(
        tables["person"], F.col("personnel_id") == F.col("person_id")
    )
    services = tables["hotel_service"].select(
        "service_id", F.col("name").alias("service_name")
    )
    assignments = lookup_join(
        tables["service_personnel"].distinct(), services, "service_id", "inner"
    )
    return assignments.join(staff, "personnel_id").select(
        "personnel_id", "name", "surname", "job_title", "service_id", "service_name"
    )


def stale_service_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find existing orders that would now be rejected, as status changes never revalidate them."""
    tables = open_tables(spark, source)
    stale_orders = (
        orders(tables)
        .join(tables["hotel_customer"], "customer_id")
        .filter(status_mismatch())
    )
    return stale_orders.select(
        "service_id",
        "customer_id",
        F.col("status").alias("customer_status"),
        "required_status",
        "price",
    )


def service_suggestions(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Recommend services to each customer based on order co-occurrence.

    The affinity of two services is the number of customers who ordered both. Each eligible service
    the customer has not yet ordered is scored by summing its affinities with the services they
    have ordered. The `top_n` highest scores are returned, with ties broken by lowest id.

    Customers with the same status and basket are scored once. Array and group sizes are bounded
    by the size of the service catalogue.
    """
    tables = open_tables(spark, source)
    statuses = (
        tables["hotel_customer"].select("customer_id", "status").fillna("", ["status"])
    )
    customer_baskets = materialize(
        orders(tables)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("service_id")).alias("basket"))
        .join(statuses, "customer_id")
    )
    profiles = customer_baskets.groupBy("status", "basket").count()
    profiles = profiles.withColumn("ordered", F.explode("basket"))
    related_service = F.struct("service_id", "required_status", "affinity")
    affinities = (
        profiles.select("ordered", F.explode("basket").alias("service_id"), "count")
        .groupBy("ordered", "service_id")
        .agg(F.sum("count").alias("affinity"))
        .join(tables["hotel_service"], "service_id")
        .groupBy("ordered")
        .agg(F.collect_list(related_service).alias("partners"))
    )
    rank_window = Window.partitionBy("status", "basket").orderBy(
        F.desc("score"), "service_id"
    )
    top_suggestions = (
        lookup_join(profiles, materialize(affinities), "ordered", "inner")
        .select("status", "basket", F.inline("partners"))
        .filter(~F.array_contains("basket", F.col("service_id")) & ~status_mismatch())
        .groupBy("status", "basket", "service_id")
        .agg(F.sum("affinity").alias("score"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .groupBy("status", "basket")
        .agg(
            F.collect_list(F.struct("place", "service_id", "score")).alias(
                "suggestions"
            )
        )
    )
    customer_suggestions = lookup_join(
        customer_baskets, top_suggestions, ["status", "basket"], "inner"
    )
    return customer_suggestions.select("customer_id", F.inline("suggestions"))
