"""People reports: roles, guest profiles, rankings, retention and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.money import DECIMAL_SCALE_0, coalesce_zero
from innkeep.functions.periods import nights
from innkeep.functions.text import ascii_lower
from innkeep.operators.components import connected_components
from innkeep.operators.joins import lookup_join
from innkeep.plans.views import guests, orders
from innkeep.schema import COUNTRY_FORMAT, PASSPORT_FORMAT, PHONE_FORMAT
from innkeep.sources.tables import Source, open_tables


def person_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each person as customer, staff, both or neither, and include the role details."""
    tables = open_tables(spark, source)
    is_customer = F.col("customer_id").isNotNull()
    is_staff = F.col("personnel_id").isNotNull()
    role = (
        F.when(is_customer & is_staff, "both")
        .when(is_customer, "customer")
        .when(is_staff, "staff")
        .otherwise("neither")
    )
    return (
        tables["person"]
        .join(
            tables["hotel_customer"], F.col("person_id") == F.col("customer_id"), "left"
        )
        .join(tables["personnel"], F.col("person_id") == F.col("personnel_id"), "left")
        .select(
            "person_id",
            "name",
            "surname",
            role.alias("person_role"),
            F.col("status").alias("customer_status"),
            "job_title",
            "access_level",
        )
    )


def guest_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one front desk summary row per customer: details, stays, services and payments."""
    tables = open_tables(spark, source)
    person = tables["person"].withColumnRenamed("person_id", "customer_id")
    stays = tables["reservation"].groupBy("customer_id")
    stays = stays.agg(
        F.count("*").alias("reservations"),
        F.sum(nights()).alias("nights"),
        F.max("arrival").alias("last_arrival"),
    )
    # The set collected per customer is bounded by the size of the service catalogue.
    service_names = F.sort_array(F.collect_set("service_name")).alias("services")
    services = orders(tables).groupBy("customer_id").agg(service_names)
    payments = (
        tables["payment"]
        .groupBy("customer_id")
        .agg(F.count("*").alias("payments"), F.max("pay_time").alias("last_pay_time"))
    )

    overview = tables["hotel_customer"]
    for df in (person, stays, services, payments):
        overview = overview.join(df, "customer_id", "left")
    return overview.select(
        "customer_id",
        "name",
        "surname",
        "contact_number",
        "status",
        "citizenship",
        coalesce_zero("reservations").alias("reservations"),
        coalesce_zero("nights").alias("nights"),
        "last_arrival",
        F.coalesce("services", F.array()).alias("services"),
        coalesce_zero("payments").alias("payments"),
        "last_pay_time",
    )


def frequent_guests(
    spark: SparkSession, source: Source, threshold: int = 5
) -> DataFrame:
    """Find upgrade candidates: customers with over `threshold` reservations with arrival dates."""
    tables = open_tables(spark, source)
    frequent_customers = (
        tables["reservation"]
        .dropna(subset=["arrival"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("reservations"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            coalesce_zero(F.sum("total")).cast(DECIMAL_SCALE_0).alias("booked_total"),
        )
        .filter(F.col("reservations") > threshold)
    )
    return (
        tables["hotel_customer"]
        .select("customer_id", "status")
        .join(frequent_customers, "customer_id")
    )


def top_guests(spark: SparkSession, source: Source, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers per country by booked total, breaking ties by lowest id.

    Spark applies the limit on `place` in each task before the shuffle, so only each task's top
    rows are shuffled, even for a large country.
    """
    tables = open_tables(spark, source)
    priced_stays = tables["reservation"].dropna(subset=["total"])
    totals = priced_stays.groupBy("customer_id").agg(
        F.sum("total").cast(DECIMAL_SCALE_0).alias("booked_total")
    )
    customers = tables["hotel_customer"].filter(
        F.col("citizenship").rlike(COUNTRY_FORMAT)
    )
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("booked_total"), "customer_id"
    )
    return (
        customers.select("customer_id", F.upper("citizenship").alias("country"))
        .join(totals, "customer_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("country", "place", "customer_id", "booked_total")
    )


def guest_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly cohort retention, with cohorts defined by the month of first arrival."""
    tables = open_tables(spark, source)
    # The set collected per customer is bounded by the number of months, not the number of stays.
    visits = (
        tables["reservation"]
        .select("customer_id", F.trunc("arrival", "month").alias("month"))
        .dropna()
        .groupBy("customer_id")
        .agg(F.collect_set("month").alias("months"))
        .join(tables["hotel_customer"], "customer_id", "left_semi")
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    years_later = F.year("month") - F.year("cohort_month")
    months_later = 12 * years_later + F.month("month") - F.month("cohort_month")
    return (
        visits.groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )


def duplicate_person_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate person records using connected components.

    Two records match if they share a well-formed phone number and date of birth, or a well-formed
    passport number and country. Matching is transitive. Returns every person with the group's
    lowest id as `group_id` and its `group_size`.
    """
    tables = open_tables(spark, source)
    phones = tables["person"].filter(F.col("contact_number").rlike(PHONE_FORMAT))
    phones = phones.select("person_id", "contact_number", "date_of_birth").dropna()
    passports = guests(tables).filter(
        F.col("pas_number").cast("string").rlike(PASSPORT_FORMAT)
        & F.col("citizenship").rlike(COUNTRY_FORMAT)
    )
    passports = passports.select(
        F.col("customer_id").alias("person_id"),
        "pas_number",
        ascii_lower("citizenship").alias("country"),
    )
    members = connected_components(
        _build_match_edges(phones).union(_build_match_edges(passports))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    person_groups = lookup_join(members, groups, "component").withColumnRenamed(
        "node", "person_id"
    )
    return (
        tables["person"]
        .join(person_groups, "person_id", "left")
        .select(
            "person_id",
            F.coalesce("lowest", "person_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _build_match_edges(identifiers: DataFrame) -> DataFrame:
    """Link each person to the lowest id with the same match keys, avoiding all-pairs edges."""
    match_keys = [column for column in identifiers.columns if column != "person_id"]
    groups = identifiers.groupBy(*match_keys).agg(
        F.min("person_id").alias("b"), F.count("*").alias("size")
    )
    matched = lookup_join(identifiers, groups.filter("size > 1"), match_keys, "inner")
    return matched.select(F.col("person_id").alias("a"), "b")
