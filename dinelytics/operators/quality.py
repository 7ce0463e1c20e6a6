"""Checks of delivered records before cleaning drops them or blanks values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelytics.functions import cleaning as C
from dinelytics.functions.reviews import is_wellformed_list

#: A record's copies are dealt out in groups of this many.
COPIES = 10_000
REPEATED = "repeated_row"


def record_rules() -> dict[str, Column]:
    """For each rule, whether a record fails it."""
    no_rating = F.trim("rate").isin("NEW", "-")
    return {
        "blank_name": ~C.is_named("name"),
        "no_address": ~C.is_named("address"),
        "unreadable_rating": F.col("rate").isNotNull() & ~no_rating & C.parse_rating("rate").isNull(),
        "unreadable_cost": F.col("approx_cost_for_two").isNotNull() & C.parse_cost("approx_cost_for_two").isNull(),
        "broken_reviews": F.col("reviews_list").isNotNull() & ~is_wellformed_list("reviews_list"),
    }


def failing_records(listings: DataFrame) -> DataFrame:
    """Every record that fails a rule, once, with all its ``failed_rules``.

    Of records equal in every column, all but one are repeated.  They are
    counted before they are shuffled, and the copies made again afterwards, so
    a record that fills much of a table isn't gathered in one task.
    """
    columns = listings.columns
    counted = listings.groupBy(*columns).agg(F.count("*").alias("copies"))
    broken = F.filter(F.array(*(F.when(failed, name) for name, failed in record_rules().items())), lambda rule: rule.isNotNull())
    checked = counted.select(*columns, "copies", broken.alias("broken")).where("copies > 1 or size(broken) > 0")
    repeated = F.array_append("broken", F.lit(REPEATED))
    first = checked.where("size(broken) > 0").select(*columns, F.col("broken").alias("failed_rules"))
    groups = (
        checked.where("copies > 1")
        .select(*columns, repeated.alias("failed_rules"), "copies", F.explode(F.sequence(F.lit(2), "copies", F.lit(COPIES))).alias("at"))
        .repartition(*columns, "at")
    )
    last = F.least(F.col("at") + COPIES - 1, F.col("copies"))
    copies = groups.select(*columns, "failed_rules", F.explode(F.sequence("at", last)).alias("copy"))
    return first.unionByName(copies.drop("copy"))


def quality_report(listings: DataFrame, failing: DataFrame) -> DataFrame:
    """Per source file and rule: its records, and how many of them fail."""
    rules = F.array(*map(F.lit, [*record_rules(), REPEATED]))
    checked = listings.groupBy("source_file").agg(F.count("*").alias("checked_rows"))
    failed = failing.select("source_file", F.explode("failed_rules").alias("rule")).groupBy("source_file", "rule").agg(F.count("*").alias("failed_rows"))
    return (
        checked.select("source_file", F.explode(rules).alias("rule"), "checked_rows")
        .join(failed, ["source_file", "rule"], "left")
        .select("source_file", "rule", "checked_rows", F.coalesce("failed_rows", F.lit(0).cast("long")).alias("failed_rows"))
    )
