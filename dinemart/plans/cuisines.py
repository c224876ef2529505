"""Cuisine reports: supply and demand, association rules and point-in-time sales."""

from __future__ import annotations

import math
import unicodedata

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.columns import distinct_entries
from dinemart.functions.money import cents, sum_cents, total_sales
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.operators.ordered import with_previous_value
from dinemart.plans.common import parse_visit_times
from dinemart.session import materialize


def compute_supply_and_demand(places: DataFrame, users: DataFrame) -> DataFrame:
    """Count the places that serve each cuisine and the users who like it, by normalized cuisine name.

    Unicode normalization needs a Python UDF, so it runs only on the distinct spellings.
    """

    def explode_cuisines(
        df: DataFrame, id_col: str, cuisines_col: str, is_place: bool
    ) -> DataFrame:
        exploded = F.posexplode(cuisines_col).alias("index", "spelling")
        return df.select(
            F.lit(is_place).alias("is_place"), F.col(id_col).alias("owner"), exploded
        )

    entries = explode_cuisines(places, "placeid", "servedcuisines", True).union(
        explode_cuisines(users, "userid", "favcuisine", False)
    )
    spellings = materialize(
        entries.select("spelling")
        .dropna()
        .distinct()
        .withColumn("cuisine", _normalize_name("spelling"))
    )
    spellings = spellings.filter(F.col("cuisine") != "")

    is_place = F.col("is_place")
    return (
        skew_join(entries, broadcast_if_small(spellings), ["spelling"])
        .groupBy("cuisine", "is_place", "owner")
        .agg(F.min("index").alias("index"))
        .groupBy("cuisine")
        .agg(
            F.count_if(is_place).alias("places"),
            F.count_if(~is_place).alias("fans"),
            F.count_if(~is_place & (F.col("index") == 0)).alias("first_choice_fans"),
        )
        .join(
            spellings.groupBy("cuisine").agg(F.count("*").alias("spellings")), "cuisine"
        )
        .withColumn("fans_per_place", F.try_divide("fans", "places"))
    )


def mine_association_rules(
    users: DataFrame, min_users: int, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine association rules between users' favourite cuisines with parallel FP-growth.

    An itemset of any size is frequent if it appears in at least `min_users` baskets and in at
    least a `min_support` fraction of the non-empty baskets.
    """
    baskets = users.select(distinct_entries("favcuisine").alias("items")).filter(
        F.array_size("items") > 0
    )
    basket_count = baskets.count()
    min_count = max(min_users, math.ceil(round(basket_count * min_support, 6)))
    # FPGrowth converts support back to a count by rounding up. Subtract 0.5 to get exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(basket_count, 1), 1.0),
        minConfidence=min_confidence,
    )
    return (
        fp_growth.fit(baskets)
        .associationRules.select(
            F.sort_array("antecedent").alias("antecedent"),
            F.col("consequent")[0].alias("consequent"),
            F.round(F.col("support") * basket_count).cast("long").alias("users"),
            "confidence",
            "lift",
        )
        .filter(F.col("users") >= min_count)
    )


def compute_point_in_time_sales(
    places: DataFrame, place_documents: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compute daily sales per cuisine, using the cuisines each place served at the time of the visit.

    A place document is effective from its `delivered_at`; before the first one, the stored dimension
    row applies. Nothing changes on days without a delivery, so those days are pre-aggregated to one
    row per place before the as-of join.
    """
    # At most one row per calendar day, which bounds the broadcast size.
    delivery_days = place_documents.select(
        F.to_date("delivered_at").alias("delivery_day")
    ).distinct()
    visit_day = F.to_date("visit_time")
    as_of_time = F.when(
        F.col("delivery_day").isNull(), visit_day.cast("timestamp_ntz")
    ).otherwise(F.col("visit_time"))
    sales = (
        parse_visit_times(visits.filter(F.col("placeid").isNotNull()))
        .join(F.broadcast(delivery_days), visit_day == F.col("delivery_day"), "left")
        .groupBy("placeid", as_of_time.alias("at"))
        .agg(F.count("*").alias("visits"), sum_cents(cents()))
    )
    versions = place_documents.select(
        "placeid",
        F.col("delivered_at").alias("at"),
        "line_id",
        F.struct("servedcuisines").alias("version"),
    )
    timeline = sales.unionByName(versions, allowMissingColumns=True)
    versions_first_order = ["at", F.asc_nulls_last("line_id")]
    versioned_sales = with_previous_value(
        timeline, ["placeid"], versions_first_order, "version", "delivered"
    ).dropna(subset="visits")

    effective_cuisines = F.when(
        F.col("delivered").isNull(), F.col("servedcuisines")
    ).otherwise(F.col("delivered.servedcuisines"))
    return (
        skew_join(
            versioned_sales,
            places.select("placeid", "servedcuisines"),
            ["placeid"],
            "left",
        )
        .withColumn("cuisine", F.explode(distinct_entries(effective_cuisines)))
        .groupBy("cuisine", F.to_date("at").alias("visit_day"))
        .agg(F.sum("visits").alias("visits"), total_sales(sum_cents()))
    )


def _normalize_name(col_name: str) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase it."""
    normalize_nfc = F.udf(
        lambda text: unicodedata.normalize("NFC", text), "string", useArrow=True
    )
    return F.lower(normalize_nfc(F.trim(col_name)))
