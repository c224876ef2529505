"""Per-cuisine metrics computed from a stream of fact rows and a static place dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from dinemart.functions.money import CENTS_TYPE, cents, sum_cents, total_sales
from dinemart.functions.times import real_time
from dinemart.operators.ranking import require_positive, top_k
from dinemart.plans.common import join_place_cuisines, explode_served_cuisines
from dinemart.plans.sales import daily_sales, get_top_sellers
from dinemart.recommend.ratings import (
    rating_rank_order,
    compute_mean_ratings,
    place_ratings,
    sum_ratings,
)
from dinemart.schemas import TABLE_SCHEMAS, VISIT_FACT
from dinemart.session import materialize, run_concurrently
from dinemart.sources.partitioned import PartitionedTable
from dinemart.sources.versioned import VersionedTable, empty_dataframe
from dinemart.streaming.batches import foreach_batch_writer


class SalesLeaderboard:
    """Daily top `n` places by sales per cuisine, updated as late visits and refunds arrive.

    A refund can move a place back into the top `n`, so totals for all places are stored alongside
    the leaderboard. Each batch overwrites the affected day partitions of both, regardless of their age.
    """

    _TOTALS = f"placeid string, cents {CENTS_TYPE}, visit_day date"
    _BOARD = "cuisine string, placeid string, total_sales double, sales_rank int, visit_day date"

    def __init__(self, places: DataFrame, location: str, n: int = 3):
        self._places = places
        self._n = require_positive(n)
        self._totals = PartitionedTable(
            places.sparkSession, f"{location}/totals", self._TOTALS, "visit_day"
        )
        self._board = PartitionedTable(
            places.sparkSession, f"{location}/board", self._BOARD, "visit_day"
        )
        self._checkpoint = f"{location}/checkpoint"

    def writers(self, visits: DataFrame) -> list[DataStreamWriter]:
        return [foreach_batch_writer(visits, self._checkpoint, self.add)]

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch into the totals, then recompute the rankings for the affected days."""
        batch_totals_df = materialize(daily_sales(batch_df))
        combined_df = self._totals.read_partitions_of(batch_totals_df).unionByName(
            batch_totals_df
        )
        self._totals.replace(
            combined_df.groupBy("visit_day", "placeid").agg(sum_cents()), label
        )
        sales_df = join_place_cuisines(
            self._totals.read_partitions_of(batch_totals_df), self._places
        )
        self._board.replace(
            get_top_sellers(sales_df, ["visit_day", "cuisine"], self._n), label
        )

    def read(self) -> DataFrame:
        return self._board.read().select(
            "visit_day", "cuisine", "placeid", "total_sales", "sales_rank"
        )


class HourlySales:
    """Hourly visit counts and sales per cuisine, from rows loaded within `late_hours` of the visit.

    All other rows go to a quarantine table. Lateness is based on each row's load timestamp, and batches
    are merged into the stored totals, so results do not depend on batch boundaries or order.
    """

    _TOTALS = f"cuisine string, hour_start timestamp_ntz, visits bigint, cents {CENTS_TYPE}, visit_day date"
    _SET_ASIDE = StructType(
        [*TABLE_SCHEMAS[VISIT_FACT], StructField("load_day", DateType())]
    )

    def __init__(self, places: DataFrame, location: str, late_hours: int = 72):
        self._places = places
        self._late_hours = late_hours
        self._totals = PartitionedTable(
            places.sparkSession, f"{location}/totals", self._TOTALS, "visit_day"
        )
        self._set_aside = PartitionedTable(
            places.sparkSession, f"{location}/set_aside", self._SET_ASIDE, "load_day"
        )
        self._checkpoint = f"{location}/checkpoint"

    def writers(self, visits: DataFrame) -> list[DataStreamWriter]:
        return [foreach_batch_writer(visits, self._checkpoint, self.add)]

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Aggregate the on-time rows of a batch and quarantine the rest."""
        visits = materialize(
            batch_df.withColumns(
                {"visit_time": real_time(), "load_day": F.to_date("dw_created_ts")}
            )
        )
        deadline = F.col("visit_time") + F.make_dt_interval(
            hours=F.lit(self._late_hours)
        )
        is_on_time = F.coalesce(
            F.col("dw_created_ts").between(F.col("visit_time"), deadline), F.lit(False)
        )
        run_concurrently(
            self._places.sparkSession,
            lambda: self._count(visits.filter(is_on_time), label),
            lambda: self._set_aside.append(
                visits.filter(~is_on_time).select(*self._SET_ASIDE.names), label
            ),
        )

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "cuisine", "hour_start", "visits", total_sales()
        )

    def read_set_aside(self) -> DataFrame:
        """Read the quarantined rows: those with no valid visit time, loaded too late, or loaded before the visit."""
        return self._set_aside.read().drop("load_day")

    def _count(self, visits: DataFrame, label: str) -> None:
        visit_day = F.to_date("visit_time")
        hour_start = visit_day.cast("timestamp_ntz") + F.make_dt_interval(
            hours=F.hour("visit_time")
        )
        hourly_groups = visits.groupBy(
            "placeid", hour_start.alias("hour_start"), visit_day.alias("visit_day")
        )
        place_totals_df = hourly_groups.agg(
            F.count("*").alias("visits"), sum_cents(cents())
        )
        batch_totals_df = materialize(
            self._summed(join_place_cuisines(place_totals_df, self._places))
        )
        self._totals.replace(
            self._summed(
                self._totals.read_partitions_of(batch_totals_df).unionByName(
                    batch_totals_df
                )
            ),
            label,
        )

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return df.groupBy("cuisine", "hour_start", "visit_day").agg(
            F.sum("visits").alias("visits"), sum_cents()
        )


class TopRatedLists:
    """The `n` top-rated places per cuisine.

    The state store holds one running sum and count per place, so state size scales with places
    rather than visits, and a place that drops out of the top `n` can re-enter it.
    """

    def __init__(self, places: DataFrame, location: str, n: int = 10):
        self._places = places
        self._n = require_positive(n)
        self._lists = VersionedTable(places.sparkSession, f"{location}/lists")
        self._checkpoint = f"{location}/checkpoint"

    def writers(self, visits: DataFrame) -> list[DataStreamWriter]:
        def write_rankings(rating_sums_df: DataFrame, label: str) -> None:
            self._lists.write(
                self._rank(compute_mean_ratings(materialize(rating_sums_df)))
            )

        return [
            foreach_batch_writer(
                sum_ratings(visits), self._checkpoint, write_rankings
            ).outputMode("complete")
        ]

    def read(self) -> DataFrame:
        if self._lists.current() is None:
            return self._rank(
                place_ratings(
                    empty_dataframe(
                        self._places.sparkSession, TABLE_SCHEMAS[VISIT_FACT]
                    )
                )
            )
        return self._lists.read()

    def _rank(self, ratings_df: DataFrame) -> DataFrame:
        rated_places_df = (
            explode_served_cuisines(self._places)
            .join(ratings_df, "placeid")
            .select("cuisine", *ratings_df.columns)
        )
        return top_k(
            rated_places_df, ["cuisine"], rating_rank_order(), self._n, "rating_rank"
        )
