"""Daily parking demand forecast per merchant."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from tollmark.models.evaluation import regression_errors, publish_predictions
from tollmark.plans.parking.completeness import count_daily_stays
from tollmark.sources import Source, read_table
from tollmark.workspace import materialize, output_folder, working_data

_RECENT_WEEKS = 4
# Prior strength: at about this many stays, a merchant's weekly seasonality has the same weight as the network's.
_PATTERN_PRIOR_STAYS = 300


def merchant_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2024, 8, 1),
    horizon_days: int = 14,
    half_life_weeks: float = 13.0,
    folder: str | None = None,
) -> DataFrame:
    """Forecast each known merchant's daily stays over the horizon as its weekly level times the weekday share.

    Four weeks of data is too sparse for most car parks, so both factors are smoothed using network-wide data and
    the full history, which decays exponentially with a half-life of ``half_life_weeks``.
    The baseline is the merchant's mean for the same weekday over the last four weeks.
    """
    horizon_end = lit(cutoff) + horizon_days
    weeks_ago = floor((datediff(lit(cutoff), "day") - 1) / 7)

    def sum_stays_by_weekday(weight: Column) -> Column:
        weighted_stays = col("stay_count") * weight
        return array(
            [
                F.sum(when(F.weekday("day") == day, weighted_stays).otherwise(0)).cast(
                    "double"
                )
                for day in range(7)
            ]
        )

    # Use decimal weights so the sums do not depend on aggregation order.
    decay_weight = F.pow(0.5, weeks_ago / half_life_weeks).cast("decimal(15,14)")
    profile_aggs = [
        sum_stays_by_weekday((weeks_ago < _RECENT_WEEKS).cast("int")).alias("recent"),
        sum_stays_by_weekday(decay_weight).alias("history"),
    ]
    with working_data():
        daily_stays = materialize(
            count_daily_stays(
                read_table(spark, source, "parking_stays").filter(
                    col("entered_at") < horizon_end
                )
            )
        )
        training_df = daily_stays.filter(col("day") < cutoff)
        merchant_days = (
            training_df.groupBy("merchant_id")
            .agg(*profile_aggs)
            .withColumn("network", training_df.agg(struct(*profile_aggs)).scalar())
            .withColumn("level", _smoothed_weekly_level())
            .withColumn("day", explode(sequence(lit(cutoff), horizon_end - 1)))
        )
        weekday = F.weekday("day")
        forecasts = merchant_days.join(
            daily_stays, ["merchant_id", "day"], "left"
        ).select(
            "merchant_id",
            "day",
            coalesce("stay_count", lit(0)).alias("actual_stays"),
            (col("level") * _smoothed_weekday_share(weekday)).alias("forecast"),
            (col("recent")[weekday] / _RECENT_WEEKS).alias("baseline"),
        )
        return publish_predictions(
            output_folder(spark, folder, "demand_forecast"),
            forecasts,
            lambda predictions: regression_errors(
                predictions, "actual_stays", "forecast"
            ),
        )


def _smoothed_weekly_level() -> Column:
    """Shrink recent weekly stays towards the merchant's long-run share of the network's recent stays.

    Shrinkage is strong when sampling noise can explain the difference between the two, and weak for a merchant
    whose demand has actually grown, declined or stopped.
    """
    recent = _sum_weekdays("recent")
    expected = (
        _sum_weekdays("history")
        * _sum_weekdays("network.recent")
        / greatest(_sum_weekdays("network.history"), lit(1))
    )
    noise_variance = 4 * greatest(recent, expected, lit(1))
    shrinkage = noise_variance / (noise_variance + (expected - recent) ** 2)
    return (recent + shrinkage * (expected - recent)) / _RECENT_WEEKS


def _smoothed_weekday_share(weekday: Column) -> Column:
    network_share = (col("network.history")[weekday] + 1) / (
        _sum_weekdays("network.history") + 7
    )
    merchant_stays = col("history")[weekday]
    return (merchant_stays + _PATTERN_PRIOR_STAYS * network_share) / (
        _sum_weekdays("history") + _PATTERN_PRIOR_STAYS
    )


def _sum_weekdays(array_column: str) -> Column:
    return aggregate(array_column, lit(0.0), lambda acc, stays: acc + stays)
