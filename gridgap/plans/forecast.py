"""Twelve-month station forecast per state from the yearly station series.

For each state a least-squares line is fitted to yearly new stations over the
last complete years, those before the as-of year; the line's value for the next
year, floored at zero, is added to the current running total. The fit
uses Spark's regression aggregates on the dense series, so every state gets a
forecast, including states with no stations (forecast 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap import params
from gridgap.operators.conform import STATE_KEYS
from gridgap.plans.curated import fct_ev_adoption_by_state_year, fct_stations_by_state_year

K = list(STATE_KEYS)

# A state with fewer years of registrations gets no forecast.
MIN_ADOPTION_YEARS = 4
# Years of history the trend line is fitted to.
TREND_YEARS = 5


def forecast_from_series(series: DataFrame, as_of_year: int, trend_years: int = TREND_YEARS) -> DataFrame:
    """One forecast row per state of a dense state-year series."""
    # The as-of year is still under way: it gives the current total, but its openings would pull the trend down.
    window = series.where(F.col("vintage_year").between(as_of_year - trend_years, as_of_year))
    opened = F.when(F.col("vintage_year") < as_of_year, F.col("new_stations"))
    fit = window.groupBy(*K).agg(
        F.regr_slope(opened, "vintage_year").alias("trend_slope"),
        F.regr_intercept(opened, "vintage_year").alias("_intercept"),
        F.avg(opened).alias("_mean"),
        F.max(F.when(F.col("vintage_year") == as_of_year, F.col("cumulative_stations"))).alias("current_stations"),
    )
    # A flat history has no defined slope; the mean is then the trend.
    projected = F.when(
        F.col("trend_slope").isNotNull(), F.col("_intercept") + F.col("trend_slope") * F.lit(as_of_year + 1)
    ).otherwise(F.col("_mean"))
    return fit.select(
        *K,
        F.lit(as_of_year).alias("base_year"),
        F.col("current_stations").cast("bigint").alias("current_stations"),
        F.coalesce(F.col("trend_slope"), F.lit(0.0)).alias("trend_slope"),
        F.greatest(projected, F.lit(0.0)).alias("projected_new_stations"),
        F.lit(as_of_year + 1).alias("forecast_year"),
    ).withColumn("forecast_stations", F.col("current_stations") + F.col("projected_new_stations"))


def station_growth_forecast(
    spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR, trend_years: int = TREND_YEARS
) -> DataFrame:
    """Each state's station count forecast twelve months past the as-of year."""
    return forecast_from_series(fct_stations_by_state_year(spark, base_dir, as_of_year), as_of_year, trend_years)


def adoption_forecast(adoption: DataFrame, min_years: int = MIN_ADOPTION_YEARS) -> DataFrame:
    """Each state's registered vehicles a year ahead, and the same forecast of its last known year.

    A state's latest total grows as all states together grew the year before;
    single states' yearly growth varies too much to carry on. Forecasts of a
    year read earlier years only, so the held-out one can be compared with what
    came. Where no growth is known the total stays as it was. Everything here is
    bounded by states and years.
    """
    totals = adoption.where("total_ev_count IS NOT NULL").groupBy(*K, "registration_year").agg(F.max("total_ev_count").alias("total"))
    before = totals.select("state_fips", (F.col("registration_year") + 1).alias("registration_year"), F.col("total").alias("before"))
    growth = (
        totals.join(before, ["state_fips", "registration_year"])
        .groupBy((F.col("registration_year") + 1).alias("target"))
        .agg((F.sum("total") / F.nullif(F.sum("before"), F.lit(0))).alias("growth"))
    )
    years = F.reverse(F.sort_array(F.collect_list(F.struct(F.col("registration_year").alias("year"), "total"))))
    known = totals.groupBy(*K).agg(years.alias("years")).where(F.size("years") >= min_years)
    last, previous = F.col("years")[0], F.col("years")[1]
    known = known.select(*K, last["year"].alias("last_year"), last["total"].alias("last_total"), previous.alias("previous"))

    def grown(frame: DataFrame, target, year, total, name: str) -> DataFrame:
        rate = growth.select(F.col("target").alias("_target"), F.col("growth").alias("_growth"))
        joined = frame.join(F.broadcast(rate), target == F.col("_target"), "left")  # a row per year
        return joined.withColumn(name, total * F.pow(F.coalesce("_growth", F.lit(1.0)), target - year)).drop("_target", "_growth")

    year, total = F.col("last_year"), F.col("last_total")
    known = grown(known, year + 1, year, total, "forecast_total")
    known = grown(known, year, F.col("previous.year"), F.col("previous.total"), "holdout_total")
    return known.select(*K, "last_year", "last_total", "forecast_total", "holdout_total")


def ev_adoption_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered electric vehicles per state a year ahead, with a held-out year to judge the forecast by."""
    return adoption_forecast(fct_ev_adoption_by_state_year(spark, base_dir))
