"""What stands out in station records: heat waves, doubtful readings and the year so far.

Runs are found by comparing each row with its neighbours in date order. A station
has at most one record a day, which bounds every sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearstation.functions.temperature import clear_sentinel


def heat_limits(series: DataFrame, first_year: int = 1900, last_base_year: int = 1955, days_around: int = 7, percent: int = 90) -> DataFrame:
    """Per station, month and day: the least reading that ``percent`` of its baseline readings don't exceed.

    A calendar day's readings are those at most ``days_around`` days from it,
    in any baseline year and across the turn of the year. 29 February has no
    limit of its own.
    """
    base = series.where(F.col("year").between(first_year, last_base_year))
    near = F.sequence(F.date_sub("obs_date", days_around), F.date_add("obs_date", days_around))
    near = base.select("station_id", "tmax", F.explode(near).alias("near"))
    month, day = F.month("near"), F.dayofmonth("near")
    readings = F.sort_array(F.collect_list("tmax"))
    enough = F.floor((F.size(readings) * percent + 99) / 100).cast("int")
    # A calendar day has (2 * days_around + 1) readings for each baseline year at most.
    return near.where(~((month == 2) & (day == 29))).groupBy("station_id", month.alias("month"), day.alias("day")).agg(
        F.element_at(readings, enough).alias("limit")
    )


def heat_waves(clean: DataFrame, stations: DataFrame, min_length: int = 3, first_year: int = 1900, last_base_year: int = 1955) -> DataFrame:
    """Runs of at least ``min_length`` days in a row that are unusually hot for the time of year.

    ``stations`` are those with an adequate baseline. 29 February is held
    against the limit of the day before it.
    """
    date = F.make_date("year", "month", "day")
    series = clean.where(F.col("tmax").isNotNull()).join(stations.select("station_id"), "station_id", "left_semi")
    series = series.select("station_id", "year", "month", "day", "tmax", date.alias("obs_date"))
    limits = heat_limits(series, first_year, last_base_year)
    leap_day = (F.col("month") == 2) & (F.col("day") == 29)
    hot = series.withColumn("day", F.when(leap_day, 28).otherwise(F.col("day"))).join(limits, ["station_id", "month", "day"])
    hot = hot.where(F.col("tmax") > F.col("limit"))
    # Days in a row all have the same distance to their row number.
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    runs = hot.withColumn("run", F.date_sub("obs_date", number)).groupBy("station_id", "run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"), F.count(F.lit(1)).alias("length"),
        F.max("tmax").alias("max_tmax"), F.avg(F.col("tmax") - F.col("limit")).alias("mean_excess"),
    )
    return runs.where(F.col("length") >= min_length).drop("run")


def suspect_readings(current: DataFrame, min_run: int = 20, n_sd: float = 5) -> DataFrame:
    """Daily highs and lows that are hardly credible, with the reasons.

    ``current`` has one record per station-day with its attributes. A reading is
    suspect if its source flagged it, if the high lies below the low, if at least
    ``min_run`` readings in a row are equal, or if it lies more than ``n_sd``
    standard deviations from the mean of its station and calendar month.
    """
    high, low = clear_sentinel(F.col("tmax")), clear_sentinel(F.col("tmin"))

    def reading(element: str, attributes: str) -> Column:
        # The second of the comma-separated attributes is the quality flag.
        flagged = F.trim(F.split_part(attributes, F.lit(","), F.lit(2))) != ""
        return F.struct(F.lit(element.upper()).alias("element"), F.col(element).alias("value"), F.coalesce(flagged, F.lit(False)).alias("flagged"))

    pair = F.array(reading("tmax", "tmax_attributes"), reading("tmin", "tmin_attributes"))
    readings = current.select("station_id", "obs_date", F.coalesce(high < low, F.lit(False)).alias("crossed"), F.inline(pair))
    readings = readings.where(clear_sentinel(F.col("value")).isNotNull())

    by_date = Window.partitionBy("station_id", "element").orderBy("obs_date")
    changed = F.coalesce(F.col("value") != F.lag("value").over(by_date), F.lit(False)).cast("int")
    runs = readings.withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_date))
    in_run = Window.partitionBy("station_id", "element", "run")
    in_month = Window.partitionBy("station_id", "element", F.month("obs_date"))
    spread = F.stddev_samp("value").over(in_month)
    judged = runs.withColumns({
        "stuck": F.count(F.lit(1)).over(in_run) >= min_run,
        "outlier": F.coalesce(F.abs(F.col("value") - F.avg("value").over(in_month)) > n_sd * spread, F.lit(False)),
    })
    return judged.where(F.col("flagged") | F.col("crossed") | F.col("stuck") | F.col("outlier")).select(
        "station_id", "obs_date", "element", "value", "flagged", "crossed", "stuck", "outlier"
    )


def year_so_far(clean: DataFrame) -> DataFrame:
    """Each station's latest year up to its last reading, ranked against the same part of its earlier years.

    Means less than 1e-9 apart share a rank. Stations without a midpoint
    temperature in their latest year give no rows.
    """
    calendar_day = F.col("month") * 100 + F.col("day")
    latest = F.max(F.struct("year", F.when(F.col("tmid").isNotNull(), calendar_day).alias("until")))
    ends = clean.groupBy("station_id").agg(latest.alias("latest")).select("station_id", F.col("latest.year").alias("latest_year"), "latest.until")
    until_date = F.make_date("latest_year", F.floor(F.col("until") / 100).cast("int"), F.col("until") % 100)
    years = (
        clean.where(F.col("tmid").isNotNull()).join(ends.where(F.col("until").isNotNull()), "station_id").where(calendar_day <= F.col("until"))
        .groupBy("station_id", "year", "latest_year", "until").agg(F.count(F.lit(1)).alias("n_days"), F.avg("tmid").alias("mean_tmid"))
    )
    warmer = F.expr("count(1) over (partition by station_id order by mean_tmid range between 1e-9D following and unbounded following)")
    earlier = F.avg(F.when(F.col("year") < F.col("latest_year"), F.col("mean_tmid"))).over(Window.partitionBy("station_id"))
    return years.select(
        "station_id", "year", until_date.alias("until_date"), "n_days", "mean_tmid",
        (warmer + 1).alias("warm_rank"), (F.col("mean_tmid") - earlier).alias("departure"),
    )
