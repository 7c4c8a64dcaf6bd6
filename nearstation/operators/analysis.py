"""What station records say: normals, anomalies, trends, almanacs and gaps.

Means come from sums per station and month, which are computed once and do not
depend on any threshold. The year rules read the same table, so the daily rows
are aggregated in one pass and never joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearstation.functions.temperature import clear_sentinel
from nearstation.io import shuffle_partitions
from nearstation.operators.cleaning import TEMPERATURES, is_complete

# Years before the present that a trend covers.
TREND_YEARS = 30


def monthly_sums(series: DataFrame) -> DataFrame:
    """Per station, year and month: valid readings (``n_``) and their sum (``sum_``) of each temperature."""
    aggs = [f(c).alias(f"{p}_{c}") for c in TEMPERATURES for p, f in (("n", F.count), ("sum", F.sum))]
    return series.groupBy("station_id", "year", "month").agg(*aggs)


def yearly_means(monthly: DataFrame) -> DataFrame:
    """Per station and year: the mean of each temperature's daily values, and what the year rules need."""
    means = [(F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))).alias(f"mean_{c}") for c in TEMPERATURES]
    yearly = monthly.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("n_months"), F.min("n_tmax").alias("min_tmax_days"), *means
    )
    return yearly.withColumn("is_latest", F.col("year") == F.max("year").over(Window.partitionBy("station_id")))


def annual_anomalies(yearly: DataFrame, min_days: int = 15, first_year: int = 1900, last_base_year: int = 1955) -> DataFrame:
    """Every complete year's means and its departure from the station's baseline mean.

    The baseline is the plain mean of the yearly means from ``first_year`` to
    ``last_base_year``; without any, it and the departures are null.
    """
    station = Window.partitionBy("station_id")
    in_base = F.when(F.col("year").between(first_year, last_base_year), F.col("mean_tmid"))
    complete = yearly.where(is_complete(min_days)).withColumns(
        {"base_tmid": F.avg(in_base).over(station), "n_base_years": F.count(in_base).over(station)}
    )
    return complete.select(
        "station_id", "year", "mean_tmax", "mean_tmin", "mean_tmid", "base_tmid", "n_base_years",
        (F.col("mean_tmid") - F.col("base_tmid")).alias("anomaly"),
    )


def location_trends(requests: DataFrame, winners: DataFrame, yearly: DataFrame, as_of_year: int) -> DataFrame:
    """How temperature has changed at each request's station: baseline, recent mean and trend.

    ``requests`` are resolved requests, ``winners`` their stations with
    ``min_days``. The trend is a least-squares line through the yearly means of
    the last 30 whole years. Requests that share a station and thresholds share
    one computation.
    """
    keys = ["station_id", "min_days", "first_year", "last_base_year"]
    chosen = winners.select("request_id", "station_id", "miles_from_ref").join(
        requests.select("request_id", "min_days", "first_year", "last_base_year"), "request_id"
    )
    year, mean = F.col("year"), F.col("mean_tmid")
    in_base = year.between(F.col("first_year"), F.col("last_base_year"))
    recent = year.between(as_of_year - TREND_YEARS, as_of_year - 1)
    recent_mean = F.when(recent, mean)
    changes = (
        chosen.select(*keys).distinct().join(yearly, "station_id")
        .where(is_complete(F.col("min_days")) & mean.isNotNull())
        .groupBy(*keys).agg(
            F.avg(F.when(in_base, mean)).alias("base_mean"), F.avg(recent_mean).alias("recent_mean"),
            F.count(recent_mean).alias("n"), F.regr_slope(recent_mean, F.when(recent, year)).alias("slope"),
        )
    )
    with_change = chosen.join(changes, keys, "left").drop(*keys[1:])
    return requests.select("request_id").join(with_change, "request_id", "left").select(
        "request_id", "station_id", "miles_from_ref", "base_mean", "recent_mean",
        F.when(F.col("station_id").isNotNull(), F.coalesce("n", F.lit(0))).cast("long").alias("n_recent_years"),
        (F.col("recent_mean") - F.col("base_mean")).alias("change"),
        F.when(F.col("n") >= 2, F.col("slope") * 10).alias("trend_per_decade"),
    )


def gridded_anomalies(monthly: DataFrame, yearly: DataFrame, stations: DataFrame, catalog: DataFrame, cell_deg: float = 5.0,
                      min_days: int = 15, first_year: int = 1900, last_base_year: int = 1955) -> DataFrame:
    """Monthly temperature anomalies of the given stations, averaged over map cells.

    A station's normal of a calendar month is the mean of that month's means
    over the baseline years. Its anomaly counts once in every cell where the
    catalog places the station, so cells full of stations weigh no more.
    """
    kept = yearly.where(is_complete(min_days) | F.col("is_latest")).select("station_id", "year")
    means = (
        monthly.where(F.col("n_tmid") >= max(min_days, 1)).join(stations, "station_id", "left_semi")
        .join(kept, ["station_id", "year"], "left_semi")
        .select("station_id", "year", "month", (F.col("sum_tmid") / F.col("n_tmid")).alias("mean"))
    )
    in_base = F.when(F.col("year").between(first_year, last_base_year), F.col("mean"))
    normal = F.avg(in_base).over(Window.partitionBy("station_id", "month"))
    anomalies = means.withColumn("anomaly", F.col("mean") - normal).where(F.col("anomaly").isNotNull())

    def corner(degrees: str) -> Column:
        return (F.floor(F.col(degrees) / cell_deg) * F.lit(float(cell_deg))).alias(f"cell_{degrees}")

    cells = catalog.select("station_id", corner("latitude"), corner("longitude")).distinct()
    return anomalies.join(cells, "station_id").groupBy("cell_latitude", "cell_longitude", "year", "month").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("anomaly").alias("anomaly")
    )


def station_almanac(clean: DataFrame) -> DataFrame:
    """Per station and calendar day: mean high and low, the records, and the first year that reached each."""
    tmax, tmin, year = F.col("tmax"), F.col("tmin"), F.col("year")
    days = clean.where(tmax.isNotNull() | tmin.isNotNull()).groupBy("station_id", "month", "day").agg(
        F.avg(tmax).alias("mean_tmax"), F.avg(tmin).alias("mean_tmin"),
        F.max(F.when(tmax.isNotNull(), F.struct(tmax.alias("t"), (-year).alias("y")))).alias("_high"),
        F.min(F.when(tmin.isNotNull(), F.struct(tmin.alias("t"), year.alias("y")))).alias("_low"),
    )
    return days.select(
        "station_id", "month", "day", "mean_tmax", "mean_tmin",
        F.col("_high.t").alias("record_high"), (-F.col("_high.y")).alias("record_high_year"),
        F.col("_low.t").alias("record_low"), F.col("_low.y").alias("record_low_year"),
    )


def station_series_gaps(current: DataFrame, min_days: int = 15) -> DataFrame:
    """Every station's unbroken runs of missing days and of missing months.

    ``current`` has one record per station-day. A station's span runs from
    1 January of its first record's year to its last record. A day is missing
    without a valid TMAX, a month without any record. Each run lies between two
    neighbours in the station's records, so they are compared in date order; a
    station has at most one record a day, which bounds its sort. Dates in order
    shrink to a few bytes when shuffled, so stations are dealt to a set number of
    partitions: by size in bytes, far too many would be sorted in one task.

    ``n_no_record`` counts the run's days without a record, and
    ``n_short_months`` the calendar months it touches that have fewer than
    ``min_days`` valid days.
    """
    by_date = Window.partitionBy("station_id").orderBy("obs_date")
    date, month = F.col("obs_date"), F.trunc("obs_date", "month")
    records = current.select("station_id", "obs_date", clear_sentinel(F.col("tmax")).isNotNull().alias("valid"))
    records = records.repartition(shuffle_partitions(current.sparkSession), "station_id").withColumns(
        {"n": F.row_number().over(by_date), "before": F.lag(date).over(by_date), "after": F.lead(date).over(by_date)}
    )
    day_before_span = F.date_sub(F.trunc(date, "year"), 1)

    # A month run lies between two records that are more than one month apart.
    last_month = F.trunc(F.coalesce("before", day_before_span), "month")
    months = records.select(
        "station_id", F.add_months(last_month, 1).alias("start_date"), F.date_sub(month, 1).alias("end_date"),
    ).where(F.col("start_date") <= F.col("end_date"))
    n_months = F.months_between(F.date_add("end_date", 1), "start_date").cast("long")
    month_runs = months.select(
        "station_id", F.lit("month").alias("unit"), "start_date", "end_date", n_months.alias("length"),
        (F.datediff("end_date", "start_date") + 1).cast("long").alias("n_no_record"),
        (n_months if min_days > 0 else F.lit(0).cast("long")).alias("n_short_months"),
    )

    # A day run lies between two valid days; the day after the span closes the last one.
    first_date = F.first("obs_date").over(by_date)
    itself = F.struct("obs_date", F.col("valid").alias("valid"), "n", F.col("valid").alias("ends_run"))
    end = F.struct(F.date_add(date, 1).alias("obs_date"), F.lit(False).alias("valid"), (F.col("n") + 1).alias("n"), F.lit(True).alias("ends_run"))
    closed = records.withColumn("span_start", F.trunc(first_date, "year")).select(
        "station_id", "span_start", F.explode(F.when(F.col("after").isNull(), F.array(itself, end)).otherwise(F.array(itself))).alias("r")
    ).select("station_id", "span_start", "r.*")
    in_month = Window.partitionBy("station_id", F.trunc("obs_date", "month"))
    bounds = closed.withColumn("n_valid", F.count_if("valid").over(in_month)).where(F.col("ends_run"))
    previous = {f"last_{c}": F.lag(c).over(by_date) for c in ("obs_date", "n", "n_valid")}
    days = bounds.withColumns(previous).select(
        "*", F.coalesce(F.date_add("last_obs_date", 1), F.col("span_start")).alias("start_date"), F.date_sub(date, 1).alias("end_date")
    ).where(F.col("start_date") <= F.col("end_date"))

    def is_short(day: str) -> Column:
        """Whether the month of the run's first or last day is short; its valid days lie beside the run."""
        same = F.trunc(day, "month")
        valid = F.when(same == month, F.col("n_valid")).when(same == F.trunc("last_obs_date", "month"), F.col("last_n_valid"))
        return (F.coalesce(valid, F.lit(0)) < min_days).cast("long")

    length = (F.datediff("end_date", "start_date") + 1).cast("long")
    touched = F.months_between(F.trunc("end_date", "month"), F.trunc("start_date", "month")).cast("long")
    between = F.greatest(touched - 1, F.lit(0)) if min_days > 0 else F.lit(0)
    with_a_record = F.col("n") - F.coalesce("last_n", F.lit(0)) - 1
    day_runs = days.select(
        "station_id", F.lit("day").alias("unit"), "start_date", "end_date", length.alias("length"),
        (length - with_a_record).alias("n_no_record"),
        (is_short("start_date") + F.when(touched > 0, is_short("end_date")).otherwise(0) + between).cast("long").alias("n_short_months"),
    )
    return day_runs.unionByName(month_runs)
