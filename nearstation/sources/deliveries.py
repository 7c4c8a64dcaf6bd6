"""The log of delivered daily records: validation, and the current table of station-days.

Daily records arrive in batches. A station-day may be delivered again later
with other values (a revision), twice in one batch, or inside a batch that
is replayed whole. The current value of a station-day is the delivery with
the latest ``loaded_at``, then the larger ``batch_id``, then the larger
``line_no``. Taking that maximum is associative, commutative and
idempotent, so batches can be applied in any order, any number of times.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearstation.functions.dates import strict_date

VALUE_COLUMNS = ["tmax", "tmin", "tavg", "prcp", "snow"]
ORDER_COLUMNS = ["loaded_at", "batch_id", "line_no"]
KEY_COLUMNS = ["station_id", "obs_date"]
CURRENT_COLUMNS = ["station_id", "obs_date", *VALUE_COLUMNS, "batch_id", "loaded_at"]

UNKNOWN_STATION = "unknown_station"
BAD_DATE = "bad_date"
PASSED = "none"


def with_parsed_date(daily_rows: DataFrame) -> DataFrame:
    """Replace the delivered ``obs_date`` text by the date it names, null if it names none."""
    return daily_rows.withColumn("obs_date", strict_date(F.col("obs_date")))


def dated_rows(daily_rows: DataFrame) -> DataFrame:
    """The delivered rows with a valid date; a station has current records exactly if it has one of these."""
    return with_parsed_date(daily_rows).where(F.col("obs_date").isNotNull())


def latest_per_station_day(deliveries: DataFrame, extra_keys: tuple[str, ...] = (),
                           values: tuple[str, ...] = tuple(VALUE_COLUMNS)) -> DataFrame:
    """One row per (station_id, obs_date): the latest delivery, taken whole.

    A single ``max`` over a struct led by the ordering columns, which Spark
    computes by sorting. Rows are dealt out before that, so they are sorted once
    and in small parts, however few files or row groups the log is read from.

    ``extra_keys`` are columns that depend on the station-day only (such as its
    year). With them, rows are dealt out by station and these columns, so later
    groupings by the same need no further exchange, and otherwise by station-day.
    """
    keys = [*KEY_COLUMNS, *extra_keys]
    latest = F.max(F.struct(*ORDER_COLUMNS, *values)).alias("latest")
    dealt = deliveries.select(*keys, *ORDER_COLUMNS, *values).repartition("station_id", *(extra_keys or ("obs_date",)))
    reduced = dealt.groupBy(*keys).agg(latest)
    return reduced.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in [*values, *ORDER_COLUMNS]])


def current_records(daily_rows: DataFrame) -> DataFrame:
    """The current table computed in one pass: rows with a bad date are left out."""
    return latest_valid_deliveries(daily_rows).select(*CURRENT_COLUMNS)


def latest_valid_deliveries(daily_rows: DataFrame) -> DataFrame:
    """Per station-day with a valid date, the latest delivery, keeping its ordering columns."""
    return latest_per_station_day(dated_rows(daily_rows))


def current_records_by_year(daily_rows: DataFrame, values: tuple[str, ...] = ("tmax", "tmin")) -> DataFrame:
    """The current records with a ``year`` column, for per-station-year work.

    The year is part of the merge key, so it is available without re-deriving
    it and later groupings by station and year can use it directly. Only the
    ``values`` columns are carried, by default the two temperatures the series
    uses.
    """
    merged = latest_per_station_day(dated_rows(daily_rows).withColumn("year", F.year("obs_date")), ("year",), values)
    return merged.select("station_id", "obs_date", *values, "batch_id", "loaded_at", "year")


def with_faults(daily_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """The delivered rows, copies included, with what is wrong with each in column ``faults``.

    ``unknown_station`` and ``bad_date`` are joined by a comma; a row that passes has ``none``.
    """
    known = stations.where(F.col("station_id").isNotNull()).select("station_id").distinct().withColumn("_known", F.lit(True))
    faults = F.concat_ws(
        ",", F.when(F.col("_known").isNull(), F.lit(UNKNOWN_STATION)), F.when(strict_date(F.col("obs_date")).isNull(), F.lit(BAD_DATE))
    )
    flagged = daily_rows.join(known, "station_id", "left")
    return flagged.select(*[F.col(c) for c in daily_rows.columns], F.when(faults == "", F.lit(PASSED)).otherwise(faults).alias("faults"))


def quarantine(flagged: DataFrame) -> DataFrame:
    """One row per failing row of ``with_faults`` and reason; identical replayed rows give one row per reason."""
    failed = flagged.where(F.col("faults") != PASSED)
    reasons = failed.select("batch_id", "line_no", "station_id", "obs_date", F.explode(F.split("faults", ",")).alias("reason"))
    return reasons.dropDuplicates(["batch_id", "line_no", "reason"])


class CurrentDailyTable:
    """The current station-day table, kept under ``path``.

    Each upsert writes the latest delivery per station-day of its input
    into the folder ``rows/epoch=<n>`` and then records the epoch;
    rewriting an epoch replaces only that folder, so re-running an epoch
    after a failure neither loses nor doubles data. Reading merges the
    recorded epochs with the same latest-delivery rule, so the table always
    holds one current row per station-day.

    ``compact()`` folds everything recorded so far into a base under
    ``bases/epoch=<n>`` (``n`` the last epoch it covers); later reads start
    from the newest base and merge only the epochs after it.

    Rows are stored in ``bucket=<b>`` folders by a hash of the station id,
    so reading the current rows of a few stations touches only their
    buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("station_id"), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, folder: str, epoch: int) -> None:
        """Replace ``<path>/<folder>/epoch=<n>`` with ``df``; other epochs are untouched."""
        df.write.mode("overwrite").parquet(f"{self.path}/{folder}/epoch={int(epoch)}")

    def _write_rows(self, df: DataFrame, folder: str, epoch: int) -> None:
        """Write rows clustered by bucket: few files for a small epoch, many tasks for a large one.

        Adaptive execution joins small buckets in one task and splits large
        ones over several, by their measured size.
        """
        target = f"{self.path}/{folder}/epoch={int(epoch)}"
        bucketed = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(target)

    def _record(self, folder: str, epoch: int, schema: T.StructType) -> None:
        marker = self.spark.range(1).select(F.lit(int(epoch)).cast("long").alias("applied"), F.lit(schema.json()).alias("schema"))
        self._write(marker, folder, epoch)

    def _recorded(self, folder: str) -> list[int]:
        try:
            rows = self.spark.read.parquet(f"{self.path}/{folder}").select("applied").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # nothing recorded yet
        return sorted(r.applied for r in rows)

    def _row_schema(self) -> T.StructType:
        """The stored rows' schema, so that epochs without a valid row can be read too."""
        recorded = self.spark.read.parquet(f"{self.path}/_epochs").select("schema").first()
        return T.StructType.fromJson(json.loads(recorded.schema)).add("bucket", T.IntegerType())

    def upsert(self, delivered_rows: DataFrame, epoch: int) -> None:
        """Apply delivered rows as ``epoch``; rows whose date is not valid are left out.

        The epoch's rows are written first and the epoch is recorded after,
        so an epoch is only counted once its rows are complete.
        """
        rows = latest_valid_deliveries(delivered_rows)
        self._write_rows(rows, "rows", epoch)
        self._record("_epochs", epoch, rows.schema)

    def epochs(self) -> list[int]:
        """The recorded epochs: one small row each."""
        return self._recorded("_epochs")

    def _sources(self) -> tuple[int | None, list[int]]:
        """The newest base (last epoch it covers) and the recorded epochs after it."""
        bases = self._recorded("_bases")
        base = bases[-1] if bases else None
        later = [e for e in self.epochs() if base is None or e > base]
        return base, later

    def _stored(self, stations: DataFrame | None = None) -> tuple[DataFrame, int]:
        """The stored rows of the newest base and later epochs, and how many sources they come from.

        With ``stations``, only their buckets are read (at most ``buckets``
        numbers are fetched to pick them) and only their rows are kept.
        """
        base, later = self._sources()
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(self._row_schema()).parquet(f"{self.path}/bases/epoch={base}"))
        if later:
            rows = self.spark.read.schema(self._row_schema().add("epoch", T.LongType())).parquet(f"{self.path}/rows")
            parts.append(rows.where(F.col("epoch").isin(later)).drop("epoch"))
        if not parts:
            raise ValueError(f"nothing has been written to {self.path}")
        stored = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if stations is not None:
            ids = stations.select("station_id").distinct()
            wanted = [r.b for r in ids.select(self._bucket().alias("b")).distinct().collect()]
            stored = stored.where(F.col("bucket").isin(wanted)).join(ids, "station_id", "left_semi")
        return stored.drop("bucket"), len(later) + (base is not None)

    def read(self, stations: DataFrame | None = None) -> DataFrame:
        """One row per (station_id, obs_date) with its current values, for all or the given stations.

        When a single source remains (one base or one epoch) its rows are
        already one per station-day and are returned as they are.
        """
        stored, sources = self._stored(stations)
        if sources == 1:
            return stored.select(*CURRENT_COLUMNS)
        return latest_per_station_day(stored).select(*CURRENT_COLUMNS)

    def compact(self) -> None:
        """Fold the newest base and all later epochs into a new base covering them."""
        _, later = self._sources()
        if not later:
            return
        rows = self.read_with_order()
        self._write_rows(rows, "bases", later[-1])
        self._record("_bases", later[-1], rows.schema)

    def read_with_order(self) -> DataFrame:
        """Like ``read`` but keeping ``line_no``, which later merges need to break ties."""
        stored, _ = self._stored()
        return latest_per_station_day(stored)
