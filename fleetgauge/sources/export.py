"""Read a directory of Parquet tables exported from a monitoring server, in batch or replayed as a stream."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import epoch_seconds_to_day
from fleetgauge.operators.inventory import (
    NUMERIC_TYPES,
    enabled_items,
    filter_by_key_substring,
)
from fleetgauge.operators.ordering import top_n_per_group
from fleetgauge.operators.skew import salted_join
from fleetgauge.sources.schemas import EXPORTED_TABLES
from fleetgauge.storage import scratch_folder


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the file source skips files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


class ParquetExport:
    """A ``MonitoringServer`` backed by ``<folder>/<table>.parquet`` paths, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXPORTED_TABLES[name]).parquet(self.path(name))

    def table_to_parse(self, name: str) -> DataFrame:
        """Read a table of JSON strings, repartitioning if needed so that parsing uses all cores.

        JSON compresses well, so a few small files can take a long time to parse.
        """
        df = self.table(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df
            if len(df.inputFiles()) >= num_cores
            else df.repartition(num_cores, df.columns[0])
        )

    def stream(
        self, name: str, batches: int = 1, order: Sequence[str] = ()
    ) -> DataFrame:
        """Replay a table as a stream of about ``batches`` micro-batches, sequenced by the ``order`` columns.

        Without ``order``, the files are read in place unless there are too few to produce that many batches.
        """
        # The file source accepts a glob pattern or a directory, but not the path of a single file.
        path = f"{self.folder}/{{{name}.parquet}}"
        if batches == 1:
            return read_parquet_stream(self.spark, path, EXPORTED_TABLES[name])
        df = self.table(name)
        if order:
            path = scratch_folder(self.spark, name)
            df.repartitionByRange(
                max(batches, len(df.inputFiles())), *order
            ).write.parquet(path)
            df = self.spark.read.schema(df.schema).parquet(path)
            self._date_in_order(sorted(df.inputFiles()))
        elif len(df.inputFiles()) < batches:
            path = scratch_folder(self.spark, name)
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(path)
            df = self.spark.read.schema(df.schema).parquet(path)
        files_per_batch = math.ceil(len(df.inputFiles()) / batches)
        return read_parquet_stream(
            self.spark, path, EXPORTED_TABLES[name], files_per_batch
        )

    def hosts(self) -> DataFrame:
        return self.table("api_hosts")

    def items(self, referenced_by: DataFrame | None = None) -> DataFrame:
        return self.table("api_items")

    def enabled_items(
        self, value_types: Sequence[int] = NUMERIC_TYPES, keys: Sequence[str] = ()
    ) -> DataFrame:
        return filter_by_key_substring(enabled_items(self.items(), value_types), keys)

    def triggers(self, referenced_by: DataFrame | None = None) -> DataFrame:
        return self.table("api_triggers")

    def problems(self) -> DataFrame:
        """Return all problems, both open and resolved."""
        return self.table("api_problems")

    def open_problems(self) -> DataFrame:
        return self.problems().filter("r_clock = 0")

    def recent_history(
        self, items_df: DataFrame, lookback_seconds: int, samples: int
    ) -> DataFrame:
        # The caller's time and item filters are pushed down to the scan.
        return self.table("api_history")

    def answer_history_requests(
        self, requests_df: DataFrame, limit: int, newest_first: bool
    ) -> DataFrame:
        since, until = requests_df.agg(
            F.min("window_start"), F.max("last_clock")
        ).first()
        samples_df = self.table("api_history").filter(
            F.col("clock").between(since, until)
        )
        joined_df = salted_join(
            _by_day(samples_df),
            _explode_by_item_and_day(requests_df),
            ["itemid", "day_no"],
            spread_by=["clock", "ns"],
        )
        in_range_df = joined_df.filter(
            "clock BETWEEN window_start AND last_clock"
        ).select("request_no", *samples_df.columns)
        order = [F.desc("clock") if newest_first else F.asc("clock")]
        return top_n_per_group(in_range_df, ["request_no"], order, limit, "place").drop(
            "place"
        )

    def trends(self, items_df: DataFrame, since: int, until: int) -> DataFrame:
        in_range_df = self._trends_visible_at(until).filter(
            F.col("clock").between(since, until)
        )
        return in_range_df.join(items_df, "itemid", "left_semi")

    def answer_trend_requests(self, requests_df: DataFrame, now: int) -> DataFrame:
        trends_df = self._trends_visible_at(now)
        return (
            _by_day(trends_df)
            .join(_explode_by_item_and_day(requests_df), ["itemid", "day_no"])
            .filter("clock BETWEEN window_start AND last_clock")
            .select("window_start", "chunk_no", *trends_df.columns)
        )

    def _trends_visible_at(self, now: int) -> DataFrame:
        return (
            self.table("api_trends")
            .filter(F.col("visible_at") <= now)
            .drop("visible_at")
        )

    def _date_in_order(self, file_paths: Sequence[str]) -> None:
        """Set increasing modification times, because the file source orders files by that time rather than by name."""
        for index, path in enumerate(
            map(self.spark._jvm.org.apache.hadoop.fs.Path, file_paths)
        ):
            fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            fs.setTimes(path, int(time.time() + index - len(file_paths)) * 1_000, -1)


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day_no", epoch_seconds_to_day(F.col("clock")))


def _explode_by_item_and_day(requests_df: DataFrame) -> DataFrame:
    """Explode requests to one row per item and day.

    With the day in the join key, each row matches only a few of its item's requests rather than all of them.
    """
    days = F.sequence(
        epoch_seconds_to_day(F.col("window_start")),
        epoch_seconds_to_day(F.col("last_clock")),
    )
    return (
        requests_df.withColumn("day_no", F.explode(days))
        .withColumn("itemid", F.explode("ids"))
        .drop("ids")
    )
