"""Load the bronze tables into a SQL warehouse with parallel JDBC writes."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from fleetgauge.session import is_local_mode
from fleetgauge.storage import scratch_folder

SETTINGS_PREFIX = "spark.fleetgauge.warehouse."

# JDBC driver class for each supported database. Only the Derby JAR is bundled with Spark.
BACKENDS = {
    "postgres": "org.postgresql.Driver",
    "snowflake": "net.snowflake.client.jdbc.SnowflakeDriver",
    "derby": "org.apache.derby.jdbc.EmbeddedDriver",
}
NOT_NULL_COLUMNS = ("itemid", "hostid", "clock", "_loaded_at")
ROWS_PER_BATCH = 5_000

_DERBY_PROPERTIES = {
    # Concurrent writers contend for a Derby table's last page; table-level locking is several times faster.
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    # Prevent Derby from leaving a log file in the working directory.
    "derby.stream.error.method": "java.io.Writer.nullWriter",
}


@dataclass(frozen=True)
class SqlWarehouse:
    """A JDBC database limited to ``connections`` concurrent connections. ``options`` are Spark JDBC options."""

    backend: str
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self):
        if self.backend not in BACKENDS:
            raise ValueError(
                f"unknown warehouse backend {self.backend!r}; choose from {', '.join(BACKENDS)}"
            )
        if not self.url:
            raise ValueError(f"the {self.backend} warehouse needs {SETTINGS_PREFIX}url")

    @classmethod
    def configured(cls, spark: SparkSession) -> "SqlWarehouse":
        """Create a warehouse from ``spark.fleetgauge.warehouse.{backend,url,user,password,connections}``.

        If none of these are set, a local session defaults to a new embedded Derby database.
        """

        def get_conf(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        backend = (get_conf("backend") or "derby").lower()
        url = get_conf("url")
        if backend == "derby" and not url:
            url = _create_embedded_database(spark)
        credentials = {
            name: value for name in ("user", "password") if (value := get_conf(name))
        }
        return cls(
            backend, url, credentials, int(get_conf("connections") or cls.connections)
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows, creating the table if it does not exist. Return the increase in its row count.

        Each task commits its rows in one transaction, so a failed task leaves no partial writes.
        """
        return self._load(table, df, "append")

    def replace(self, table: str, df: DataFrame) -> int:
        """Truncate the table, then load it like ``append``. Its schema and grants are preserved."""
        return self._load(table, df, "overwrite")

    def read(
        self, spark: SparkSession, table: str, partition_column: str = "itemid"
    ) -> DataFrame:
        """Read a table in parallel over all connections, range-partitioned on an integer column."""
        reader = spark.read.format("jdbc").options(
            **self._options(), fetchsize=ROWS_PER_BATCH
        )
        bounds_query = f'(SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}) bounds'
        lower_bound, upper_bound = reader.option("dbtable", bounds_query).load().first()
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": int(lower_bound or 0),
            "upperBound": int(upper_bound or 0),
        }
        return reader.options(
            dbtable=table, preferTimestampNTZ=True, **partition_options
        ).load()

    def _load(self, table: str, df: DataFrame, mode: str) -> int:
        schema = StructType(
            [
                StructField(f.name, f.dataType, f.name not in NOT_NULL_COLUMNS)
                for f in df.schema
            ]
        )
        write_options = {**self._options(), "dbtable": table}
        df.sparkSession.createDataFrame([], schema).write.format("jdbc").options(
            **write_options
        ).save(mode="ignore")
        count_before = self._count(df.sparkSession, table) if mode == "append" else 0
        df.write.format("jdbc").options(
            **write_options, batchsize=ROWS_PER_BATCH, truncate=True
        ).save(mode=mode)
        return self._count(df.sparkSession, table) - count_before

    def _count(self, spark: SparkSession, table: str) -> int:
        count_query = f"(SELECT COUNT(*) AS held FROM {table}) counted"
        return int(
            spark.read.format("jdbc")
            .options(**self._options(), dbtable=count_query)
            .load()
            .first()[0]
        )

    def _options(self) -> dict:
        return {
            "url": self.url,
            "driver": BACKENDS[self.backend],
            "numPartitions": self.connections,
            **self.options,
        }


def _create_embedded_database(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise ValueError(
            f"executors cannot share an embedded database; set {SETTINGS_PREFIX}backend and .url"
        )
    db_path = scratch_folder(spark, "derby").removeprefix("file:")
    for name, value in _DERBY_PROPERTIES.items():
        spark._jvm.System.setProperty(name, value)
    # Derby cannot store its files on a distributed file system, so use an in-memory database in that case.
    return f"jdbc:derby:{db_path if ':' not in db_path else 'memory:' + uuid.uuid4().hex};create=true"
