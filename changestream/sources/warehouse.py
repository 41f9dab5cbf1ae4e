"""Result tables: the counts and anomalies tables the streams keep, report
tables, and versioned tables that are replaced atomically.

Window tables exist in two layouts: *flat* (``window_start``, ``window_end``)
and *nested* (a ``window`` struct of ``start`` and ``end``).  Tables are
written flat; readers accept both and refuse anything else, because a flat
schema laid over nested files reads nulls without an error."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path

COUNTS_TABLE = "windowed_counts"
ANOMALIES_TABLE = "anomalies"

COUNTS_DDL = "window_start TIMESTAMP, window_end TIMESTAMP, namespace BIGINT, change_count BIGINT"
ANOMALIES_DDL = (
    "`user` STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "user_edit_count BIGINT, anomaly BOOLEAN"
)


def is_missing_folder(err: AnalysisException) -> bool:
    """True when a read failed because the folder does not exist (or holds
    no files to read yet)."""
    return err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def to_layout(df: DataFrame, layout: str = "flat") -> DataFrame:
    """``df`` (flat) in the requested layout: 'flat' or 'nested'."""
    if layout == "flat":
        return df
    if layout != "nested":
        raise ValueError("layout must be 'flat' or 'nested'")
    others = [c for c in df.columns if c not in ("window_start", "window_end")]
    return df.select(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        *others,
    )


def read_window_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a window table in either layout as flat rows."""
    df = spark.read.parquet(path)
    cols = set(df.columns)
    if "window" in cols and dict(df.dtypes)["window"].startswith("struct<start"):
        others = [c for c in df.columns if c != "window"]
        return df.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *others
        )
    if {"window_start", "window_end"} <= cols:
        return df
    raise ValueError(f"{path} holds neither a window struct nor window_start/window_end columns")


def write_new(df: DataFrame, root: str) -> str:
    """Write ``df`` as Parquet into a new folder under ``root`` and return
    it.  Nothing existing is touched: a table is replaced by pointing its
    name at the new folder, so readers switch over in one metadata step and
    a failed write leaves the previous content in place."""
    path = f"{root.rstrip('/')}/run={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def point_table(spark: SparkSession, table: str, ddl: str | None, path: str) -> None:
    """Make external table ``table`` read the Parquet folder ``path``,
    creating it if absent.  Dropping an external table removes only its
    metadata, never its files."""
    schema = f"({ddl}) " if ddl else ""
    if spark.catalog.tableExists(table.replace("`", "")):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").first()
        if kind is not None and kind[1].strip().upper() != "EXTERNAL":
            raise RuntimeError(f"{table} is a {kind[1]} table; refusing to replace it")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} {schema}USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def register_tables(spark: SparkSession, database: str, counts_path: str, anomalies_path: str,
                    location: str | None = None) -> None:
    """Create the database and the external counts and anomalies tables over
    the given folders (the stream outputs or a backfill), repointing them if
    they exist.  Safe to run repeatedly."""
    ensure_database(spark, database, location or f"{counts_path.rsplit('/', 2)[0]}/_{database}.db")
    point_table(spark, f"`{database}`.`{COUNTS_TABLE}`", COUNTS_DDL, counts_path)
    point_table(spark, f"`{database}`.`{ANOMALIES_TABLE}`", ANOMALIES_DDL, anomalies_path)


def declare_tables(spark: SparkSession, database: str, location: str, counts_path: str, anomalies_path: str) -> None:
    """Create the database and the external counts and anomalies tables over the
    folders that the streams append to.  What exists stays as it is."""
    ensure_database(spark, database, location)
    for name, ddl, path in ((COUNTS_TABLE, COUNTS_DDL, counts_path), (ANOMALIES_TABLE, ANOMALIES_DDL, anomalies_path)):
        # files are looked up below the folders of runs and batches, whose names
        # would otherwise show as columns
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
        )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """What the counts and anomalies tables hold now: columns, rows, first and
    last window, and the sum of their counts."""
    reports = []
    for name, count in ((COUNTS_TABLE, "change_count"), (ANOMALIES_TABLE, "user_edit_count")):
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
        table = spark.table(f"`{database}`.`{name}`")
        reports.append(table.agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(table.columns)).alias("columns"),
            F.count("*").alias("row_count"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.coalesce(F.sum(count), F.lit(0)).alias("total"),
        ))
    return reports[0].unionByName(reports[1])


def register_views(**frames: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def save_report(spark: SparkSession, df: DataFrame, table: str, root: str) -> str:
    """Save ``df`` as table ``table``, replacing earlier content: the rows go
    to a new folder under ``root`` and the table is pointed at it."""
    path = write_new(df, root)
    point_table(spark, table, None, path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs at most the
    tasks it was running, and nothing before this point is computed twice."""
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows in any order, by their number and
    the sum of their hashes."""

    def digest(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64(*one.columns).cast("decimal(38,0)"))).first()

    return digest(one) == digest(other)


COMMIT_DDL = "version string, committed_ms bigint, covered map<string, bigint>"


class VersionedTable:
    """A Parquet table replaced atomically by writing whole new versions.

    Each version is written to its own folder; only after that write has
    committed is a one-row commit record added under ``_log``.  Readers take
    the newest committed version, so they never see a half-written table, and
    a failed write leaves the previous version current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> str:
        return f"{self.root}/_log"

    def current(self) -> Row | None:
        """The newest commit record (version, committed_ms, covered), or None before
        the first commit."""
        try:
            log = self.spark.read.schema(COMMIT_DDL).parquet(self._log())
            return log.orderBy(F.col("committed_ms").desc(), F.col("version").desc()).first()
        except AnalysisException as err:
            if is_missing_folder(err):
                return None
            raise

    def current_version(self) -> str | None:
        """The newest committed version, or None before the first commit."""
        record = self.current()
        return record.version if record else None

    def write(self, df: DataFrame, covered: dict[str, int] | None = None, check=None) -> str:
        """Write ``df`` as a new version and commit it; returns the version name.
        ``covered`` is kept in the commit record: the last input batch, by run, that
        the version holds.  If ``check`` rejects the written rows, the version before
        stays the current one."""
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/v={version}")
        if check is not None and not check(self.spark.read.parquet(f"{self.root}/v={version}")):
            raise RuntimeError(f"version {version} of {self.root} failed its check and is not used")
        record = self.spark.createDataFrame([(version, int(time.time() * 1000), covered or {})], COMMIT_DDL)
        record.coalesce(1).write.mode("append").parquet(self._log())
        return version

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={version}")
