"""Publish tables: Parquet datasets, external tables, and a versioned warehouse.

Two publication styles are used.

* Raw datasets are written to ``<root>/<run>/<name>.parquet``, a fresh folder
  for each run, and the catalog table is then pointed at it.
* Warehouse tables are written to a fresh folder per run and the catalog entry
  is pointed at it afterwards. A failed run leaves the previous version in
  place, readers never see a half-written table, and a model may read the
  table it replaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtside.session import run_token


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the database if needed and return its storage location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)


def publish_dataset(df: DataFrame, root: str, run: str, database: str, name: str) -> DataFrame:
    """Write ``df`` to ``<root>/<run>/<name>.parquet`` and point the table ``name`` at it.

    Earlier runs keep their files, so a failed write loses nothing and results
    that still read an earlier run stay valid. Returns the rows written.
    """
    path = f"{root.rstrip('/')}/{run}/{name}.parquet"
    overwrite_table(df.sparkSession, df, f"{database}.{name}", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_objects(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(name, full path) of the objects directly under ``root``, sorted by name.

    Uses the Hadoop file system of the session, so any URI Spark can write to
    (HDFS, object stores, local files) can be listed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    out = [(status.getPath().getName(), status.getPath().toString())
           for status in fs.listStatus(path)]
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system the session can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def register_parquet_datasets(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Register each ``<name>.parquet`` object under ``root`` as table ``name``.

    Objects whose name does not end in '.parquet' are skipped; a table that
    already exists keeps its location. Returns (table_name, location) of the
    tables this call created. The listing holds object names only, never rows.
    """
    ensure_database(spark, database)
    created = []
    for name, path in list_objects(spark, root):
        if not name.endswith(".parquet"):
            continue
        table = name[: -len(".parquet")]
        qualified = f"{database}.{table}"
        if not table or table_exists(spark, qualified):
            continue
        spark.sql(f"CREATE TABLE {_quote(qualified)} USING parquet LOCATION {_sql_string(path)}")
        created.append((table, path))
    return spark.createDataFrame(created, "table_name string, location string")


def overwrite_table(spark: SparkSession, df: DataFrame, qualified: str, path: str) -> None:
    """Point table ``qualified`` at freshly written data at ``path``.

    The data is written first; only then is the catalog entry created or moved,
    so a failure leaves the earlier table as it was.
    """
    df.write.mode("errorifexists").parquet(path)
    if table_exists(spark, qualified):
        old_schema = spark.read.table(qualified).schema
        new_schema = spark.read.parquet(path).schema
        if old_schema.simpleString() != new_schema.simpleString():
            spark.sql(f"DROP TABLE IF EXISTS {_quote(qualified)}")
    # Another run may create the table at the same time; the later one moves it.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(qualified)} USING parquet LOCATION {_sql_string(path)}")
    spark.sql(f"ALTER TABLE {_quote(qualified)} SET LOCATION {_sql_string(path)}")
    spark.sql(f"REFRESH TABLE {_quote(qualified)}")


@dataclass
class Warehouse:
    """A catalog database whose tables are rebuilt in full by each run.

    ``publish`` writes a new version folder, then moves the table to it.
    """

    spark: SparkSession
    database: str = "warehouse"

    def __post_init__(self) -> None:
        self.location = ensure_database(self.spark, self.database)

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as table ``name`` and return the stored table."""
        path = f"{self.location}/{name}/v{run_token()}"
        overwrite_table(self.spark, df, self.qualified(name), path)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.qualified(name))
