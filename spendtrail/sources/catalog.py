"""External Parquet tables that SQL can query by name, regardless of the session's catalog."""

from pyspark.sql import DataFrame, SparkSession

from spendtrail import storage
from spendtrail.sources.layers import Layer

_OWNERSHIP_COMMENT = "Loaded by spendtrail"


class StoredSchema:
    """A schema of external tables, stored under Spark's warehouse directory by default.

    The files are the source of truth and persist across sessions. A session with an empty catalog,
    such as the in-memory catalog on startup, can re-register or reload the tables.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be the name of a schema")
        self.spark = spark
        self.name = name
        folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
        self._layer = Layer(spark, storage.qualify_path(spark, folder))

    def store(
        self, table: str, df: DataFrame, schema_ddl: str | None = None
    ) -> DataFrame:
        """Overwrite and register a table. Fail if spendtrail does not own the table or folder."""
        self._refuse_foreign(table)
        self._layer.write(table, df)
        return self.attach(table, schema_ddl or df.schema.toDDL())

    def attach(self, table: str, schema_ddl: str | None = None) -> DataFrame:
        """Register a stored table in the catalog, inferring its schema if none is given."""
        path = self._layer.path(table)
        qualified_name = f"{self.name}.{table}"
        if not storage.exists(self.spark, path):
            raise FileNotFoundError(f"{path} does not exist; load the schema first")
        self._refuse_foreign(table)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name}")
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {path!r}")
        else:
            table_ddl = (
                f"{qualified_name} ({schema_ddl})" if schema_ddl else qualified_name
            )
            self.spark.sql(
                f"CREATE TABLE {table_ddl} USING parquet LOCATION {path!r} COMMENT '{_OWNERSHIP_COMMENT}'"
            )
        self.spark.catalog.refreshTable(qualified_name)
        return self.table(table)

    def table(self, table: str) -> DataFrame:
        """Return a table or view from this schema."""
        return self.spark.table(f"{self.name}.{table}")

    def _refuse_foreign(self, table: str) -> None:
        catalog = self.spark.catalog
        qualified_name = f"{self.name}.{table}"
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).description != _OWNERSHIP_COMMENT
        ):
            raise FileExistsError(
                f"The table {qualified_name} is no output of these jobs, and is kept"
            )
