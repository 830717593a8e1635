"""Star tables in the session catalog, so they can be queried with plain SQL.

Tables are created from the schemas declared in :mod:`panelkit.schemas`, each
over its own Parquet folder; afterwards
``spark.sql("SELECT ... FROM panel.cases_fact")`` reads what is stored there.
Recreating a table changes only catalog entries, never the data folders: a table
of the same name whose data the catalog owns is an error, as dropping it would
delete that data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit import schemas


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def declare_table(spark: SparkSession, database: str, name: str, schema: StructType, path: str) -> str:
    """Create ``database.name`` with the given columns over ``path``, replacing an earlier entry; return its name."""
    table = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        raise ValueError(f"{database}.{name} owns its data; choose another database")
    key = ", ".join(schemas.PRIMARY_KEYS.get(name, ()))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet LOCATION '{path}'"
              + (f" COMMENT 'Primary key: {key}'" if key else ""))
    return f"{database}.{name}"


def load_table(df: DataFrame, database: str, name: str, schema: StructType, path: str) -> DataFrame:
    """Create the declared table and replace its rows by those of ``df``; return the stored table.

    Columns are matched by name. A column whose type does not fit the declared
    one without loss fails the load before anything is written.
    """
    spark = df.sparkSession
    stored = declare_table(spark, database, name, schema, path)
    df.select(*schema.names).write.insertInto(stored, overwrite=True)
    return spark.table(stored)


def create_typed_tables(spark: SparkSession, database: str, star_root: str,
                        tables: list[str] | None = None) -> list[str]:
    """Declare the star tables that a refresh has stored under ``star_root``, so they can be queried by name.

    Stored columns that differ from the declared ones are an error.
    """
    created = []
    for name in tables or schemas.STAR_TABLES:
        path, declared = f"{star_root.rstrip('/')}/{name}", schemas.STAR_TABLES[name]
        stored = spark.read.parquet(path).schema
        if _ddl(stored) != _ddl(declared):
            raise ValueError(f"{path} does not hold the declared columns of {name}: {_ddl(stored)}")
        created.append(declare_table(spark, database, name, declared, path))
    return created
