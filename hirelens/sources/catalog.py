"""Make published tables queryable by name in a Spark catalog database.

``register`` points each name at a folder, one after the other. ``switch_run`` moves a set of names to a new
run of a job together: the tables keep every run in a partition of its own, the names are views of the
current one, and which that is stands in a single place, the view ``current_run``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def register(spark: SparkSession, database: str, tables: dict[str, str]) -> None:
    """Point each ``database.name`` at the Parquet folder of its latest complete write.

    Tables are external: dropping or re-pointing one never touches its files. A re-registration
    refreshes cached file listings, so readers see the new rows and never the old.
    """
    db = _ident(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name, path in tables.items():
        qualified = f"{db}.{_ident(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        escaped = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{escaped}'")
        spark.sql(f"REFRESH TABLE {qualified}")


CURRENT_RUN = "current_run"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_folder(root: str, name: str, run_id: str) -> str:
    """Where a run keeps its rows of a table."""
    return f"{root.rstrip('/')}/{name}/run_id={run_id}"


def prepare_names(spark: SparkSession, database: str, root: str, names: list[str]) -> None:
    """Make ``names`` readable in ``database`` as views of the current run of the tables below ``root``.

    Each table needs the rows of one run at least. Names that are views already stay as they are, so the
    current run doesn't change. A database belongs to one ``root``.
    """
    db, root = _ident(database), root.rstrip("/")
    if "`" in root:
        raise ValueError(f"a backtick can't be part of the folder: {root}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if not spark.catalog.tableExists(f"{db}.{CURRENT_RUN}"):
        spark.sql(f"CREATE VIEW {db}.{CURRENT_RUN} AS SELECT {_text(root)} AS root, CAST(NULL AS STRING) AS run_id")
    owner = spark.table(f"{db}.{CURRENT_RUN}").first().root
    if owner != root:
        raise ValueError(f"{db} shows the runs below {owner}, not those below {root}")
    for name in map(_ident, names):
        if spark.catalog.tableExists(f"{db}.{name}") and spark.catalog.getTable(f"{db}.{name}").tableType != "VIEW":
            spark.sql(f"DROP TABLE {db}.{name}")  # external, so its files stay
        spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.{name} AS SELECT * EXCEPT (run_id) FROM parquet.`{root}/{name}` "
                  f"WHERE run_id = (SELECT run_id FROM {db}.{CURRENT_RUN})")


def switch_run(spark: SparkSession, database: str, root: str, run_id: str) -> None:
    """Let all names of ``database`` show this run from now on, in one operation of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {_ident(database)}.{CURRENT_RUN} AS "
              f"SELECT {_text(root.rstrip('/'))} AS root, {_text(run_id)} AS run_id")


def count_by_name(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Rows of each registered table, counted through SQL by its name."""
    db = _ident(database)
    parts = [f"SELECT '{_ident(n)}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {db}.{n}"
             for n in names]
    return spark.sql(" UNION ALL ".join(parts))
