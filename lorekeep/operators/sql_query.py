"""A caller's own SQL over given frames, with named arguments that stay values."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame], arguments: dict | None = None) -> DataFrame:
    """The rows that the query ``text`` defines over ``tables``, which it sees under their names.

    ``:name`` in the text stands for ``arguments["name"]``. Arguments reach the plan as typed
    literals, never as text, so quotes, ``%`` or SQL words in them are compared as they are. An
    unknown table or column, a missing argument, or text that is not one query raises when the
    query is analysed. Views of the caller's session are neither replaced nor left behind.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    for name, view in views.items():
        tables[name].createOrReplaceTempView(view)
    named = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
    query = text.strip().rstrip(";")
    try:
        return spark.sql(f"WITH {named} SELECT * FROM (\n{query}\n)", args=arguments or {})
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
