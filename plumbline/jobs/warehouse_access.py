"""Ad hoc SQL queries and key lookups against a stored warehouse."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from plumbline.session import small_frame
from plumbline.sources.store import TableStore
from plumbline.warehouse.lookups import find_facts
from plumbline.warehouse.schema import open_report_store, open_warehouse

# Tokenize SQL so that semicolons inside comments, string literals or quoted identifiers do not end a statement.
_SQL_TOKEN = re.compile(
    r"""(--[^\n]*|/\*.*?\*/|\s+)|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|.""",
    re.DOTALL,
)


def register_tables(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Register each warehouse table as a temporary view of the same name and return a listing of the tables.

    The views are pinned to the latest completed load at the time of the call.
    """
    warehouse = open_warehouse(spark, warehouse_folder)
    catalog_rows = []
    for name in warehouse.names:
        df = warehouse.read(name)
        df.createOrReplaceTempView(name)
        catalog_rows.append((name, warehouse.version, df.columns))
    return small_frame(
        spark, catalog_rows, "table_name string, version bigint, columns array<string>"
    )


def query_warehouse(
    spark: SparkSession, warehouse_folder: str, sql: str, output_folder: str
) -> dict[str, DataFrame]:
    """Run SQL queries that reference warehouse tables by name and publish the full results.

    Queries are separated by semicolons. Results are published as ``answer_1``, ``answer_2`` and so on, alongside a
    ``tables`` listing, and all read the same snapshot. Non-query statements are rejected before anything runs. Column
    names are sanitized to letters, digits and underscores, and duplicates get a numeric suffix.
    """
    session = _create_isolated_session(spark)
    statements = split_statements(sql)
    for statement in statements:
        try:
            session._jsparkSession.sessionState().sqlParser().parseQuery(statement)
        except ParseException as error:
            raise ValueError(
                f"Only queries can be put to a warehouse, and this is none: {statement}"
            ) from error
    results = {"tables": register_tables(session, warehouse_folder)}
    results |= {
        f"answer_{number}": _sanitize_column_names(session.sql(query))
        for number, query in enumerate(statements, 1)
    }
    transaction = open_report_store(session, output_folder).draft(from_empty=True)
    transaction.replace_all(results)
    transaction.publish(statements=statements)
    snapshot = TableStore(spark, output_folder).latest()
    return {name: snapshot.read(name) for name in results}


def look_up(
    spark: SparkSession,
    warehouse_folder: str,
    kind: str,
    keys: Sequence[str] | DataFrame = (),
    keys_file: str = "",
    output_folder: str = "",
) -> DataFrame:
    """Look up permits and plans by any number of keys of one kind: owner, address or contractor.

    Pass keys as a list, a single-column DataFrame or a ``keys_file`` with one key per line. Strings must match exactly.
    If ``output_folder`` is set, the result is published there as ``lookup``. The warehouse must be complete and is not
    modified.
    """
    warehouse = open_warehouse(spark, warehouse_folder)
    keys_df = (
        keys
        if isinstance(keys, DataFrame)
        else small_frame(spark, zip(keys), "value string")
    )
    matches_df = find_facts(
        warehouse,
        kind,
        keys_df.union(spark.read.text(keys_file)) if keys_file else keys_df,
    )
    if not output_folder:
        return matches_df
    transaction = open_report_store(spark, output_folder).draft(from_empty=True)
    transaction.replace("lookup", matches_df)
    return transaction.publish().read("lookup")


def split_statements(sql: str) -> list[str]:
    """Split a SQL script into statements, skipping empty and comment-only ones."""
    statements, start, has_code = [], 0, False
    for token in _SQL_TOKEN.finditer(f"{sql}\n;"):
        if token[0] == ";":
            statements += [sql[start : token.start()].strip()] * has_code
            start, has_code = token.end(), False
        elif not token[1]:
            has_code = True
    return statements


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration and its own temporary views, to avoid name collisions."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    names: list[str] = []
    for position, column in enumerate(df.columns, 1):
        name = re.sub(r"\W+", "_", column, flags=re.ASCII).strip("_")
        name = name if name[:1].isalpha() else f"column_{position}"
        while name.lower() in map(str.lower, names):
            name += f"_{position}"
        names.append(name)
    return df.toDF(*names)
