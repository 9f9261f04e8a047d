"""Run ad hoc SQL on gold tables without exposing storage locations or credentials."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame

from orecart.errors import QueryRejected
from orecart.serving.catalog import GoldCatalog
from orecart.serving.inspection import validate_read_only_query

SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    # ${env:NAME} substitution would leak secrets from the environment into the query text.
    "spark.sql.variable.substitute": "false",
}

# Matches a URI with a scheme, or an absolute path with at least two segments.
LOCATION = re.compile(r"\b[a-z][a-z0-9+.-]*:/\S*|(?<![\w/])(?:/[^\s/]+){2,}")


class AnalystSession:
    """A read-only SQL session whose current database is a :class:`GoldCatalog`.

    Temporary views and settings are isolated from the pipeline's session. This restricts what SQL can do,
    but is not a substitute for storage permissions.
    """

    def __init__(self, catalog: GoldCatalog):
        self._tables = [catalog.history(name) for name in catalog.tables]
        self._spark = catalog.spark.newSession()
        for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
            self._spark.conf.set(key, catalog.spark.conf.get(key))
        for key, value in SETTINGS.items():
            self._spark.conf.set(key, value)
        self._spark.catalog.setCurrentDatabase(catalog.database)

    def query(self, sql: str, **parameters: Any) -> DataFrame:
        """Return the result of a single query, binding ``parameters`` to its ``:name`` placeholders.

        Raises:
            QueryRejected: If ``sql`` is not a single valid query, or does more than read the catalog's tables.
        """
        # Only a query is valid inside parentheses, so Spark's parser rejects any command.
        wrapped_sql = f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)"
        with discreet_errors():
            # A partition may have been rebuilt since the last query, leaving cached file listings stale.
            for table in filter(self._spark.catalog.tableExists, self._tables):
                self._spark.catalog.refreshTable(table)
            result = self._spark.sql(wrapped_sql, parameters)
        validate_read_only_query(result, self._tables)
        return result


@contextmanager
def discreet_errors() -> Iterator[None]:
    """Re-raise Spark errors as :class:`QueryRejected`, redacting plans, traces and paths. Also use when fetching results."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        summary = LOCATION.sub(
            "(location withheld)",
            (message or "the query failed").strip().partition("\n")[0],
        )
        prefix = (
            "expected a single query: " if isinstance(error, ParseException) else ""
        )
        raise QueryRejected(prefix + summary) from None
