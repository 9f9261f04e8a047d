"""Pipeline configuration: lake location, source connection and source tables."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from orecart.errors import ConfigError
from orecart.sources.archive import with_earlier_loads
from orecart.sources.database import DatabaseSource
from orecart.sources.exports import ParquetSource, Source
from orecart.sources.lake import DEFAULT_DOMAIN, DEFAULT_ENVIRONMENT, Lake
from orecart.sources.object_store import ObjectStoreLake
from orecart.tables import SHOP_TABLES, TableSpec


@dataclass(frozen=True)
class Config:
    """Settings for one deployment of the pipeline.

    ``root``, ``environment``, ``source`` and ``archives`` support environment variable substitution
    with ``${NAME}`` or ``${NAME:-default}``, which keeps secrets out of the file.

    Attributes:
        object_store: Whether the storage lacks atomic directory renames. If so, a partition is replaced by
            writing a new version.
        source: Keyword arguments for :class:`ParquetSource` if ``folder`` is set, otherwise for
            :class:`DatabaseSource`.
        archives: Maps table names to Parquet paths of historical loads, exposed in bronze without copying.
        marts: The built-in marts that this deployment builds and serves.
        sql_marts: Custom marts, as a mapping of table name to Spark SQL statement.
    """

    root: str
    environment: str = DEFAULT_ENVIRONMENT
    domain: str = DEFAULT_DOMAIN
    object_store: bool = False
    source: Mapping[str, Any] = field(default_factory=dict, repr=False)
    tables: tuple[TableSpec, ...] = SHOP_TABLES
    archives: Mapping[str, str] = field(default_factory=dict)
    marts: Sequence[str] = ()
    sql_marts: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len({table.name for table in self.tables}) < len(self.tables):
            raise ConfigError("a table is listed twice")

    @property
    def mart_names(self) -> list[str]:
        """Names of the configured built-in and SQL marts."""
        return [*self.marts, *self.sql_marts]

    @classmethod
    def load(cls, path: str) -> Config:
        """Load the configuration from a TOML file."""
        try:
            with open(path, "rb") as file:
                settings = tomllib.load(file)
            if "tables" in settings:
                settings["tables"] = tuple(
                    map(TableSpec.from_mapping, settings["tables"])
                )
            return cls(**settings)
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot use {path}: {error}") from error

    def table(self, name: str) -> TableSpec:
        """Return the spec of the named source table."""
        for table in self.tables:
            if table.name == name:
                return table
        raise ConfigError(f"no table {name} is configured")

    def open_lake(
        self, spark: SparkSession, environment: str | None = None, attempt: int = 1
    ) -> Lake:
        """Open the lake for ``environment``, defaulting to the configured one."""
        environment = environment or _expand_env_vars(self.environment)
        lake_cls = ObjectStoreLake if self.object_store else Lake
        lake = lake_cls(
            spark, _expand_env_vars(self.root), environment, self.domain, attempt
        )
        archived_loads = {
            name: spark.read.parquet(_expand_env_vars(path))
            for name, path in self.archives.items()
        }
        return with_earlier_loads(lake, archived_loads) if archived_loads else lake

    def open_source(self, spark: SparkSession) -> Source:
        """Open the source. Secrets are resolved here, so jobs that never read the source do not need them."""
        settings = _expand_env_vars(dict(self.source))
        try:
            if "folder" in settings:
                return ParquetSource(spark, **settings)
            return DatabaseSource(spark, **{"url": None, **settings})
        except TypeError as error:
            raise ConfigError(f"bad source settings: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    def resolve_env_var(match: re.Match) -> str:
        name, default = match.groups()
        resolved = os.environ.get(name) or default
        if resolved is None:
            raise ConfigError(f"the environment variable {name} is not set")
        return resolved

    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)(?::-([^}]*))?\}", resolve_env_var, value)
        if isinstance(value, str)
        else value
    )
