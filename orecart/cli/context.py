"""Shared context for CLI commands."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from orecart.config import Config
from orecart.serving.catalog import MODEL_SCHEMAS, GoldCatalog
from orecart.session import build_session
from orecart.sources.exports import Source
from orecart.sources.lake import Lake
from orecart.tables import TableSpec


@dataclass
class Context:
    """Lazily initialised Spark session, configuration, lake, source and catalog."""

    config_path: str
    environment: str | None
    attempt: int

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def config(self) -> Config:
        return Config.load(self.config_path)

    @cached_property
    def lake(self) -> Lake:
        return self.config.open_lake(self.spark, self.environment, self.attempt)

    @cached_property
    def source(self) -> Source:
        return self.config.open_source(self.spark)

    @cached_property
    def catalog(self) -> GoldCatalog:
        return GoldCatalog(self.lake, tables=[*MODEL_SCHEMAS, *self.config.mart_names])

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        return self.config.tables
