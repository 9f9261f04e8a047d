"""Exception types that let schedulers and operators distinguish pipeline failures."""


class PipelineError(Exception):
    """Base class for all errors explicitly raised by this package."""


class ConfigError(PipelineError, ValueError):
    """A setting or argument is missing or invalid."""


class MissingSnapshot(PipelineError):
    """A table has no complete snapshot for the requested date."""


class MissingColumn(PipelineError):
    """An input is missing a column required by a model."""


class ConflictingTypes(PipelineError):
    """A column has conflicting data types across the partitions being read."""


class IngestFailed(PipelineError):
    """At least one source table could not be ingested."""


class BuildFailed(PipelineError):
    """At least one run date could not be built."""


class ChecksFailed(PipelineError):
    """An enforced data quality check failed."""


class QueryRejected(PipelineError):
    """An analyst's SQL is invalid or is not a read-only table query."""
