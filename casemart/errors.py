"""Exceptions that users can act on without reading a JVM stack trace."""


class CasemartError(Exception):
    """Base class for this package's exceptions."""


class ConfigurationError(CasemartError):
    """A required Spark configuration setting is missing."""


class SourceError(CasemartError):
    """A feed, staging file or warehouse table is missing, unreadable or lacks a column."""


class OutputError(CasemartError):
    """An output directory already contains data that the job must not overwrite or append to."""


class CommitConflictError(CasemartError):
    """A concurrent writer committed first. Nothing was published, so the job is safe to retry."""


class DatabaseError(CasemartError):
    """A relational database is unreachable or not in the required state."""


class StatementError(CasemartError):
    """The supplied SQL is not a single read-only query."""
