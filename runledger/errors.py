"""Exceptions that jobs raise before modifying any data."""


class AlreadyExistsError(RuntimeError):
    """The target partition, key or object already exists and overwriting is disabled."""


class SchemaMismatchError(RuntimeError):
    """A required source column is missing or has the wrong type."""


class UnresolvedRequestError(RuntimeError):
    """A job in strict mode could not resolve a cluster request."""


class OverdueInputError(RuntimeError):
    """A stream received late data for a period whose results were already emitted."""
