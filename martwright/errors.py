"""Public exceptions raised by the library."""


class MartwrightError(Exception):
    """Base class for Martwright exceptions."""


class MissingColumnsError(MartwrightError, ValueError):
    """The input is missing columns required by its feed."""


class UnreadableFileError(MartwrightError, ValueError):
    """A file is missing or is not well-formed CSV."""


class DuplicateKeyError(MartwrightError, ValueError):
    """Multiple source rows have the same key, so a merge would be ambiguous."""


class TableNotFoundError(MartwrightError, LookupError):
    """No table has been published at the given location yet."""


class SchemaMismatchError(MartwrightError, TypeError):
    """A column has different types in the incoming and existing rows."""


class ConcurrentWriteError(MartwrightError):
    """Another writer committed to the table first."""


class LoadFailedError(MartwrightError):
    """At least one file failed to load, or a requested file does not match a known feed."""


class ChecksFailedError(MartwrightError):
    """At least one data-quality check found violations."""


class StaleExtractError(MartwrightError, ValueError):
    """A full extract is older than one already applied to the history table."""
