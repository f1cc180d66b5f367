"""Exceptions that require operator action. Error messages never include member addresses."""


class TiermailError(Exception):
    """Base class for errors that jobs raise explicitly."""


class InputError(TiermailError):
    """Raised when an input table or setting is missing or invalid."""


class ListNotFoundError(TiermailError):
    """Raised when a tier's list has no ID and therefore cannot be published."""


class ReportError(TiermailError):
    """Raised when the delivered reports fail validation and cannot be published."""


class StorageError(TiermailError):
    """Raised when an output cannot be read or committed."""
