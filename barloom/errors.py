"""Exceptions for invalid input or configuration, as opposed to bugs in the library."""


class BarloomError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class SettingsError(BarloomError):
    """A setting is unknown, malformed or missing."""


class SchemaError(BarloomError):
    """A required column is missing or has the wrong data type."""


class NoDataError(BarloomError):
    """A job has no input data to process."""
