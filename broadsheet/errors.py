"""Exceptions for job failures that the user can fix."""


class BroadsheetError(Exception):
    """Base class for all exceptions raised explicitly by this library."""


class ConfigurationError(BroadsheetError):
    """The session configuration or job arguments are invalid or unsafe."""


class InputError(BroadsheetError, ValueError):
    """An input table is missing a column, has a wrong type or violates a documented limit."""


class TrainingError(BroadsheetError, ValueError):
    """The requested model cannot be fitted to the training data."""
