"""Exceptions that jobs report with a readable message instead of a Spark stack trace."""


class HoldfastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(HoldfastError, FileNotFoundError):
    """An input path does not exist."""


class MissingModelError(MissingInputError):
    """No saved model exists at the model path."""


class UnusableDataError(HoldfastError, ValueError):
    """The data is unsuitable for the requested operation, such as training on a single class."""
