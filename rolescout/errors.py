"""Exceptions raised when a job cannot process its input."""


class MissingInputError(FileNotFoundError):
    """An input table or file does not exist."""


class InvalidInputError(ValueError):
    """An input is missing a required column or is incompatible with previously stored results."""


class TooLargeError(ValueError):
    """Data that must fit in a single process, such as a model's vocabulary, exceeds its size limit."""
