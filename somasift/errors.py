"""Custom exceptions raised by somasift jobs."""


class SomasiftError(Exception):
    """Base class for all somasift exceptions."""


class ConfigError(SomasiftError, ValueError):
    """A path or setting is missing or conflicts with another."""


class InputError(SomasiftError):
    """An input is missing a column, has the wrong type or is too small for the job."""


class MissingOutputError(SomasiftError):
    """A job requires the output of an upstream stage that has not completed."""


class CheckError(SomasiftError):
    """A result violates an invariant and is not published."""
