"""Exceptions raised by slipgauge jobs."""


class SlipgaugeError(Exception):
    """Base class for all input and environment errors raised by this library."""


class ConfigurationError(SlipgaugeError):
    """The Spark session is missing a required setting."""


class ParameterError(SlipgaugeError, ValueError):
    """An argument is outside its valid range."""


class SchemaError(SlipgaugeError):
    """An input is missing, lacks a declared column or has a column of the wrong type."""


class DataCheckError(SlipgaugeError):
    """A result violated an invariant and was not passed downstream."""


class PublicationError(SlipgaugeError):
    """An output has no committed version, or its versions are out of sync with the writer."""


class TrainingError(SlipgaugeError):
    """The model cannot be fitted on the given rows or features."""


class ConvergenceError(SlipgaugeError):
    """An iterative fit did not converge within its tolerance."""
