"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """The input failed a required data quality check."""


class SizeLimitError(RuntimeError):
    """Data that must stay small, such as a list of classes, exceeded its size limit."""


class ModelNotFoundError(LookupError):
    """The registry has no model to serve under the requested name."""
