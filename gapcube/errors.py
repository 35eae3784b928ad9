"""Exceptions that jobs raise for expected failures."""


class GapcubeError(Exception):
    """Base class that lets callers distinguish expected failures from crashes."""


class FillError(GapcubeError):
    """The request matches no fill or multiple fills, or the fill is in the wrong state for the operation."""


class InputError(GapcubeError):
    """Input files are missing or invalid."""


class IntegrityError(GapcubeError):
    """Stored or incoming rows violate a constraint that downstream consumers depend on."""


class UnknownPropertySetError(GapcubeError):
    """Metrics were requested for a grouping that has never been computed."""


class ModelSizeError(GapcubeError):
    """A model would exceed the maximum number of coefficients allowed in a single process."""


class ConvergenceError(GapcubeError):
    """Model fitting did not converge to the required tolerance."""
