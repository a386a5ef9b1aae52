"""Exceptions and warnings for invalid job inputs and unreliable results."""


class OrderLensError(Exception):
    """Base class for all errors that jobs raise explicitly."""


class SchemaError(OrderLensError):
    """A table or column is missing, misnamed or of the wrong type."""


class DataError(OrderLensError):
    """A table's values violate a constraint that the job depends on."""


class LeakageError(OrderLensError):
    """A feature would cause target leakage."""


class SingularDesignError(OrderLensError):
    """A feature is constant or collinear with others, so its coefficient cannot be estimated."""


class ValidationFailed(OrderLensError):
    """A cleaned table failed at least one validation check."""


class ConvergenceWarning(UserWarning):
    """A fit has no unique optimum, or reached the iteration limit before converging."""
