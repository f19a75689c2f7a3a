"""Custom exceptions for the data mart."""


class MartError(Exception):
    """Base class for all errors raised by this package."""


class MissingColumnError(MartError):
    """A dataset is missing a required column."""


class DatasetNotFoundError(MartError):
    """None of the candidate datasets exists."""


class ModelNotFoundError(MartError):
    """None of the candidate model directories exists."""


class UnreadableModelError(MartError):
    """A directory does not contain a model that can be used for scoring."""


class ModelMismatchError(MartError):
    """A model is incompatible with a dataset's schema."""


class EmptyTrainingDataError(MartError):
    """The training data contains no usable rows."""


class StorageError(MartError):
    """A write was rejected because it would corrupt existing data."""


class ConvergenceError(MartError):
    """Training did not converge within the maximum number of iterations."""


class NoPredictionsError(MartError):
    """A model produced no cluster assignments for a non-empty snapshot."""
