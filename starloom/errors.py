"""Exceptions that abort a job. None of them leaves a partial write behind."""


class WarehouseError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(WarehouseError):
    """An input does not exist or contains no usable data."""


class ConstraintError(WarehouseError):
    """Rows violate a unique key, foreign key, NOT NULL constraint or limit."""


class LayerStateError(WarehouseError):
    """A stored layer is not in the state the job requires."""
