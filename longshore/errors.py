"""Exceptions raised when a load is rejected or fails."""

import re

_PASSWORD_PATTERN = re.compile(
    r"(?i)(password\s*=\s*)(?:'[^']*'|[^\s&;]+)|(://[^:/@\s]*:)\S*(?=@)"
)


class LoadError(Exception):
    """A load failed. No data was committed unless the load route documents otherwise."""


class LoadTimeoutError(LoadError):
    """A partition timed out on its final attempt."""


class SchemaMismatchError(LoadError):
    """The input columns are incompatible with the target schema."""


class NotStagedError(LoadError):
    """The load was aborted or restaged, so this handle has nothing to commit."""


class CommitConflictError(LoadError):
    """The target was dropped or rewritten after the load was staged."""


class ConstraintError(LoadError):
    """Rows violate a table constraint. ``kind`` is not_null, check or duplicate_key."""

    def __init__(self, target: str, kind: str, constraint: str, violation_count: int):
        super().__init__(
            f"{target}: {kind} ({constraint}) is broken {violation_count} time(s)"
        )
        self.kind = kind


class CountMismatchError(LoadError):
    """The number of rows loaded differs from the number sent."""

    def __init__(self, target: str, rows_sent: int, rows_loaded: int):
        super().__init__(f"{target}: {rows_sent} rows sent but {rows_loaded} loaded")
        self.rows_sent = rows_sent
        self.rows_loaded = rows_loaded


def mask_passwords(message: str) -> str:
    """Mask passwords, since connection errors often include the connection string."""
    return _PASSWORD_PATTERN.sub(lambda match: (match[1] or match[2]) + "***", message)
