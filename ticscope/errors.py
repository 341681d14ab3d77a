"""Exceptions that abort a job. All of them leave published tables unchanged."""


class TicscopeError(Exception):
    """Base class for input and configuration errors, as opposed to Spark failures."""


class MissingInputError(TicscopeError):
    """Raised when a required folder, table or stream does not exist."""


class MalformedUploadError(TicscopeError):
    """Raised when an uploaded file contains a line that does not match the staging schema."""


class LoadRefusedError(TicscopeError):
    """Raised when staged rows cannot be loaded into the model."""


class IntegrityError(TicscopeError):
    """Raised when tables about to be committed violate a key constraint."""


class UnknownQuestionnaireError(TicscopeError):
    """Raised when the requested questionnaire is not registered."""


class DeleteBlockedError(TicscopeError):
    """Raised when a row cannot be deleted because other rows still reference it."""


class ConcurrentWriteError(TicscopeError):
    """Raised when another job commits first. The transaction is discarded and can be retried."""


class StreamResetError(TicscopeError):
    """Raised when a stream's checkpoint does not match the warehouse, so its batch IDs refer to different files."""
