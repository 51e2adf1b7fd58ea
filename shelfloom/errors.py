"""Exceptions for invalid job input. Each is raised before the job modifies its target."""


class CatalogError(Exception):
    """Base class for errors caused by invalid input rather than cluster failures."""


class MalformedResponseError(CatalogError):
    """Raised when a strict crawl encounters a malformed child-category response."""


class MaxDepthExceededError(CatalogError):
    """Raised when the category tree exceeds the maximum allowed depth."""


class InvalidRecordError(CatalogError):
    """Raised when a strict load encounters a file or record that is invalid for the target table."""
