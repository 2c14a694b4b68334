"""Exceptions that callers are expected to handle."""

from pyspark.sql import DataFrame


class LoadRejectedError(Exception):
    """Raised when a load fails validation. Nothing is published.

    ``problems`` lists every blocking failure. The message contains only a count and the report
    path, so it cannot leak customer data into logs.
    """

    def __init__(self, problems: DataFrame, count: int, report_path: str):
        super().__init__(f"load refused: {count} problem(s), listed in {report_path}")
        self.problems = problems


class PublishConflictError(Exception):
    """Raised when a concurrent writer has published to the store since it was opened."""
