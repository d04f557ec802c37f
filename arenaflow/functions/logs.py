"""Wording of the fetch log entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Messages a fetch attempt writes into the envelope log.
SUCCESS_MESSAGE = "Data was extracted successfully"
STATUS_MESSAGE_PREFIX = "Status code of response is "
PACKAGE_MESSAGE = "Data package created successfully"
JOB_MESSAGE = "Job initialized successfully"


def log_key(attempt: Column) -> Column:
    """'Try: k' for the 0-based attempt k."""
    return F.concat(F.lit("Try: "), attempt.cast("string"))


def attempt_message(status: Column, error: Column) -> Column:
    return (
        F.when(status == 200, F.lit(SUCCESS_MESSAGE))
        .when(status.isNotNull(), F.concat(F.lit(STATUS_MESSAGE_PREFIX), status.cast("string")))
        .otherwise(error)
    )
