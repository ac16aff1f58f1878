"""Cutoff day and evaluation reporting shared by the mid-month models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fieldtally.sinks.datasets import write_csv

logger = logging.getLogger(__name__)

# Inclusive cutoff day for the records a mid-month prediction may use.
MID_MONTH = 15


def publish_evaluation(summary: DataFrame, output_dir: str, name: str) -> None:
    """Write a model's evaluation summary to CSV and log it. Expects only a few rows."""
    dataset = write_csv(summary, f"{output_dir}/{name}")
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, [row.asDict() for row in dataset.read().collect()])
