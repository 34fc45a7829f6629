"""Persist small models and reports as JSON files on shared storage."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from starmill import filesystem


class PersistenceMixin:
    """Adds ``save`` and ``load`` to a dataclass with JSON-serializable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the object to a new JSON file."""
        filesystem.create_text(spark, path, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an object from a JSON file written by ``save``."""
        return cls(**json.loads(filesystem.read_text(spark, path)))
