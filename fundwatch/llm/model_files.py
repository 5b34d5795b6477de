"""Persist small models as JSON so that later batches are processed exactly like the training batch."""

import json
from collections.abc import Callable
from typing import Protocol, TypeVar

from pyspark.sql import SparkSession

from fundwatch.sources.filesystem import FileSystem


class SerializableModel(Protocol):
    """A model that can be serialized to JSON."""

    def as_record(self) -> dict:
        """Return the JSON-serializable state needed to reconstruct the model."""


Model = TypeVar("Model", bound=SerializableModel)


def save(spark: SparkSession, model: SerializableModel, path: str) -> None:
    """Atomically write the model to a new file. Never overwrites a model, because stored results depend on it."""
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    fs.create_text(fs.qualified(path), json.dumps(model.as_record(), allow_nan=False))


def load(spark: SparkSession, from_record: Callable[[dict], Model], path: str) -> Model:
    """Load a model written by `save`."""
    return from_record(json.loads(FileSystem(spark, path).read_text(path)))


def load_or_fit(
    spark: SparkSession,
    from_record: Callable[[dict], Model],
    path: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model at `path`, fitting and saving it first if missing. If `path` is None, fit without saving."""
    if path is None:
        return fit()
    if not FileSystem(spark, path).exists(path):
        save(spark, fit(), path)
    return load(spark, from_record, path)
