"""Save and load fitted models so that they can be reused across runs and score new data consistently.

Each model is stored as one JSON file on any file system that Spark supports. The file contains only numbers and
names, so deserializing it executes no code.
"""

from __future__ import annotations

import base64
import json
from dataclasses import fields
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tillcast.llm.chat_transcripts import TranscriptModel
from tillcast.llm.language_id import LanguageModel
from tillcast.llm.quality_classifier import AdditiveModel
from tillcast.llm.quality_rules import Forest
from tillcast.sources import filesystem

Model = TypeVar("Model", LanguageModel, AdditiveModel, Forest, TranscriptModel)


def write_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new file. An existing file is never overwritten."""
    encoded_fields = {
        field.name: _encode(getattr(model, field.name)) for field in fields(model)
    }
    filesystem.write_text(
        spark, path, json.dumps({"kind": type(model).__name__, "parts": encoded_fields})
    )


def read_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a saved model losslessly. Raise ``ValueError`` if the saved type is not ``model_cls``."""
    payload = json.loads(filesystem.read_text(spark, path))
    if payload["kind"] != model_cls.__name__:
        raise ValueError(
            f"{path} holds a model of kind {payload['kind']}, not {model_cls.__name__}"
        )
    return model_cls(
        **{name: _decode(value) for name, value in payload["parts"].items()}
    )


def _encode(value: Any) -> Any:
    match value:
        case np.ndarray():
            return {
                "dtype": value.dtype.str,
                "shape": value.shape,
                "bytes": base64.b64encode(value.tobytes()).decode(),
            }
        case dict():
            return {"items": _encode(list(value.items()))}
        case tuple():
            return {"tuple": _encode(list(value))}
        case list():
            return [_encode(element) for element in value]
    return value


def _decode(value: Any) -> Any:
    match value:
        case {"dtype": dtype, "shape": shape, "bytes": content}:
            return np.frombuffer(base64.b64decode(content), dtype).reshape(shape)
        case {"items": items}:
            return dict(_decode(items))
        case {"tuple": elements}:
            return tuple(_decode(elements))
        case list():
            return [_decode(element) for element in value]
    return value
