"""Locate tokenizer files and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from somasift.errors import ConfigError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_TOKENIZER_BYTES = 64 << 20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory) / filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer file's bytes. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ConfigError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
