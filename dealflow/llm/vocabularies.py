"""Vocabulary files of public tokenizers, and a cache for what they encode."""

from __future__ import annotations

import os
from collections.abc import Callable


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or else the one that the
    environment variable TOKENIZER_DIR names. Jobs send it to their tasks, so
    executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Cache(dict):
    """A mapping that works out missing values. When ``limit`` new ones are
    held, those not asked for since the last time are forgotten."""

    def __init__(self, compute: Callable, limit: int = 150_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
