"""A bounded memory for results that tasks compute again and again, such as a word's tokens."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Remembered(dict):
    """Maps keys to ``compute(key)``, remembering the keys in recent use.

    Once ``size`` keys are held they become the old generation, from which a key in use is taken
    over again and the rest is forgotten next time. So at most twice ``size`` keys are held, and
    frequent ones stay however many rare ones pass.
    """

    def __init__(self, compute: Callable[[Any], Any], size: int = 400_000):
        super().__init__()
        self.compute, self.size, self.old = compute, size, {}

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if not isinstance(key, str) or len(key) < 64:
            self[key] = value
        return value
