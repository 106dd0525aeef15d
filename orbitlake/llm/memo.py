"""A bounded memory of results per word, kept by each Python worker."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, remembered while there is room.

    Words recur, so a task computes each only once.  At ``capacity`` entries
    the memory starts afresh, which bounds it and changes no result.
    """

    def __init__(self, compute: Callable, capacity: int = 600_000):
        super().__init__()
        self.compute = compute
        self.capacity = capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.capacity:
            self.clear()
        self[key] = value
        return value
