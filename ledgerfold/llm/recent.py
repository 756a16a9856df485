"""Results remembered for keys that keep coming."""

from __future__ import annotations


class Recent(dict):
    """A dictionary of results in two generations, so that its size stays bounded.

    When ``limit`` keys are held, they become the old generation and the one before it is dropped. An old key that is
    asked for again moves to the new generation. One request's own keys stay, however many they are.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit = limit
        self.older: dict = {}

    def missing(self, keys: set) -> list:
        """Those of ``keys`` without a result; all others can be looked up now."""
        # Looked up key by key: a set's own difference walks through all that a subclass of dict holds.
        absent = {k for k in keys if k not in self}
        if len(self) + len(absent) > self.limit:
            self.older, absent = dict(self), keys
            self.clear()
        again = absent & self.older.keys()
        self.update((k, self.older[k]) for k in again)
        return list(absent - again)
