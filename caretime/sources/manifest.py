"""A small JSON manifest on shared storage with atomic, durable updates."""

import json
import threading
from typing import Any

from caretime.sources.files import SharedFolder

_LOCK = threading.RLock()


class Manifest:
    """A versioned key-value store that commits each update atomically as a new numbered file."""

    def __init__(self, folder: SharedFolder):
        self._folder = folder
        self._entries: dict[str, Any] = {}
        latest_file = folder.last_name("*.json")
        self._unread = int(latest_file.removesuffix(".json")) if latest_file else 1

    def read(self) -> dict[str, Any]:
        with _LOCK:
            while self._folder.has(self._next_name):
                self._entries = json.loads(self._folder.read_text(self._next_name))
                self._unread += 1
            return self._entries

    def update(self, changes: dict[str, Any]) -> None:
        with _LOCK:
            text = json.dumps(self.read() | changes)
            self._folder.create_text(self._next_name, text)

    @property
    def _next_name(self) -> str:
        return f"{self._unread:012d}.json"
