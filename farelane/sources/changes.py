"""In-process change notifications for tables and registries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Hashable

log = logging.getLogger(__name__)

_subscribers: dict[Hashable, tuple[Collection[str], Callable[[], object]]] = {}


def subscribe_to_changes(
    subscriber: Hashable, paths: Collection[str], callback: Callable[[], object]
) -> None:
    """Register `callback` for changes to `paths`, replacing the subscriber's previous entry."""
    _subscribers[subscriber] = (paths, callback)


def notify_subscribers(path: str) -> None:
    """Notify subscribers of a qualified path. Their errors are logged and never fail the writer."""
    for subscriber, (paths, callback) in list(_subscribers.items()):
        if path in paths:
            try:
                callback()
            except Exception:
                log.exception("%s could not follow a change of %s", subscriber, path)
