"""Graceful shutdown on SIGINT (Ctrl-C)."""

from __future__ import annotations

import signal
import threading


class InterruptHandler:
    """Context manager in which the first SIGINT sets `requested` and restores the previous handler.

    PySpark's own handler would cancel running batches and raise in the middle of a Spark call.
    Python delivers signals only to the main thread, so on other threads only `send` has an effect.
    """

    def __init__(self):
        self.requested = False
        self._usual_handler = None

    def __enter__(self) -> InterruptHandler:
        if threading.current_thread() is threading.main_thread():
            self._usual_handler = signal.signal(signal.SIGINT, self._handle)
        return self

    def __exit__(self, *_) -> None:
        if self._usual_handler is not None:
            signal.signal(signal.SIGINT, self._usual_handler)
            self._usual_handler = None

    def send(self) -> None:
        """Request shutdown as Ctrl-C would. Can be called from any thread."""
        if self._usual_handler is None:
            self.requested = True
        else:
            signal.raise_signal(signal.SIGINT)

    def _handle(self, *_) -> None:
        self.requested = True
        self.__exit__()
