"""What jobs tell whoever runs them: row counts, costs and profiles.

Messages go to the standard error stream through the logger ``dinelytics.report``.
Set its level or handlers to send them elsewhere.
"""

from __future__ import annotations

import logging
import sys


class _Output(logging.StreamHandler):
    """Writes to what is the standard error stream at that time."""

    def __init__(self) -> None:
        logging.Handler.__init__(self)

    @property
    def stream(self):
        return sys.stderr


_log = logging.getLogger("dinelytics.report")
_log.setLevel(logging.INFO)
_log.propagate = False
_log.addHandler(_Output())


def report(message: str, *values: object) -> None:
    """Tell ``message`` with its values filled in."""
    _log.info(message, *values)
