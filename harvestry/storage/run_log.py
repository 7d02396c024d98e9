"""Track the completed steps of a run so that a restart can skip them."""

import logging
from collections.abc import Callable

from harvestry.storage.location import Location

log = logging.getLogger(__name__)

_FINISHED = "finished"
_REOPENED = "reopened"


class RunLog:
    """Stores one marker file per step. A missing or partially written marker means incomplete."""

    def __init__(self, marker_dir: Location):
        self._folder = marker_dir

    def is_finished(self, step: str) -> bool:
        """Return whether the step is marked finished and can be skipped on restart."""
        return (self._folder / step).read_text() == _FINISHED

    def has_run(self, step: str) -> bool:
        """Return whether the step has completed, even if it was later marked for a rerun."""
        return (self._folder / step).read_text() in (_FINISHED, _REOPENED)

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run the action and mark the step finished, unless it is already finished."""
        if self.is_finished(step):
            log.info("step %s is finished already", step)
            return
        action()
        (self._folder / step).write_text(_FINISHED)
        log.info("step %s finished", step)

    def reopen(self, step: str) -> None:
        """Mark a finished step to be rerun on the next restart."""
        (self._folder / step).write_text(_REOPENED)
