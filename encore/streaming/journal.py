"""A journal of the steps of a repeated run, by which a run that stopped is completed by the next."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from encore.sources.files import Files


class StepJournal:
    """Records each finished step together with what it covered, such as the last batch of every table it read.

    A step is due if its latest record covers something else. Records are small files, one per finished step,
    numbered in order; an unfinished step has none, so it runs again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.files, self.path = Files(spark), path.rstrip("/")

    def covered(self, step: str) -> dict | None:
        """What the step covered when it last finished."""
        done = [n for n in self.files.names(f"{self.path}/{step}") if n.endswith(".json")]
        return json.loads(self.files.read_text(f"{self.path}/{step}/{done[-1]}")) if done else None

    def run(self, step: str, covers: dict, action: Callable[[], object]) -> bool:
        """Take the step unless it is done for ``covers``; tell whether it was taken."""
        if self.covered(step) == covers:
            return False
        action()
        number = sum(n.endswith(".json") for n in self.files.names(f"{self.path}/{step}"))
        self.files.write_text(f"{self.path}/{step}/{number:08d}.json", json.dumps(covers))
        return True
