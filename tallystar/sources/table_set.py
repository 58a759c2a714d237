"""Groups of tables that must stay consistent with each other, such as a store or a star schema."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tallystar.schemas import Schema
from tallystar.sources.filesystem import Location
from tallystar.sources.table import Table, IncompleteWriteError


class TableSet:
    """Tables under one folder, with a state file that tracks whether they are consistent.

    A job marks a write as in progress, writes its tables and then commits a new version of the
    set. If it fails before the commit, readers reject the set until the job is rerun.
    """

    def __init__(self, location: Location):
        self.location = location
        self.spark = location.spark
        self._state_file = location / "_STATE.json"

    def table(
        self, name: str, schema: Schema, partition_by: str | None = None, *sort_by: str
    ) -> Table:
        return Table(self.location / name, schema, partition_by, sort_by)

    def version(self) -> str:
        """Return the current version ID, which changes with every completed write."""
        state = self._state()
        if "version" not in state:
            job = state.get("writing", "the first load")
            raise IncompleteWriteError(
                f"{self.location.path} is incomplete: {job} has not finished"
            )
        return state["version"]

    def is_built_from(self, source_version: str) -> bool:
        """Return whether the set is complete and was last built from this version of its input."""
        return self._state().get("source") == source_version

    @contextmanager
    def reading(self) -> Iterator[None]:
        """Fail if the set is incomplete, or if it changes within the block."""
        version = self.version()
        yield
        if self.version() != version:
            raise IncompleteWriteError(
                f"{self.location.path} was rewritten while it was being read"
            )

    @contextmanager
    def rebuilding(self, source_version: str | None = None) -> Iterator[None]:
        """Wrap a full rebuild, which replaces every table and so can start from any state."""
        self._set_state(writing="a full rebuild")
        yield
        self._set_state(version=uuid.uuid4().hex, source=source_version)

    @contextmanager
    def updating(self, job: str, follows: "TableSet | None" = None) -> Iterator[None]:
        """Wrap an incremental update. The set must be complete unless ``job`` is being retried.

        If ``follows`` gives an upstream set, this set must be in sync with it before the update
        and is marked as in sync afterwards.
        """
        if self._state().get("writing") != job:
            self.version()
            if follows and not self.is_built_from(follows.version()):
                raise IncompleteWriteError(
                    f"rebuild {self.location.path}: its input has changed"
                )
        self._set_state(writing=job)
        yield
        self._set_state(version=uuid.uuid4().hex, source=follows and follows.version())

    def _set_state(self, **state: str | None) -> None:
        self._state_file.write_text(json.dumps(state))

    def _state(self) -> dict[str, str]:
        if not self._state_file.exists():
            return {}
        try:
            return json.loads(self._state_file.read_text())
        except json.JSONDecodeError:
            return {}
