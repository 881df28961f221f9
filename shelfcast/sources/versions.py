"""Versioned outputs with commits that stay atomic however and whenever a job is interrupted.

Each write goes to a new directory and becomes visible once its empty commit marker exists under ``_commits``.
Readers never see partial writes, and reruns ignore uncommitted data from failed runs. Nothing is ever
deleted or renamed, which also suits object stores. Each output supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfcast.sources.folders import iter_names_descending, touch

log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed write covering versions ``since`` through ``number``. ``batch_no`` is set for streaming writes."""

    number: int
    since: int
    is_merger: bool
    batch_no: int | None
    path: str


class VersionedFolder:
    """A directory of numbered versions, each a full overwrite, an append, or a compaction of the latest parts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def newest_first(self, below: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first. Streams create thousands, so callers should stop early."""
        for name in iter_names_descending(
            self.spark,
            f"{self.path}/_commits",
            None if below is None else _format_version_prefix(below),
        ):
            number, kind, *_ = name.removeprefix("version=").split("-")
            since = {"full": 0, "part": number}.get(kind, kind.removeprefix("since"))
            _, _, batch_no = name.partition("-batch")
            batch_no = int(batch_no) if batch_no else None
            yield Version(
                int(number),
                int(since),
                kind.startswith("since"),
                batch_no,
                f"{self.path}/{name}",
            )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.newest_first())

    def latest(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        latest = next(self.newest_first(), None)
        if latest is None:
            raise FileNotFoundError(
                f"nothing has been completely written to {self.path}"
            )
        return latest

    def live(self) -> list[Version]:
        """Return the versions that make up the current snapshot, newest first."""
        live_versions, versions = [], self.newest_first()
        while version := next(versions, None):
            live_versions.append(version)
            if version.since == 0:
                break
            if version.is_merger:
                versions = self.newest_first(below=version.since)
        return live_versions

    def superseded(self) -> list[Version]:
        """Return the versions that new readers no longer need and a retention job may expire."""
        live_versions = self.live()
        return (
            [
                version
                for version in self.newest_first(below=live_versions[0].number)
                if version not in live_versions
            ]
            if live_versions
            else []
        )

    def holds(self, batch_no: int) -> bool:
        """Return whether a streaming batch is already committed. Spark only ever replays the last batch."""
        last_batch_no = next(
            (
                version.batch_no
                for version in self.newest_first()
                if version.batch_no is not None
            ),
            -1,
        )
        if last_batch_no > batch_no:
            raise RuntimeError(
                f"{self.path} is at batch {last_batch_no}, the stream at {batch_no}: wrong or lost checkpoint"
            )
        return last_batch_no == batch_no

    @contextmanager
    def new_version(
        self,
        batch_no: int | None = None,
        replaces: bool = True,
        since: int | None = None,
    ) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an exception.

        If ``since`` is set, the new version must contain the data from that version onward, and replaces only that range.
        """
        number = self.latest().number + 1 if self.exists() else 0
        kind = f"since{since}" if since is not None else "full" if replaces else "part"
        name = f"{_format_version_prefix(number)}-{kind}-{uuid.uuid4().hex[:12]}"
        if batch_no is not None:
            name += f"-batch{batch_no}"
        yield f"{self.path}/{name}"
        touch(self.spark, f"{self.path}/_commits/{name}")
        log.info("committed %s/%s", self.path, name)


def _format_version_prefix(number: int) -> str:
    return f"version={number:012d}"
