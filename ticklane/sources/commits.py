"""Atomic writes on a plain file system or object store.

Each write goes to a new directory and becomes visible only once its empty commit marker exists::

    <path>/commit=0000000007-000-1f3a9c2e/part-....parquet
    <path>/_commits/00000000/0000000007-000-1f3a9c2e.append.<tag>

Nothing is overwritten or deleted, so a job that fails midway leaves the previous result readable.
Markers are grouped into pages of 100 commit numbers, and a write lists only the last page. A number is
claimed just before its marker is written, so when two writes run concurrently, the second to finish fails.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from itertools import takewhile

from pyspark.sql import SparkSession

from ticklane.sources import files

COMMIT_COLUMN = "commit"
MARKERS_DIR = "_commits"

_PAGE_COMMITS = 100
_CLAIMS_DIR = "_claims"
_ATTEMPTS_DIR = "_attempts"


class ConcurrentWriteError(RuntimeError):
    """Another write committed after this one started or read the table. None of this write is committed."""


class CommitMode(StrEnum):
    """How a commit affects previously committed data."""

    APPEND = "append"
    REPLACE = "replace"
    REPLACE_PARTITIONS = "replace_partitions"


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write. A ``revision`` above 0 rewrites the commits up to ``number``."""

    number: int
    revision: int
    folder: str
    mode: CommitMode
    tag: str

    @property
    def name(self) -> str:
        """The commit's value in a table's ``commit`` column. Names sort in commit order."""
        return self.folder.rsplit("=", 1)[1]

    @property
    def label(self) -> str:
        """The file name of the commit marker."""
        return f"{self.name}.{self.mode}.{self.tag}"

    @property
    def marker(self) -> str:
        return f"{self.folder.rsplit('/', 1)[0]}/{MARKERS_DIR}/{_page_name(self.number)}/{self.label}"

    @classmethod
    def from_label(cls, file: str) -> "Commit":
        """Parse a commit from a file path of the form ``<root>/<dir>/<subdir>/<label>``."""
        root, _, _, label = file.rsplit("/", 3)
        name, mode, tag = label.split(".", 2)
        number, revision, _ = name.split("-")
        return cls(
            int(number),
            int(revision),
            f"{root}/{COMMIT_COLUMN}={name}",
            CommitMode(mode),
            tag,
        )


@dataclass(frozen=True)
class TransactionalOutput:
    """An output location written through atomic commits, independent of file format."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return sorted(self.newest_first())

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over completed commits, newest first, listing marker pages lazily."""
        return map(Commit.from_label, self._filed_backwards(MARKERS_DIR))

    def exists(self) -> bool:
        """Return whether anything has been committed."""
        return any(self.newest_first())

    def latest(self) -> Commit:
        """Return the latest completed commit."""
        for commit in self.newest_first():
            return commit
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def tagged(self, tag: str) -> Commit | None:
        """Return the commit with this tag, if any, searching back only as far as the tag's first write attempt."""
        attempt_path = f"{self.path}/{_ATTEMPTS_DIR}/{tag}"
        if not files.is_file(self.spark, attempt_path):
            return None
        min_commit_number = int(files.read_text(self.spark, attempt_path) or 0)
        candidate_commits = takewhile(
            lambda commit: commit.number >= min_commit_number, self.newest_first()
        )
        return next((commit for commit in candidate_commits if commit.tag == tag), None)

    @contextmanager
    def commit(
        self,
        mode: CommitMode = CommitMode.REPLACE,
        tag: str | None = None,
        rewriting: Commit | None = None,
    ) -> Iterator[str]:
        """Yield a new output directory and commit it if the block exits without an error.

        ``tag`` is an idempotency key that lets a retry detect that the work is already committed.
        ``rewriting`` orders the commit immediately after an existing one, before any later append.
        """
        number, revision = self._next_place(rewriting)
        if tag:
            files.create_if_absent(
                self.spark, f"{self.path}/{_ATTEMPTS_DIR}/{tag}", str(number)
            )
        version = f"{number:010d}-{revision:03d}"
        attempt_id = uuid.uuid4().hex[:8]
        commit = Commit(
            number,
            revision,
            f"{self.path}/{COMMIT_COLUMN}={version}-{attempt_id}",
            mode,
            tag or attempt_id,
        )
        yield commit.folder
        self._prepare(commit)
        if not files.create_if_absent(
            self.spark, f"{self.path}/{_CLAIMS_DIR}/{_page_name(number)}/{version}"
        ):
            raise ConcurrentWriteError(
                f"{self.path} was written to while this write was under way"
            )
        files.create_text(self.spark, commit.marker)

    def _prepare(self, commit: Commit) -> None:
        """Pre-commit hook for recording any metadata that readers need about the written directory."""

    def _next_place(self, rewriting: Commit | None) -> tuple[int, int]:
        claimed_versions = (
            tuple(map(int, claim_path.rsplit("/", 1)[1].split("-")))
            for claim_path in self._filed_backwards(_CLAIMS_DIR)
        )
        if rewriting:
            return (
                rewriting.number,
                next(
                    revision
                    for number, revision in claimed_versions
                    if number == rewriting.number
                )
                + 1,
            )
        return next(claimed_versions, (0, 0))[0] + 1, 0

    def _filed_backwards(self, folder: str) -> Iterator[str]:
        for page_dir in reversed(files.glob(self.spark, self.path, f"{folder}/[0-9]*")):
            yield from reversed(files.glob(self.spark, page_dir, "[0-9]*"))


def _page_name(commit_number: int) -> str:
    return f"{commit_number // _PAGE_COMMITS:08d}"
