"""Turns that keep two concurrent runs of one feed from landing the same interval.

A feed's turns are numbered marker files in a folder of its own.  A run takes
the next number, which the store creates only if it is absent, so of two runs
that try at once one gets it.  While a turn is open no later one is given,
until it is marked as done or has expired: a dead run blocks its feed for that
long only.  A run whose turn expired while it was busy finds a later turn
before it commits, and stops.

Ages are differences between times that the store itself has given to files,
so the clocks of the machines don't matter.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

#: A turn that is neither done nor renewed for this long may be taken over.
EXPIRY = timedelta(hours=6)
_TURN = re.compile(r"turn-(\d+)(\.done)?$")


class _Folder:
    """A folder of marker files, through Spark's filesystem layer."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.root = path
        self.store = self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.store.mkdirs(self.path(path))

    def create(self, name: str) -> bool:
        """Create an empty file; False if it is there already."""
        from py4j.protocol import Py4JJavaError

        try:
            return self.store.createNewFile(self.path(self.root, name))
        except Py4JJavaError as error:  # another run created it in between
            if "AlreadyExists" in str(error.java_exception):
                return False
            raise

    def now(self) -> int:
        """The store's own time, in epoch ms."""
        probe = self.path(self.root, f"time-{uuid.uuid4().hex}")
        self.store.createNewFile(probe)
        at = self.store.getFileStatus(probe).getModificationTime()
        self.store.delete(probe, False)
        return at

    def turns(self) -> dict[int, tuple[int, bool]]:
        """When each turn was taken, and whether it is done."""
        files = {s.getPath().getName(): s.getModificationTime() for s in self.store.listStatus(self.path(self.root))}
        return {int(m[1]): (at, f"{name}.done" in files) for name, at in files.items() if (m := _TURN.match(name)) and not m[2]}


@dataclass(frozen=True)
class Turn:
    folder: str
    number: int


def take(spark: SparkSession, path: str, source: str, obj: str, expiry: timedelta = EXPIRY) -> Turn | None:
    """The feed's next turn, or None while another run has one."""
    root = f"{path}/{source}/{obj}"
    folder = _Folder(spark, root)
    turns = folder.turns()
    last = max(turns, default=0)
    if last:
        taken, done = turns[last]
        if not done and folder.now() - taken < expiry.total_seconds() * 1000:
            return None
    return Turn(root, last + 1) if folder.create(f"turn-{last + 1}") else None


def holds(spark: SparkSession, turn: Turn) -> bool:
    """Whether nobody has taken over."""
    return max(_Folder(spark, turn.folder).turns(), default=0) == turn.number


def finish(spark: SparkSession, turn: Turn) -> None:
    _Folder(spark, turn.folder).create(f"turn-{turn.number}.done")
