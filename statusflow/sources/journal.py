"""Small records and claims in a folder of shared storage.

A job that changes a table notes here what it is about to write, so that the
next job can finish it if this one stops. Files are reached through Hadoop's file
system, so the folder may be in any store that Spark writes to. Only files made
by this process are ever deleted; those of others are marked as over.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_THREAD_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)
_OWN: set[str] = set()


class Journal:
    """Named records of one table, each open until it is closed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, *names: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))

    def _fs(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, *folder: str) -> dict[str, int]:
        """File names in a folder, with the time each was last changed."""
        fs, path = self._fs(), self._path(*folder)
        try:
            return {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(path)} if fs.exists(path) else {}
        except Py4JJavaError:
            if not fs.exists(path):
                return {}
            raise

    def _create(self, *names: str) -> bool:
        """Make an empty file; False if there is one already."""
        fs, path = self._fs(), self._path(*names)
        try:
            return fs.createNewFile(path)
        except Py4JJavaError:
            if fs.exists(path):  # another application was faster
                return False
            raise

    def open(self, kind: str, content: dict) -> str:
        """Write a record under a new name. It appears whole or not at all."""
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        fs, made = self._fs(), self._path(kind, f"_{name}")
        out = fs.create(made, True)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        if not fs.rename(made, self._path(kind, name)):
            raise OSError(f"could not write a record to {self.folder}")
        _OWN.add(f"{self.folder}/{kind}/{name}")
        return name

    def records(self, kind: str, closed: bool = False) -> dict[str, dict]:
        """Open records by name, oldest first; with ``closed``, instead those
        that another process than their own has closed."""
        names = self._names(kind)
        wanted = sorted(n for n in names if n[0] != "_" and "." not in n and (f"{n}.closed" in names) == closed)
        fs, read = self._fs(), self.spark._jvm.org.apache.commons.io.IOUtils.toString
        out = {}
        for name in wanted:
            stream = fs.open(self._path(kind, name))
            out[name] = json.loads(read(stream, "UTF-8"))
            stream.close()
        return out

    def close(self, kind: str, name: str) -> bool:
        """Close a record. Returns whether this process had written it."""
        own = f"{self.folder}/{kind}/{name}" in _OWN
        if own:
            self._fs().delete(self._path(kind, name), False)
        else:
            self._create(kind, f"{name}.closed")
        return own

    def mark(self, kind: str, name: str, label: str) -> bool:
        """Put a label on a record; False if it has it already."""
        return self._create(kind, f"{name}.{label}")

    @contextmanager
    def claim(self, wait_seconds: float, stale_seconds: float) -> Iterator[None]:
        """Hold the only right to change the table.

        Threads of one application wait for a lock, other applications for the
        claim file. Its holder renews the file's time; one that has not changed
        for ``stale_seconds`` belongs to a job that was killed, and is passed over.
        """
        deadline = time.monotonic() + wait_seconds
        lock = _THREAD_LOCKS[self.folder]
        if not lock.acquire(timeout=wait_seconds):
            raise TimeoutError(f"another run still holds {self.folder}")
        try:
            number = self._win(deadline, stale_seconds)
            ended = threading.Event()
            renewal = threading.Thread(target=self._renew, args=(number, ended, stale_seconds / 4), daemon=True)
            renewal.start()
            try:
                yield
            finally:
                ended.set()
                renewal.join()
                self._fs().delete(self._path("claims", number), False)
        finally:
            lock.release()

    def _win(self, deadline: float, stale_seconds: float) -> str:
        """Create the next claim file once no earlier one is alive."""
        watched: dict[str, tuple[int, float]] = {}
        while True:
            names, now = self._names("claims"), time.monotonic()
            alive = [n for n in names if n.isdigit() and f"{n}.over" not in names]
            if not alive:
                number = str(max((int(n.split(".")[0]) for n in names), default=0) + 1)
                if self._create("claims", number):
                    return number
                continue
            for name in alive:
                if watched.get(name, (None,))[0] != names[name]:
                    watched[name] = (names[name], now)
                elif now - watched[name][1] > stale_seconds:
                    self._create("claims", f"{name}.over")
            if now > deadline:
                raise TimeoutError(f"another run still holds {self.folder}")
            time.sleep(min(0.5, stale_seconds / 4))

    def _renew(self, number: str, ended: threading.Event, every: float) -> None:
        while not ended.wait(every):
            self._fs().setTimes(self._path("claims", number), int(time.time() * 1000), -1)
