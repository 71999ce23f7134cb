"""Cross-process exclusive locks for jobs and tables, backed by lease files in a shared directory."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleetledger.sources.files import Folder, unique_name

LEASE_SECONDS = 300.0


class LockHeldError(RuntimeError):
    """Raised when the lock is already held."""


@contextmanager
def exclusive(
    spark: SparkSession,
    path: str,
    wait_seconds: float = 0.0,
    lease_seconds: float = LEASE_SECONDS,
) -> Iterator[None]:
    """Acquire and hold the lock in directory ``path``, or raise ``LockHeldError`` after ``wait_seconds``.

    Each contender writes its own lease file and backs off if it finds another active one, so no atomic create is
    needed. The holder renews its lease periodically. A crashed process's lease expires after ``lease_seconds``.
    """
    lock_dir = Folder(spark, path)
    lease_file = f"claim-{unique_name()}"
    deadline = time.monotonic() + wait_seconds
    while not _try_acquire(lock_dir, lease_file, lease_seconds):
        if time.monotonic() >= deadline:
            raise LockHeldError(f"another run holds the lock {path}")
        time.sleep(random.uniform(0.1, 1.0))

    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 5):
            lock_dir.touch(lease_file)

    renewal_thread = threading.Thread(
        target=renew_lease, name="lock-renewal", daemon=True
    )
    renewal_thread.start()
    try:
        yield
    finally:
        released.set()
        renewal_thread.join()
        lock_dir.remove_file(lease_file)


def _try_acquire(lock_dir: Folder, lease_file: str, lease_seconds: float) -> bool:
    lock_dir.touch(lease_file)
    expiry_cutoff = lock_dir.modified_at(lease_file) - lease_seconds
    renewal_times = [
        lock_dir.modified_at(name) for name in lock_dir.names() if name != lease_file
    ]
    if any(
        renewed_at is not None and renewed_at > expiry_cutoff
        for renewed_at in renewal_times
    ):
        lock_dir.remove_file(lease_file)
        return False
    return True
