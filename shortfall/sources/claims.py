"""Exclusive locks (claims) on output folders, so that concurrent runs never write to the same one.

Claims are sequentially numbered lock files. A run acquires the lock by atomically creating the next number, rewrites
that file periodically as a heartbeat, and writes a release marker on exit, whether it succeeded or failed. A run that
finds an unreleased claim polls it. Any activity makes the new run fail; if the heartbeat times out, the holder is
presumed dead and the new run takes over. This needs no synchronized clocks and no manual cleanup of stale locks.
"""

import logging
import threading
import time
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from shortfall.sources import storage

log = logging.getLogger(__name__)

HEARTBEAT_SECONDS = 2.0
# Heartbeat timeout after which the lock holder is presumed dead.
PATIENCE_SECONDS = 60.0


class FolderInUse(RuntimeError):
    """Another run is writing the folder."""


@dataclass(frozen=True)
class Claim:
    spark: SparkSession
    folder: str
    number: int

    @property
    def path(self) -> str:
        return f"{self.folder}/_claims/{self.number}"

    @property
    def release_path(self) -> str:
        return f"{self.path}.released"

    def following(self) -> "Claim":
        return Claim(self.spark, self.folder, self.number + 1)

    def confirm(self) -> None:
        """Raise if another run has taken over the lock. Call before committing, to fence off a run that timed out."""
        if storage.exists(self.spark, self.following().path):
            raise FolderInUse(
                f"another run has taken over {self.folder}; this one stops without recording its work"
            )


@contextmanager
def claimed(spark: SparkSession, folder: str) -> Iterator[Claim]:
    """Lock `folder` for the duration of the block, or raise `FolderInUse` before anything is written."""
    latest_claim = _find_latest_claim(spark, folder)
    claim = latest_claim.following()
    app_id = spark.sparkContext.applicationId
    if (
        latest_claim.number and _is_claim_active(latest_claim)
    ) or not storage.create_new(spark, claim.path):
        raise FolderInUse(
            f"another run is writing {folder}; start again once it has ended"
        )
    stop_event = threading.Event()

    def send_heartbeats() -> None:
        while not stop_event.wait(HEARTBEAT_SECONDS):
            try:
                storage.write_file(spark, claim.path, app_id)
            except Py4JError:
                log.warning("could not renew the claim on %s", folder)

    heartbeat_thread = threading.Thread(
        target=send_heartbeats, name="claim-heartbeat", daemon=True
    )
    heartbeat_thread.start()
    try:
        yield claim
        claim.confirm()
    finally:
        stop_event.set()
        heartbeat_thread.join()
        storage.write_file(spark, claim.release_path, app_id)


def _find_latest_claim(spark: SparkSession, folder: str) -> Claim:
    """Return the latest claim, or claim 0 if there is none. Numbers are contiguous, which allows exponential search."""

    def is_unused(number: int) -> bool:
        return not storage.exists(spark, Claim(spark, folder, number).path)

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return Claim(
        spark,
        folder,
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused) - 1,
    )


def _is_claim_active(claim: Claim) -> bool:
    def get_claim_state() -> tuple:
        return storage.exists(
            claim.spark, claim.release_path
        ), storage.get_file_version(claim.spark, claim.path)

    is_released, _ = initial_state = get_claim_state()
    if is_released:
        return False
    deadline = time.monotonic() + PATIENCE_SECONDS
    while time.monotonic() < deadline:
        time.sleep(HEARTBEAT_SECONDS / 4)
        if get_claim_state() != initial_state:
            return True
    log.warning(
        "taking over %s from a run that has been silent for %d seconds",
        claim.folder,
        PATIENCE_SECONDS,
    )
    return False
