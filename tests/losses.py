"""Fault injection for simulating executor loss."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_shuffle_output(spark, losses: int):
    """Simulate executor loss by unregistering all shuffle output up to `losses` times while the block runs.

    Each failure is injected as soon as a new shuffle completes, so the output is lost before downstream tasks fetch it.
    """
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    lost_shuffle_ids = []

    def inject_failures() -> None:
        last_id = spark._jsc.sc().newShuffleId()
        while len(lost_shuffle_ids) < losses and not stop_event.wait(0.002):
            completed_ids = [
                shuffle_id
                for shuffle_id in range(last_id + 1, last_id + 6)
                if is_complete(shuffle_id)
            ]
            if completed_ids:
                tracker.removeOutputsOnExecutor(spark._jsc.sc().env().executorId())
                lost_shuffle_ids.append(last_id := max(completed_ids))

    def is_complete(shuffle_id: int) -> bool:
        missing_partitions = tracker.findMissingPartitions(shuffle_id)
        return missing_partitions.isDefined() and missing_partitions.get().isEmpty()

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert lost_shuffle_ids
