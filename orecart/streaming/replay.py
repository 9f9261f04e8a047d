"""Backfill a new streaming job by replaying existing tables through it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise, product
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from orecart.session import run_concurrently
from orecart.sources.files import FileSystem
from orecart.streaming.job import StreamJob


def replay(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Split ``tables`` into batches, then deliver each batch to the job's inboxes and process it.

    Each row is assigned to exactly one batch by hash, so every batch contains a mix of old and new rows.

    Args:
        batches_per_run: Number of batches to process in each run. Between runs the job is stopped and
            restarted from its checkpoint, as it would be for a maintenance window.
    """
    batches = list(product(tables, range(sum(batches_per_run))))
    replay_id = f"replay-{uuid4().hex}"

    def get_staging_path(name: str, batch_id: int) -> str:
        return f"{job.inboxes[name]}-{replay_id}/{batch_id}"

    def stage_batch(name: str, batch_id: int) -> None:
        # A few extra scans are cheaper than the sort required by a single partitioned write.
        df = tables[name]
        df.filter(
            pmod(xxhash64(*df.columns), sum(batches_per_run)) == batch_id
        ).write.parquet(get_staging_path(name, batch_id))

    run_concurrently(job.spark, *(partial(stage_batch, *batch) for batch in batches))
    filesystems = {name: FileSystem(job.spark, job.inboxes[name]) for name in tables}
    for name, fs in filesystems.items():
        fs.make_folder(job.inboxes[name])

    for start, end in pairwise(accumulate(batches_per_run, initial=0)):
        with job.running() as queries:
            for batch_id in range(start, end):
                for name, fs in filesystems.items():
                    fs.move(
                        get_staging_path(name, batch_id),
                        f"{job.inboxes[name]}/{replay_id}-{batch_id}",
                    )
                for query in queries:
                    query.processAllAvailable()
