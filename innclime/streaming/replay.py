"""Replays stored records to a running job in order, regardless of file order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from innclime.session import tuned
from innclime.sources.folders import Folder
from innclime.sources.outputs import UNSORTED_WRITE_CONF, BatchLog
from innclime.streaming.jobs import StreamJob


class Replay:
    """Streams ``records`` one slice at a time. ``key_columns`` uniquely identify a record."""

    def __init__(self, folder: Folder, records: DataFrame, key_columns: Sequence[str]):
        self._records = records
        self._identity = list(key_columns)
        self._played = BatchLog(folder, records.schema)
        self.stream = self._played.stream(bounded=False)

    def play(self, job: StreamJob, slice_number: Column) -> None:
        """Run the job on the records not yet replayed, completing each slice before the next."""
        pending = self._records.join(self._played.read(), self._identity, "left_anti")
        staging_dir = self._played.folder.staging()
        sliced = pending.withColumn("slice", slice_number)
        with tuned(sliced.sparkSession, UNSORTED_WRITE_CONF):
            sliced.write.partitionBy("slice").parquet(staging_dir.path)
        query = job.start(timedelta(0))
        try:
            query.processAllAvailable()
            for slice_id in staging_dir.numbers("slice"):
                next_batch_dir = self._played.batch_folder(self._played.next_batch())
                (staging_dir / f"slice={slice_id}").move_to(next_batch_dir)
                # The first call may return based on a file listing taken just before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
