"""Replay a table's history as a stream, in batches ordered by ingestion time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from waferline.functions.instants import utc_month
from waferline.sources.scratch import new_scratch_path


class MonthlyReplay:
    """Replays a DataFrame through ``stream``, one UTC month of ``ingested_at`` at a time."""

    def __init__(self, df: DataFrame) -> None:
        replay_dir = new_scratch_path(df.sparkSession, "replay")
        self._rows = df
        self._waiting = replay_dir / "waiting"
        self._inbox = replay_dir / "inbox"
        monthly_df = df.withColumn("month", utc_month("ingested_at"))
        monthly_df.write.partitionBy("month").parquet(str(self._waiting))
        self._inbox.make_folder()
        reader = df.sparkSession.readStream.schema(df.schema)
        self.stream = reader.parquet(str(self._inbox), recursiveFileLookup=True)

    def deliveries(self) -> Iterator[str]:
        """Publish each month to the stream, oldest first, yielding so a job can process it.

        A month may contain any number of files. An empty table produces one empty batch.
        """
        month_dirs = [
            path for path in self._waiting.children() if path.name.startswith("month=")
        ]
        if not month_dirs:
            month_dirs = [self._waiting / "nothing"]
            self._rows.limit(0).write.parquet(str(month_dirs[0]))
        for month_dir in month_dirs:
            month = month_dir.name.removeprefix("month=")
            month_dir.move_to(self._inbox / month)
            yield month
