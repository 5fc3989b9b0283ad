"""``foreachBatch`` sinks for the running counts.

:class:`UpsertSink` applies each micro-batch of changed totals to a keyed
result table.  A replayed batch id (after a crash between the table write and
the checkpoint commit) finds its version already written and leaves the table
unchanged.  :class:`EmissionLog` records what each micro-batch emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.sources.fs import delete_tree, make_folder
from chatlens.sources.result_tables import (
    CHANGED_IN, changes_path, contents_path, create_result_table, read_result_table, table_versions, upsert_result_table)

#: Versions of a Parquet table that stay readable for comparison or rollback.
KEEP_VERSIONS = 50


def _drain(batch: DataFrame) -> None:
    # A stateful micro-batch must be evaluated for its state to commit.
    batch.write.format("noop").mode("overwrite").save()


class Cached:
    """Cache a micro-batch for the block; release it only if this block cached it."""

    def __init__(self, batch: DataFrame):
        self.batch = batch
        self.owner = not batch.is_cached

    def __enter__(self) -> DataFrame:
        if self.owner:
            self.batch.persist()
        return self.batch

    def __exit__(self, *exc) -> None:
        if self.owner:
            self.batch.unpersist()


class UpsertSink:
    """Replace-or-insert each micro-batch into one result table (null-safe keys).

    The first batch with rows creates the table; empty batches write nothing.
    ``created`` names a folder that is made once the table exists, before the
    batch is committed, so that a table lost later is noticed.  A Parquet table keeps its newest ``keep_versions`` versions
    readable.  At twice as many, the whole contents of the oldest one to keep
    are written, so a table is rewritten once in ``keep_versions`` batches.
    What no kept version needs is deleted one such time later, when its readers
    have long ended, and only if this sink wrote it.
    """

    def __init__(self, table: str, key: str, fmt: str = "parquet",
                 keep_versions: int = KEEP_VERSIONS, created: str | None = None):
        if keep_versions < 1:
            raise ValueError("a table keeps at least one version")
        self.table = table
        self.key = key
        self.fmt = fmt
        self.keep_versions = keep_versions
        self.created = created
        self._versions: list[int] | None = None
        self._written: list[tuple[int, str]] = []
        self._obsolete: list[str] = []

    def _readable(self, spark) -> list[int]:
        if self._versions is None:
            base, changes = table_versions(spark, self.table)
            self._versions = changes if base is None else [base, *changes]
        return self._versions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.fmt == "parquet":
            versions = self._readable(spark)
            if versions and versions[-1] >= batch_id:
                _drain(batch)
                self._note_creation(spark)
                return
        with Cached(batch):
            # Counting evaluates the whole batch, with its state commits.
            if batch.count() == 0:
                return
            upsert_result_table(spark, batch, self.table, self.key, batch_id, self.fmt)
        self._note_creation(spark)
        if self.fmt == "parquet":
            versions.append(batch_id)
            self._written.append((batch_id, changes_path(self.table, batch_id)))
            if len(versions) >= 2 * self.keep_versions:
                self.delete_obsolete(spark)
                self.expire(spark, batch.drop(CHANGED_IN).schema)

    def apply_backlog(self, batches: DataFrame, number: str) -> None:
        """Apply many micro-batches at once; the column ``number`` holds the id of each row's batch.

        For Parquet tables.  The newest ``keep_versions`` batches become versions of their
        own, and the earlier ones together the version before these, which :meth:`expire`
        makes obsolete.  So the number of writes doesn't grow with that of the batches.
        """
        versions = self._readable(batches.sparkSession)
        if versions:
            batches = batches.where(F.col(number) > versions[-1])
        newest = (batches.where(F.col(number).isNotNull()).select(number).distinct()
                  .orderBy(F.desc(number)).limit(self.keep_versions + 1).collect())
        before = None
        for (batch_id,) in reversed(newest):
            own = F.col(number) <= batch_id if before is None else F.col(number) == batch_id
            self(batches.where(own).withColumnRenamed(number, CHANGED_IN), batch_id)
            before = batch_id

    def _note_creation(self, spark) -> None:
        if self.created is not None:
            make_folder(spark, self.created)
            self.created = None

    def expire(self, spark, schema) -> None:
        """Make the versions before the newest ``keep_versions`` obsolete."""
        versions = self._readable(spark)
        if len(versions) <= self.keep_versions:
            return
        self._versions = versions[-self.keep_versions:]
        oldest = self._versions[0]
        create_result_table(read_result_table(spark, self.table, schema, version=oldest), self.table, oldest)
        self._obsolete += [path for version, path in self._written if version <= oldest]
        self._written = [(oldest, contents_path(self.table, oldest)),
                         *(each for each in self._written if each[0] > oldest)]

    def delete_obsolete(self, spark) -> None:
        """Delete what :meth:`expire` found that no kept version needs."""
        while self._obsolete:
            delete_tree(spark, self._obsolete.pop())


class EmissionLog:
    """Write each micro-batch's changed totals as ``batch_id, target, key, count`` rows.

    Rows go to ``<path>/target=<target>/batch_id=<id>/`` with overwrite, so
    replaying a batch rewrites the same rows; read ``<path>`` as one table.
    """

    def __init__(self, path: str, target: str, key: str):
        self.path = path.rstrip("/")
        self.target = target
        self.key = key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col(self.key).alias("key"), F.col("count").cast("bigint").alias("count"))
         .write.mode("overwrite").parquet(f"{self.path}/target={self.target}/batch_id={batch_id}"))


class Fanout:
    """Call several sinks on the same micro-batch, evaluating it once."""

    def __init__(self, *sinks):
        self.sinks = sinks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with Cached(batch):
            for sink in self.sinks:
                sink(batch, batch_id)
