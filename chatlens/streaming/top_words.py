"""A live top-k of the word counts, maintained from update-mode emissions.

Word totals only grow, so after a micro-batch the new top k lies among the top
k of the changed words and the previous top-k words that did not change (a
previous word that changed but is not among the top k changes is beaten by k
changed words).  Each micro-batch therefore needs a per-partition top k of its
changes, a semi-join of the changes against the k previous words (broadcast),
and a merge of two k-row sets; the change set is never shuffled and the
vocabulary never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.operators.reports import top_words
from chatlens.sources.envelopes import read_envelope_stream
from chatlens.sources.fs import delete_tree, make_folder
from chatlens.sources.result_tables import contents_path, create_result_table, latest_version, read_result_table
from chatlens.streaming.pipeline import StreamSettings, check_state_pairs, query_settings
from chatlens.streaming.running_counts import count_plans
from chatlens.streaming.sinks import Cached

TOP_WORDS_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


#: Small versions of the live table that stay for readers which began with them.
KEEP_VERSIONS = 5


class TopWordsSink:
    """Keep the current top ``k`` words in a result table.

    Every micro-batch with rows writes a version of ``k`` rows.  The newest
    ``KEEP_VERSIONS`` that this sink wrote stay; older ones have no readers left.
    ``created`` is the folder that tells that the table exists.
    """

    def __init__(self, table: str, k: int = 10, created: str | None = None):
        self.table = table
        self.k = k
        self.created = created
        self._written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_version(spark, self.table)
        if latest is not None and latest >= batch_id:
            batch.write.format("noop").mode("overwrite").save()
            self._note_creation(spark)
            return
        with Cached(batch):
            # Counting evaluates the whole batch, with its state commits.
            if batch.count() == 0:
                return
            changes = batch.select("word", "count")
            candidates = top_words(changes, self.k).select("word", "count")
            if latest is not None:
                previous = read_result_table(spark, self.table, TOP_WORDS_SCHEMA).select("word", "count")
                touched = changes.join(F.broadcast(previous.select("word")), "word", "left_semi")
                kept = previous.join(touched.select("word"), "word", "left_anti")
                candidates = candidates.unionByName(kept)
            create_result_table(top_words(candidates, self.k), self.table, batch_id)
        self._note_creation(spark)
        self._written.append(batch_id)
        while len(self._written) > KEEP_VERSIONS:
            delete_tree(spark, contents_path(self.table, self._written.pop(0)))

    def _note_creation(self, spark: SparkSession) -> None:
        if self.created is not None:
            make_folder(spark, self.created)
            self.created = None


def start_top_words(spark: SparkSession, settings: StreamSettings, stop_words: DataFrame | None,
                    k: int = 10):
    """Start the streaming query that keeps ``<output>/top_words`` current."""
    check_state_pairs(spark, settings, ["top_words"])
    envelopes = read_envelope_stream(
        spark, settings.source, settings.fmt, settings.max_files_per_trigger,
        settings.max_offsets_per_trigger, settings.source_options)
    counts = count_plans(envelopes, stop_words, settings.delay)["word_counts"]
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", settings.checkpoint("top_words"))
              .foreachBatch(TopWordsSink(settings.table("top_words"), k, settings.created("top_words"))))
    writer = writer.trigger(availableNow=True) if settings.available_now else \
        writer.trigger(processingTime=settings.trigger_interval)
    with query_settings(spark, settings.state_partitions):
        return writer.start()


def read_top_words(spark: SparkSession, output: str) -> DataFrame:
    """The latest top words under ``output`` (empty when none)."""
    return read_result_table(spark, f"{output.rstrip('/')}/top_words", TOP_WORDS_SCHEMA)
