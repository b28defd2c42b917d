"""Current workbook of every plan, kept up to date from upload notifications.

The current-plans table is stored as Parquet partitioned by a hash bucket of
the plan. An upsert reads only the buckets its uploads touch, merges them with
the uploads by rank (``max``), cuts the lineage with a reliable checkpoint and
replaces exactly those buckets. Because the merge is a ``max``, applying the
same uploads twice, in another order, or late changes nothing: a streaming
batch that is replayed after a restart leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathcast.plans.uploads import CURRENT_COLUMNS, current_revisions, distinct_uploads, merge_current
from pathcast.sources.tables import UPLOAD_SCHEMA

DEFAULT_BUCKETS = 64

CURRENT_SCHEMA = T.StructType([
    T.StructField("utility_code", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("workbook_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("bucket", T.IntegerType()),
])


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("utility_code", "plan_name"), F.lit(buckets)).cast("int")


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table folder exists (dynamic partition overwrite leaves no marker file at its root)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_current_plans(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).select(*CURRENT_COLUMNS)


def upsert_current_plans(spark: SparkSession, uploads: DataFrame, path: str,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``uploads`` into the current-plans table at ``path`` and return the whole table."""
    incoming = current_revisions(distinct_uploads(uploads)).withColumn("bucket", _bucket(buckets))
    if _table_exists(spark, path):
        touched = incoming.select("bucket").distinct()
        existing = spark.read.schema(CURRENT_SCHEMA).parquet(path).join(touched, "bucket", "left_semi")
        merged = merge_current(existing, incoming).withColumn("bucket", _bucket(buckets))
    else:
        merged = incoming
    # Cut the lineage to the files about to be replaced before overwriting them.
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return read_current_plans(spark, path)


def stream_current_plans(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                         files_per_batch: int = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Run the upload stream from ``source`` to completion and return the current-plans table.

    Each micro-batch is upserted with ``foreachBatch``; progress is kept in
    ``checkpoint_path``, so a stopped stream resumes where it left off, and a
    replayed batch is harmless because the upsert is idempotent.
    """
    stream = (spark.readStream.schema(UPLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_current_plans(batch.sparkSession, batch, table_path, buckets)

    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current_plans(spark, table_path)
