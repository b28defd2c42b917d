"""Plans, revisions and upload notifications.

A plan is ``(utility_code, plan_name)``, compared exactly. Its uploads rank by
``revision``, then ``received_at``, then ``upload_id``, all descending; the top
one is current. The ranking is a struct, so "current" is a ``max`` aggregate:
associative and commutative, hence independent of arrival order and of merging
the same uploads again, and computed with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAN = ["utility_code", "plan_name"]
CURRENT_COLUMNS = ["utility_code", "plan_name", "upload_id", "workbook_id", "revision", "received_at"]


def rank_struct() -> F.Column:
    """Upload rank: larger is better. ``upload_id`` is unique, so later fields never decide."""
    return F.struct("revision", "received_at", "upload_id", "workbook_id")


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """Repeated notifications carry the same ``upload_id`` and are copies; keep one."""
    return uploads.dropDuplicates(["upload_id"])


def current_revisions(uploads: DataFrame) -> DataFrame:
    """One row per plan: its highest-ranked upload."""
    best = uploads.groupBy(*PLAN).agg(F.max(rank_struct()).alias("best"))
    return best.select(*PLAN, "best.upload_id", "best.workbook_id", "best.revision", "best.received_at")


def merge_current(current: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert uploads into a current-plans table: new plans are inserted, a plan is replaced only when outranked."""
    return current_revisions(current.select(*CURRENT_COLUMNS).unionByName(uploads.select(*CURRENT_COLUMNS)))


# Receipt-order scans run over range partitions of this many chunks, so even a
# plan holding a large share of all uploads is split into bounded pieces.
SCAN_CHUNKS = 64


def _chunked(uploads: DataFrame, chunks: int) -> DataFrame:
    """Distinct uploads with their rank and a ``chunk``: a range partition in (plan, receipt) order.

    Range partitioning splits a plan's uploads into contiguous receipt-order
    pieces of bounded size. The chunk number is fixed by storing the result
    (checkpoint), so every later step sees the same chunks.
    """
    ordered = distinct_uploads(uploads).withColumn("rank", rank_struct()).repartitionByRange(
        chunks, *PLAN, "received_at", "upload_id")
    return ordered.withColumn("chunk", F.spark_partition_id()).checkpoint(eager=True)


def _arrivals(uploads: DataFrame, chunks: int = SCAN_CHUNKS) -> DataFrame:
    """Distinct uploads in receipt order with the plan's best rank before each arrival.

    ``prior_best`` is a running max over earlier arrivals of the plan, computed
    in two levels: within each chunk by a window, plus the best rank of the
    plan's earlier chunks from a window over one summary row per chunk. No
    window partition is larger than a chunk. An upload becomes current when it
    outranks ``prior_best``.
    """
    rows = _chunked(uploads, chunks)
    in_chunk = Window.partitionBy(*PLAN, "chunk").orderBy("received_at", "upload_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summaries = rows.groupBy(*PLAN, "chunk").agg(F.max("rank").alias("chunk_best"))
    carry = summaries.withColumn(
        "carry_in", F.max("chunk_best").over(
            Window.partitionBy(*PLAN).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select(*PLAN, "chunk", "carry_in")
    scanned = rows.withColumn("prior_in_chunk", F.max("rank").over(in_chunk)).join(carry, [*PLAN, "chunk"])
    return scanned.withColumn("prior_best", F.greatest("carry_in", "prior_in_chunk")).withColumn(
        "became_current", F.col("prior_best").isNull() | (F.col("rank") > F.col("prior_best")))


def plan_revision_history(uploads: DataFrame, chunks: int = SCAN_CHUNKS) -> DataFrame:
    """Each upload that became current, valid until the next one that did.

    The next one is found within the chunk by ``lead``, or else as the first
    upload that became current in a later chunk of the plan.
    """
    became = _arrivals(uploads, chunks).filter("became_current")
    in_chunk = Window.partitionBy(*PLAN, "chunk").orderBy("received_at", "upload_id")
    firsts = became.groupBy(*PLAN, "chunk").agg(F.min("received_at").alias("first_received"))
    later = firsts.withColumn(
        "next_chunk_first", F.min("first_received").over(
            Window.partitionBy(*PLAN).orderBy("chunk").rowsBetween(1, Window.unboundedFollowing))
    ).select(*PLAN, "chunk", "next_chunk_first")
    return became.withColumn("lead_in_chunk", F.lead("received_at").over(in_chunk)).join(
        later, [*PLAN, "chunk"]).select(
        *PLAN, "upload_id", "workbook_id", "revision",
        F.col("received_at").alias("valid_from"),
        F.coalesce("lead_in_chunk", "next_chunk_first").alias("valid_to"))


def out_of_order_uploads(uploads: DataFrame, chunks: int = SCAN_CHUNKS) -> DataFrame:
    """Uploads outranked on arrival by the plan's current upload; they never became current."""
    late = _arrivals(uploads, chunks).filter(~F.col("became_current"))
    return late.select(
        "upload_id", *PLAN, "revision", "received_at",
        F.col("prior_best.upload_id").alias("current_upload_id"),
        F.col("prior_best.revision").alias("current_revision"))


def cell_workbooks(cells: DataFrame) -> DataFrame:
    """Distinct workbooks that have at least one cell (partial aggregation before the shuffle)."""
    return cells.select("workbook_id").distinct()


def undecoded_uploads(uploads: DataFrame, cells: DataFrame) -> DataFrame:
    distinct = distinct_uploads(uploads)
    current = current_revisions(distinct).select("upload_id").withColumn("is_current", F.lit(True))
    missing = distinct.join(cell_workbooks(cells), "workbook_id", "left_anti")
    return missing.join(current, "upload_id", "left").select(
        "upload_id", "workbook_id", *PLAN, "revision", "received_at",
        F.coalesce("is_current", F.lit(False)).alias("is_current"))


def workbook_catalog(uploads: DataFrame, sheet_totals: DataFrame, load_status: DataFrame) -> DataFrame:
    """One row per workbook with cells or uploads.

    ``sheet_totals`` has one row per ``(workbook_id, sheet)`` with its distinct
    cell count ``n_cells``.
    """
    distinct = distinct_uploads(uploads)
    best = distinct.groupBy("workbook_id").agg(
        F.max(F.struct("revision", "received_at", "upload_id", "utility_code", "plan_name")).alias("b"))
    best = best.select("workbook_id", "b.utility_code", "b.plan_name", "b.revision")
    sizes = sheet_totals.groupBy("workbook_id").agg(
        F.count("*").alias("n_sheets"), F.sum("n_cells").alias("n_cells"))
    current = current_revisions(distinct).select("workbook_id").distinct().withColumn("is_current", F.lit(True))
    ids = sizes.select("workbook_id").unionByName(distinct.select("workbook_id")).distinct()
    joined = (ids.join(best, "workbook_id", "left").join(sizes, "workbook_id", "left")
              .join(load_status.select("workbook_id", "status"), "workbook_id", "left")
              .join(current, "workbook_id", "left"))
    return joined.select(
        "workbook_id", "utility_code", "plan_name", "revision",
        F.coalesce("n_sheets", F.lit(0)).cast("long").alias("n_sheets"),
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce(F.col("status"), F.when(F.col("n_sheets").isNull(), F.lit("undecoded"))).alias("load_status"),
        F.coalesce("is_current", F.lit(False)).alias("is_current"))


def revision_diff(history: DataFrame, loaded_workbooks: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock values that differ between a plan's current and previous loaded revision.

    The last two revisions per plan come from two ``max`` aggregates (partial,
    so a plan with very many revisions is never one task). Both revisions' rows
    are tagged and grouped on the comparison key (nulls group together), which
    replaces a null-safe full outer join with one aggregate.
    """
    loaded = history.join(loaded_workbooks, "workbook_id", "left_semi")
    pick = F.struct("valid_from", "upload_id", "workbook_id")
    last = loaded.groupBy(*PLAN).agg(F.max(pick).alias("cur"))
    rest = loaded.join(last.select(*PLAN, F.col("cur.upload_id").alias("upload_id")), [*PLAN, "upload_id"],
                       "left_anti")
    previous = rest.groupBy(*PLAN).agg(F.max(pick).alias("prev"))
    pairs = last.join(previous, PLAN)
    sides = pairs.select(*PLAN, F.col("cur.workbook_id").alias("workbook_id"), F.lit("current").alias("side")) \
        .unionByName(pairs.select(*PLAN, F.col("prev.workbook_id").alias("workbook_id"),
                                  F.lit("previous").alias("side")))
    values = stock.select("workbook_id", "stock_name", "climate_zone", "year", "stock_value")
    tagged = sides.join(values, "workbook_id")
    key = [*PLAN, "stock_name", "climate_zone", "year"]
    is_cur = F.col("side") == "current"
    grouped = tagged.groupBy(*key).agg(
        F.count_if(is_cur).alias("n_cur"), F.count_if(~is_cur).alias("n_prev"),
        F.max(F.when(is_cur, F.col("stock_value"))).alias("current_value"),
        F.max(F.when(~is_cur, F.col("stock_value"))).alias("previous_value"))
    differs = (F.col("n_cur") == 0) | (F.col("n_prev") == 0) | \
        ~F.col("current_value").eqNullSafe(F.col("previous_value"))
    return grouped.filter((F.col("n_cur") <= 1) & (F.col("n_prev") <= 1) & differs).select(
        *key, "previous_value", "current_value")


def utility_emissions_ranking(current: DataFrame, emissions: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Top ``k`` current plans by emissions in ``year`` (finite only), ties by plan name."""
    finite = ~F.isnan("emissions") & (F.abs(F.col("emissions")) != F.lit(float("inf")))
    final = emissions.filter((F.col("year") == year) & finite).select("workbook_id", "emissions")
    ranked = current.select(*PLAN, "workbook_id").join(final, "workbook_id")
    order = [F.col("emissions").desc(), F.col("utility_code").asc(), F.col("plan_name").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *PLAN, "workbook_id", "emissions")
