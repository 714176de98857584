"""Paging over captured API responses.

A fetch run requests pages 1, 2, ... of up to ``page_size`` records. Each
HTTP attempt is one row of the captured responses. These operators decide
which attempt answers each page, walk a run's pages in API order the way a
pager would (stopping before the first page with no usable answer, after the
first short page, or once the record cap is reached) and land the walked
records.

The walk runs as window functions over page metadata, one row per page, so
a run's records never gather in one task: bodies join back to their walked
page by ``response_id``, and only then are their records decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.functions.columns import utc_date
from layerkit.functions.pages import ARRAY, decode_page, page_outline
from layerkit.operators.geo import store
from layerkit.schemas import SOURCE_FIELDS
from layerkit.sources.tables import workspace

PAGE_SIZE = 200
DEFAULT_MAX_RECORDS = 1000


def annotate(responses: DataFrame) -> DataFrame:
    """Responses with ``doc``: the kind and length of the body of every status-200 attempt.

    ``usable`` marks attempts with status 200 whose body is a JSON array.
    Bodies of other attempts are not parsed.
    """
    body = F.when(F.col("status_code") == 200, F.col("body"))
    out = responses.withColumn("doc", page_outline(body))
    return out.withColumn(
        "usable", F.coalesce((F.col("status_code") == 200) & (F.col("doc.kind") == ARRAY), F.lit(False))
    )


def chosen_attempts(annotated: DataFrame) -> DataFrame:
    """One row per usable page: its answering attempt (highest attempt, then
    highest response_id) and that attempt's element count ``n``."""
    order = F.struct("attempt", "response_id")
    return (
        annotated.where("usable")
        .groupBy("run_id", "page")
        .agg(F.max_by(F.struct("response_id", F.col("doc.n").alias("n")), order).alias("_c"))
        .select("run_id", "page", "_c.response_id", "_c.n")
    )


def walk(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The pages a pager reads, without a record cap.

    A page is walked when pages 1..p all have a usable answer and no earlier
    page was short. ``records_before`` is the number of records on earlier
    walked pages.
    """
    by_page = Window.partitionBy("run_id").orderBy("page")
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages.where(F.col("page") >= 1)
        .withColumn("_seq", F.row_number().over(by_page))
        .withColumn("_short_before", F.coalesce(F.sum(F.when(F.col("n") < page_size, 1).otherwise(0)).over(before), F.lit(0)))
        .withColumn("records_before", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"))
        .where((F.col("_seq") == F.col("page")) & (F.col("_short_before") == 0))
        .drop("_seq", "_short_before")
    )


def run_caps(runs: DataFrame, default_cap: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """``run_id``, ``cap`` (max_records, or the default when NULL) and the run's start."""
    return runs.select(
        "run_id",
        F.coalesce(F.col("max_records"), F.lit(default_cap)).cast("int").alias("cap"),
        "started_at",
    )


def capped_walk(walked: DataFrame, caps: DataFrame) -> DataFrame:
    """Walked pages that hold at least one of the run's first ``cap`` records."""
    return walked.join(caps, "run_id").where(F.col("records_before") < F.col("cap"))


def elements(responses: DataFrame, *kept: str) -> DataFrame:
    """One row per element of every usable attempt: ``response_id``, the columns ``kept``,
    ``position``, the 16 source fields, ``n_keys`` and ``extra_keys``."""
    good = responses.where(F.col("status_code") == 200)
    # Bodies that aren't arrays have no elements.
    return good.select("response_id", *kept, F.explode(decode_page("body")["elements"]).alias("e")).select("response_id", *kept, "e.*")


def walked_elements(responses: DataFrame, walked: DataFrame, cap: Column | None = None) -> DataFrame:
    """Elements of walked pages with their run, page and position; when ``cap``
    is given, only the first ``cap`` records of each run in page order."""
    bodies = responses.select("response_id", "status_code", "body").join(walked, "response_id")
    out = elements(bodies, *[c for c in walked.columns if c != "response_id"])
    if cap is not None:
        out = out.where(F.col("records_before") + F.col("position") < cap)
    return out


def usable_attempts(responses: DataFrame) -> DataFrame:
    """The usable attempts without their bodies, with ``doc`` for the length of each.

    They are stored, so each body is parsed once for them, and later steps know how small they are.
    """
    usable = annotate(responses).where("usable").drop("body")
    return store(usable, f"{workspace(responses.sparkSession, 'usable-attempts')}/attempts")


def page_walk(responses: DataFrame) -> DataFrame:
    """The walked pages of a table of captured responses, see :func:`walk`."""
    return walk(chosen_attempts(usable_attempts(responses)))


def raw_records(responses: DataFrame, runs: DataFrame, default_cap: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Raw-layer rows of every run, see :func:`run_records`."""
    return run_records(responses, runs, default_cap).drop("run_id")


def run_records(responses: DataFrame, runs: DataFrame, default_cap: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """``run_id`` and raw-layer rows of every run: the first ``cap`` walked records
    as strings, stamped with the run's start instant and its UTC date."""
    capped = capped_walk(page_walk(responses), run_caps(runs, default_cap))
    recs = walked_elements(responses, capped, F.col("cap"))
    return recs.select(
        "run_id",
        *SOURCE_FIELDS,
        F.col("started_at").alias("ingestion_timestamp"),
        utc_date("started_at").alias("ingestion_date"),
    )


def run_progress(responses: DataFrame, runs: DataFrame, default_cap: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Per run: cap, records available to the walk, records kept, last kept page,
    the page after the walk, and whether the walk ended the data.

    A run is complete when its walk ended after a short page or reached its
    cap. ``next_page`` is the first page without a usable answer.
    """
    walked = page_walk(responses)
    per_run = walked.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("available"),
        F.max("page").alias("last_walked"),
        F.max_by("n", "page").alias("last_n"),
    )
    caps = run_caps(runs, default_cap)
    base = caps.join(per_run, "run_id", "left").select(
        "run_id",
        "cap",
        F.coalesce("available", F.lit(0)).cast("long").alias("available"),
        "last_walked",
        "last_n",
    )
    base = base.withColumn("kept", F.least(F.col("cap").cast("long"), F.col("available")))
    last_kept = (
        walked.join(base.select("run_id", "kept"), "run_id")
        .where((F.col("kept") > 0) & (F.col("records_before") + F.col("n") >= F.col("kept")))
        .groupBy("run_id")
        .agg(F.min("page").alias("last_page"))
    )
    return base.join(last_kept, "run_id", "left").select(
        "run_id",
        "cap",
        "available",
        "kept",
        "last_page",
        F.coalesce(F.col("last_walked") + 1, F.lit(1)).alias("next_page"),
        (
            F.coalesce(F.col("last_n") < PAGE_SIZE, F.lit(False))
            | (F.col("available") >= F.col("cap"))
        ).alias("complete"),
    )


def resumed_pages(usable: DataFrame, stopped: DataFrame) -> DataFrame:
    """The pages that restarts of stopped runs read: ``run_id``, ``page``, ``response_id`` and ``n``.

    ``usable`` has all usable responses, of any run. ``stopped`` has ``run_id``,
    ``next_page`` and ``after``, the instant from which the run is restarted. Each page is answered by the
    first response later than that. A restart ends before a page that has no
    answer and after a short one.

    Responses and requests of a page are put in order of time, latest first, so
    the last response seen before a request is its answer. Only page numbers,
    instants and ids are moved for this.
    """
    most = usable.agg(F.coalesce(F.max("page"), F.lit(0))).first()[0]
    asked = stopped.where(F.col("next_page") <= most).select(
        "run_id", "next_page", F.explode(F.sequence("next_page", F.lit(most))).alias("page"), F.col("after").alias("t"), F.lit(None).alias("answer")
    )
    answers = usable.select(
        F.lit(None).cast("long").alias("run_id"),
        F.lit(None).cast("int").alias("next_page"),
        "page",
        F.col("requested_at").alias("t"),
        F.struct("response_id", F.col("doc.n").alias("n")).alias("answer"),
    )
    both = answers.unionByName(asked.withColumn("answer", F.col("answer").cast(answers.schema["answer"].dataType)))
    latest_first = Window.partitionBy("page").orderBy(F.col("t").desc(), F.col("answer").isNull().desc(), F.col("answer.response_id").desc())
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("answer", F.last("answer", ignorenulls=True).over(so_far)).where(F.col("run_id").isNotNull())
    earlier = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.max(F.coalesce(F.col("answer.n") < PAGE_SIZE, F.lit(True))).over(earlier)
    walked = found.withColumn("ended", F.coalesce(ended, F.lit(False))).where(~F.col("ended") & F.col("answer").isNotNull())
    return walked.select("run_id", "page", "answer.response_id", "answer.n")


def missing_records(records: DataFrame, landed: DataFrame, room: DataFrame) -> DataFrame:
    """``records`` of restarts that their run lacks, up to its cap.

    ``records`` has ``run_id``, ``page``, ``position`` and ``id``, ``landed`` the ids each run
    has, and ``room`` how many records it may still land (``left``). A record whose id the
    run has, or met earlier in the restart, is skipped; a missing or blank id never is.
    Counts per page place a record in its run, so no run's records gather in one task.
    """
    named = F.coalesce(F.trim("id") != "", F.lit(False))
    order = F.struct("page", "position")
    first = records.where(named).groupBy("run_id", "id").agg(F.min(order).alias("_first"))
    first = first.join(landed.where(named).select("run_id", "id").distinct(), ["run_id", "id"], "left_anti")
    fresh = records.join(first, ["run_id", "id"], "left").where(~named | (F.col("_first") == order)).drop("_first")
    pages = fresh.groupBy("run_id", "page").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.select("run_id", "page", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    at = F.row_number().over(Window.partitionBy("run_id", "page").orderBy("position")) + F.col("_before")
    placed = fresh.join(pages, ["run_id", "page"]).withColumn("_at", at).join(room.select("run_id", "left"), "run_id")
    return placed.where(F.col("_at") <= F.col("left")).drop("_at", "_before", "left")
