"""Report queries over the landed raw records and the clean layer.

Each function takes a Spark session and a folder of tables and returns a lazy
DataFrame. Queries over "clean records" apply the clean-layer rules to the
landed records in memory, with blank countries and states read as NULL just
as the stored layer returns them, so they need no write.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.columns import (
    POSTAL_CODE_PATTERN,
    contains_pattern,
    host_key,
    parse_plain_decimal,
    phone_key,
    present,
    row_fingerprint,
    standardise,
    trim_spaces,
    utc_date,
)
from layerkit.operators import approx, classify, clean, graph, matching, quality, summarize
from layerkit.plans import presets
from layerkit.schemas import GROUP_KEYS, RAW_COLUMNS, SOURCE_FIELDS
from layerkit.sources.tables import workspace

log = logging.getLogger(__name__)


def clean_rows(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE, end_date=None) -> DataFrame:
    """Rows of the clean layer for ``run_date``, as a reader of the layer sees them."""
    return clean.clean_records(presets.landing(spark, tables_dir), run_date, end_date)


def aggregate_rows(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Rows of the aggregate layer for ``run_date``: counts per type and location."""
    groups = summarize.count_by(clean_rows(spark, tables_dir, run_date))
    return groups.withColumn("ingestion_date", F.lit(_as_date(run_date)))


def _as_date(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


# --- single cleaning steps ---------------------------------------------------


def filter_fresh(spark, tables_dir, start=presets.PRESET_RUN_DATE, end=None) -> DataFrame:
    """Landed rows with load date on or after ``start`` (and up to ``end``).

    The filter is on the partition column, so a partitioned layer is pruned
    to the matching date directories.
    """
    return clean.since(presets.landing(spark, tables_dir), "ingestion_date", start, end)


def require_fields(spark, tables_dir) -> DataFrame:
    """Landed rows whose id and name are neither NULL nor ``''``."""
    return clean.require(presets.landing(spark, tables_dir))


def trim_fields(spark, tables_dir) -> DataFrame:
    """Every landed row with the ten cleaned text fields stripped of outer spaces."""
    return clean.trim(presets.landing(spark, tables_dir))


def flag_postal_code(spark, tables_dir) -> DataFrame:
    """Each distinct postal code with its validity flag and row count."""
    df = presets.landing(spark, tables_dir)
    return (
        df.groupBy("postal_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("postal_code", contains_pattern("postal_code", POSTAL_CODE_PATTERN).alias("fl_valid_postal_code"), "rows")
    )


def parse_coordinates(spark, tables_dir) -> DataFrame:
    """Each distinct coordinate text with the number it parses to, if any."""
    df = presets.landing(spark, tables_dir)
    values = df.select(F.explode(F.array("longitude", "latitude")).alias("value")).where(
        F.col("value").isNotNull()
    )
    return values.distinct().select("value", parse_plain_decimal("value").alias("value_double"))


def uppercase_fields(spark, tables_dir) -> DataFrame:
    """Each distinct value of type, country and state with its standard form."""
    df = presets.landing(spark, tables_dir)
    cols = clean.UPPERCASED_FIELDS
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "value", standardise("value").alias("standard"), "rows")
    )


def first_address(spark, tables_dir) -> DataFrame:
    """Each landed row's address lines and the line chosen as its address."""
    df = presets.landing(spark, tables_dir).withColumn("street_trimmed", trim_spaces("street"))
    return df.select(
        "id",
        "address_1",
        "street",
        "address_2",
        "address_3",
        F.coalesce("address_1", "street_trimmed", "address_2", "address_3").alias("valid_address"),
    )


def default_location(spark, tables_dir) -> DataFrame:
    """Each stored (country, state) pair with the partition values it is written under."""
    df = presets.landing(spark, tables_dir)
    return (
        df.groupBy("country", "state")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "country",
            "state",
            F.coalesce("country", F.lit(clean.UNKNOWN)).alias("country_out"),
            F.coalesce("state", F.lit(clean.UNKNOWN)).alias("state_out"),
            "rows",
        )
    )


def rebalance_by_location(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """The clean rows, spread evenly over tasks by location; no row changes."""
    return clean.rebalance(clean_rows(spark, tables_dir, run_date))


# --- aggregates over the clean layer -------------------------------------------


def gold_statistics(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Clean rows, distinct brewery types (NULL counted) and rows with a website."""
    return summarize.statistics(clean_rows(spark, tables_dir, run_date))


def top_groups(spark, tables_dir, run_date=presets.PRESET_RUN_DATE, k: int = 5) -> DataFrame:
    """The ``k`` largest type-and-location groups, ties broken by the keys."""
    top = summarize.top_groups(aggregate_rows(spark, tables_dir, run_date), k)
    return top.select("rank", *GROUP_KEYS, "breweries_qty")


def sort_by_count(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """All type-and-location groups with their position in count order."""
    ranked = summarize.sort_by_count(aggregate_rows(spark, tables_dir, run_date))
    return ranked.select(*GROUP_KEYS, "breweries_qty", "position")


def location_rollup(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Clean-row counts at the all, country, state and city levels."""
    return summarize.location_rollup(clean_rows(spark, tables_dir, run_date))


def type_share_by_country(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Per country, rows per brewery type and their share of the country."""
    shares = summarize.share_within(clean_rows(spark, tables_dir, run_date), ["country"], ["brewery_type"])
    return shares.select("country", "brewery_type", "breweries_qty", "share")


def website_rate_by_state(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Per country and state, the share of clean rows that list a website."""
    return summarize.rate_by(
        clean_rows(spark, tables_dir, run_date),
        ["country", "state"],
        present("website_url"),
        "with_website",
        "pct_with_website",
    )


def postal_validity_by_country(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Per country, clean rows with a valid, an invalid and a missing postal code."""
    return summarize.postal_validity(clean_rows(spark, tables_dir, run_date))


def coordinate_validity_by_country(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Per country, clean rows with parsed coordinates and with in-range ones."""
    return summarize.coordinate_validity(clean_rows(spark, tables_dir, run_date))


def city_centroids(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Mean in-range coordinates per city, to fill records that lack them."""
    return summarize.centroids(clean_rows(spark, tables_dir, run_date))


def duplicate_ids(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Ids found in two or more clean rows, with how often and how differently.

    Rows are first reduced to one per (id, value tuple), pre-aggregated before
    the shuffle; the per-id aggregate then counts tuples directly and needs a
    single distinct count (names) over those few rows.
    """
    df = clean_rows(spark, tables_dir, run_date)
    per_tuple = df.groupBy("id", row_fingerprint(SOURCE_FIELDS).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("ingestion_timestamp").alias("_first"),
        F.max("ingestion_timestamp").alias("_last"),
    )
    return (
        per_tuple.groupBy("id")
        .agg(
            F.sum("_c").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("_v.name").alias("distinct_names"),
            F.min("_first").alias("first_load"),
            F.max("_last").alias("last_load"),
        )
        .where(F.col("rows") >= 2)
    )


def count_by_type_location(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Clean rows per brewery type, country, state and city (NULL keys are groups)."""
    return summarize.count_by(clean_rows(spark, tables_dir, run_date))


def count_total(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Number of clean rows; repeated ids count each time."""
    return gold_statistics(spark, tables_dir, run_date).select("total_breweries")


def count_distinct_types(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Distinct brewery types among clean rows, NULL counted as a value."""
    return gold_statistics(spark, tables_dir, run_date).select("brewery_types")


def count_with_website(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Clean rows whose website is neither NULL nor empty."""
    return gold_statistics(spark, tables_dir, run_date).select("with_website")


def derive_ingestion_date(spark, tables_dir) -> DataFrame:
    """Each load instant with the UTC date it is stored under."""
    df = presets.landing(spark, tables_dir)
    return df.select("ingestion_timestamp", utc_date("ingestion_timestamp").alias("ingestion_date")).distinct()


def invalid_percent(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Repeated ids of the clean rows as a count and a percentage of all rows."""
    return quality.uniqueness(clean_rows(spark, tables_dir, run_date), ["id"])


# --- quality ----------------------------------------------------------------------


def check_unique(spark, tables_dir, keys=("id", "ingestion_date")) -> DataFrame:
    """Key tuples of the landed records found in more than one row."""
    return quality.uniqueness(presets.landing(spark, tables_dir), list(keys))


def check_not_null(spark, tables_dir, cols=RAW_COLUMNS) -> DataFrame:
    """NULL counts of the landed records' columns, from one scan."""
    return quality.nulls(presets.landing(spark, tables_dir), list(cols))


def profile_raw_columns(spark, tables_dir, cols=SOURCE_FIELDS) -> DataFrame:
    """Missing, blank, padded and distinct values, lengths and commonest value of every raw text column."""
    return quality.profile(presets.landing(spark, tables_dir), list(cols))


def quality_report(
    spark,
    tables_dir,
    unique_keys=("run_id", "page"),
    not_null_cols=("received_at", "status_code", "body"),
) -> DataFrame:
    """The five-column quality report of the captured responses."""
    return quality.report(presets.responses(spark, tables_dir), unique_keys, not_null_cols)


# --- profiling of the landed records --------------------------------------------


def country_spelling_variants(spark, tables_dir) -> DataFrame:
    """How many raw spellings map to each standardised country."""
    df = presets.landing(spark, tables_dir)
    std = F.nullif(standardise("country"), F.lit(""))
    return (
        df.groupBy(std.alias("country_standard"))
        .agg(
            F.count_distinct(F.struct("country")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def id_case_collisions(spark, tables_dir) -> DataFrame:
    """Ids distinct as stored but equal once case and outer spaces are ignored."""
    df = presets.landing(spark, tables_dir)
    norm = F.lower(trim_spaces("id"))
    return (
        df.where(F.col("id").isNotNull() & (norm != ""))
        .groupBy(norm.alias("id_normalised"))
        .agg(F.count_distinct("id").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") >= 2)
    )


def state_name_conflicts(spark, tables_dir) -> DataFrame:
    """Standardised (country, state, state_province) where state and state_province disagree."""
    df = presets.landing(spark, tables_dir).select(
        standardise("country").alias("country"),
        standardise("state").alias("state"),
        standardise("state_province").alias("state_province"),
    )
    return (
        df.where(~F.col("state").eqNullSafe(F.col("state_province")))
        .groupBy("country", "state", "state_province")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def run_date_mismatch(spark, tables_dir) -> DataFrame:
    """Loads whose stored load date is not the UTC date of their load instant."""
    df = presets.landing(spark, tables_dir)
    return (
        df.groupBy("ingestion_timestamp", "ingestion_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("utc_date", utc_date("ingestion_timestamp"))
        .where(F.col("utc_date") != F.col("ingestion_date"))
        .select("ingestion_timestamp", "ingestion_date", "utc_date", "rows")
    )


def loads_per_date(spark, tables_dir) -> DataFrame:
    """Per load date: loads, first and last load instants, and rows."""
    df = presets.landing(spark, tables_dir)
    return df.groupBy("ingestion_date").agg(
        F.count_distinct("ingestion_timestamp").alias("loads"),
        F.min("ingestion_timestamp").alias("first_load"),
        F.max("ingestion_timestamp").alias("last_load"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_load_per_date(spark, tables_dir) -> DataFrame:
    """The rows of each load date's latest load; earlier same-day loads are dropped."""
    df = presets.landing(spark, tables_dir)
    latest = df.groupBy("ingestion_date").agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))
    return df.join(latest, ["ingestion_date", "ingestion_timestamp"], "left_semi").select(*RAW_COLUMNS)


def distinct_landing_rows(spark, tables_dir) -> DataFrame:
    """Each distinct landed row once, with how many copies it has."""
    df = presets.landing(spark, tables_dir)
    return df.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def new_breweries_per_day(spark, tables_dir) -> DataFrame:
    """Per load date: rows, distinct ids loaded and ids seen for the first time."""
    df = presets.landing(spark, tables_dir)
    good = df.where(present("id"))
    per_date = df.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"))
    loaded = good.groupBy("ingestion_date").agg(F.count_distinct("id").alias("loaded_ids"))
    first_seen = (
        good.groupBy("id")
        .agg(F.min("ingestion_date").alias("ingestion_date"))
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    return (
        per_date.join(loaded, "ingestion_date", "left")
        .join(first_seen, "ingestion_date", "left")
        .select(
            "ingestion_date",
            "rows",
            F.coalesce("loaded_ids", F.lit(0)).alias("loaded_ids"),
            F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
        )
    )


# --- approximate and robust statistics -----------------------------------------------


def approx_breweries_by_state(spark, tables_dir, run_date=presets.PRESET_RUN_DATE, rsd: float = 0.02) -> DataFrame:
    """Rows and estimated distinct ids per country and state (HyperLogLog++)."""
    df = clean_rows(spark, tables_dir, run_date)
    return (
        df.groupBy("country", "state")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).alias("_est"))
        .select("country", "state", "rows", F.least("_est", "rows").alias("estimated_ids"))
    )


def approx_coordinate_bounds(spark, tables_dir, run_date=presets.PRESET_RUN_DATE, accuracy: int = 10000) -> DataFrame:
    """A robust bounding box per country: 1st and 99th percentiles of in-range coordinates."""
    df = clean_rows(spark, tables_dir, run_date).where(summarize.in_range())
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valid_longitude", [0.01, 0.99], accuracy).alias("_lon"),
        F.percentile_approx("valid_latitude", [0.01, 0.99], accuracy).alias("_lat"),
    ).select(
        "country",
        "n",
        F.col("_lon")[0].alias("lon_p01"),
        F.col("_lon")[1].alias("lon_p99"),
        F.col("_lat")[0].alias("lat_p01"),
        F.col("_lat")[1].alias("lat_p99"),
    )


def approx_null_rates_sampled(spark, tables_dir, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """NULL rate of every landed column estimated from a Bernoulli sample, in one pass."""
    df = presets.landing(spark, tables_dir)
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    nulls = quality.nulls(sample, df.columns)
    return nulls.select(
        F.col("column_or_keys").alias("column_name"),
        F.col("total_count").alias("sampled_rows"),
        F.col("invalid_count").alias("null_count"),
        (F.try_divide(F.col("invalid_count").cast("double"), F.col("total_count")) * 100).alias("est_pct_null"),
    )


def approx_top_cities(spark, tables_dir, run_date=presets.PRESET_RUN_DATE, k: int = 10, counters: int = 4096) -> DataFrame:
    """The ``k`` busiest (country, state, city) items, with approximate counts from a bounded summary."""
    df = clean_rows(spark, tables_dir, run_date)
    hitters = approx.heavy_hitters(df, ["country", "state", "city"], k, counters)
    order = [F.col("est_rows").desc()] + [F.col(c).asc_nulls_first() for c in ("country", "state", "city")]
    top = hitters.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country",
        "state",
        "city",
        F.col("est_rows").cast("long").alias("est_rows"),
    )


def coordinate_outliers(spark, tables_dir, run_date=presets.PRESET_RUN_DATE, max_degrees: float = 20.0) -> DataFrame:
    """Clean rows lying more than ``max_degrees`` from their country's median position.

    The medians are exact lower medians found by bucketed selection, so the
    hot country is never sorted in one task.
    """
    df = clean_rows(spark, tables_dir, run_date).where(summarize.in_range())
    axes = F.array(
        F.struct(F.lit("lon").alias("axis"), F.col("valid_longitude").alias("v")),
        F.struct(F.lit("lat").alias("axis"), F.col("valid_latitude").alias("v")),
    )
    long_form = df.select("country", F.inline(axes))
    med = approx.lower_median_by_group(long_form, ["country", "axis"], "v", "m")
    medians = med.groupBy("country").agg(
        F.max(F.when(F.col("axis") == "lon", F.col("m"))).alias("_mlon"),
        F.max(F.when(F.col("axis") == "lat", F.col("m"))).alias("_mlat"),
    )
    joined = approx.null_safe_join(df.select("id", "country", "valid_longitude", "valid_latitude"), medians, ["country"])
    distance = F.greatest(
        F.abs(F.col("valid_longitude") - F.col("_mlon")), F.abs(F.col("valid_latitude") - F.col("_mlat"))
    )
    return joined.withColumn("distance", distance).where(F.col("distance") > max_degrees).select(
        "id", "country", "valid_longitude", "valid_latitude", "distance"
    )


# --- entity resolution ------------------------------------------------------------------


def listing_clusters(spark, tables_dir) -> DataFrame:
    """Clusters of brewery ids that share a phone number or website host, transitively.

    Phone key: the phone's digits when at least seven remain. Host key: the
    host of an http(s) website. ``cluster_id`` is the least id of the cluster.
    """
    df = presets.landing(spark, tables_dir).where(present("id"))
    keys = F.array(
        F.when(phone_key("phone").isNotNull(), F.concat(F.lit("phone:"), phone_key("phone"))),
        F.when(host_key("website_url").isNotNull(), F.concat(F.lit("host:"), host_key("website_url"))),
    )
    memberships = df.select("id", F.explode(keys).alias("key")).where(F.col("key").isNotNull())
    labels = graph.components(df.select("id"), memberships)
    return graph.with_sizes(labels)


# --- type inference ------------------------------------------------------------------------

HELD_OUT_ID_ENDINGS = ("0", "1", "2")


def held_out():
    """Whether a row only measures the model, by the last character of its id."""
    return F.substring("id", -1, 1).isin(*HELD_OUT_ID_ENDINGS)


def type_model(spark, tables_dir, run_date=presets.PRESET_RUN_DATE):
    """Train the name-to-type model on clean rows.

    Returns ``(model, labels, targets, evaluation)``: the model tables, the
    label set, the clean rows without a type, and a one-row evaluation on the
    held-out rows (ids ending in 0, 1 or 2, never trained on) with the
    accuracy and the share of the most common held-out label.
    """
    df = clean_rows(spark, tables_dir, run_date)
    labelled = df.where(present("brewery_type"))
    held = held_out()
    model = classify.train(labelled.where(~held), "name", "brewery_type")
    labels = sorted(r[0] for r in model[1].select("label").collect())
    test_rows = labelled.where(held)
    preds = classify.predict(test_rows.select("name").distinct(), "name", "name", model, labels)
    scored = test_rows.join(preds, "name")
    per_label = scored.groupBy("brewery_type").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("predicted") == F.col("brewery_type")).alias("ok"),
    )
    evaluation = per_label.agg(
        F.sum("c").alias("held_out_rows"),
        (F.sum("ok") / F.sum("c")).alias("accuracy"),
        (F.max("c") / F.sum("c")).alias("majority_share"),
    )
    targets = df.where(~present("brewery_type"))
    return model, labels, targets, evaluation


def predict_missing_type(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> tuple[DataFrame, DataFrame]:
    """``(predictions, evaluation)``: a type for every clean row without one,
    and the held-out accuracy beside it."""
    model, labels, targets, evaluation = type_model(spark, tables_dir, run_date)
    preds = classify.predict(targets.select("name").distinct(), "name", "name", model, labels)
    out = targets.select("id", "name").join(preds, "name", "left").select(
        "id", "name", F.col("predicted").alias("predicted_type")
    )
    return out, evaluation


def infer_missing_type(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Predict a brewery type from the listing name for clean rows that lack one.

    The predictions and the held-out evaluation are stored side by side in
    one run folder; the predictions are returned.
    """
    preds, evaluation = predict_missing_type(spark, tables_dir, run_date)
    root = workspace(spark, "infer_missing_type")
    preds.write.mode("overwrite").parquet(f"{root}/predictions")
    evaluation.write.mode("overwrite").parquet(f"{root}/evaluation")
    ev = spark.read.parquet(f"{root}/evaluation").first()
    log.info(
        "type inference: held-out accuracy %.3f over %d rows (majority share %.3f)",
        ev["accuracy"] or 0.0,
        ev["held_out_rows"],
        ev["majority_share"] or 0.0,
    )
    return spark.read.parquet(f"{root}/predictions")


def fuzzy_listing_matches(spark, tables_dir, threshold: float = 0.7) -> DataFrame:
    """Pairs of brewery ids whose name and address are near duplicates within
    the same standardised country, state and city.

    Each distinct (id, name, address) listing is compared by the Jaccard
    similarity of its character trigrams. Only listings that share one of their
    rarest trigrams are compared, which loses no match.
    """
    df = presets.landing(spark, tables_dir).where(present("id") & F.col("name").isNotNull())
    address = F.coalesce("address_1", trim_spaces("street"), "address_2", "address_3", F.lit(""))
    listings = df.select(
        "id",
        standardise("country").alias("country"),
        standardise("state").alias("state"),
        standardise("city").alias("city"),
        F.concat_ws(" | ", trim_spaces("name"), address).alias("listing"),
    ).distinct()
    pairs = matching.near_duplicates(listings, "id", ["country", "state", "city"], "listing", threshold=threshold)
    return pairs.select(
        "country", "state", "city", F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "similarity"
    )


def type_prediction_accuracy(spark, tables_dir, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """How often the type predicted from the name is right, per type, on rows the model never saw."""
    df = clean_rows(spark, tables_dir, run_date).where(present("brewery_type"))
    held = df.where(held_out())
    model, labels, _, _ = type_model(spark, tables_dir, run_date)
    preds = classify.predict(held.select("name").distinct(), "name", "name", model, labels)
    scored = held.groupBy("name", "brewery_type").agg(F.count(F.lit(1)).alias("n")).join(preds, "name")
    same = F.col("brewery_type") == F.col("predicted")
    counts = F.array(
        F.struct(F.col("brewery_type").alias("brewery_type"), F.col("n").alias("held"), F.lit(0).alias("told"), F.lit(0).alias("ok")),
        F.struct(F.col("predicted").alias("brewery_type"), F.lit(0).alias("held"), F.col("n").alias("told"), F.when(same, F.col("n")).otherwise(0).alias("ok")),
    )
    every = df.select("brewery_type", *[F.lit(0).cast("long").alias(c) for c in ("held", "told", "ok")]).distinct()
    sums = scored.select(F.inline(counts)).unionByName(every).groupBy("brewery_type")
    sums = sums.agg(F.sum("held").alias("held_out_rows"), F.sum("told").alias("predicted_rows"), F.sum("ok").alias("correct_rows"))
    return sums.select(
        "*",
        F.try_divide("correct_rows", "predicted_rows").alias("precision"),
        F.try_divide("correct_rows", "held_out_rows").alias("recall"),
    )
