"""The brewery directory over all loads: master records, positions and counts over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.columns import host_key, phone_key, trim_spaces
from layerkit.operators import clean, districts, geo, graph, summarize, survivorship
from layerkit.plans import presets
from layerkit.plans.reports import clean_rows
from layerkit.sources.tables import workspace

TEXT_FIELDS = (
    "name",
    "brewery_type",
    "valid_address",
    "city",
    "state_province",
    "state",
    "country",
    "postal_code",
    "phone",
    "website_url",
)
POSITION = ("valid_longitude", "valid_latitude")


def _by_brewery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of all dates; ids that differ in case or outer spaces only are one."""
    rows = clean_rows(spark, tables_dir, None).withColumn("id", F.lower(trim_spaces("id")))
    return rows.where(F.col("id") != "")


def golden_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per brewery, each field from the latest load that published it."""
    rows = _by_brewery(spark, tables_dir).withColumns({c: F.nullif(F.col(c), F.lit("")) for c in TEXT_FIELDS})
    rows = rows.withColumns({c: F.nullif(F.col(c), F.lit(clean.UNKNOWN)) for c in ("country", "state")})
    rows = rows.withColumns({c: F.when(summarize.in_range(), F.col(c)) for c in POSITION})
    return survivorship.merge_fields(rows, "id", TEXT_FIELDS, [POSITION], extra={"last_loaded": F.max("ingestion_timestamp")})


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    golden = golden_breweries(spark, tables_dir).where(F.col("valid_longitude").isNotNull())
    return golden.select("id", F.col("valid_longitude").alias("lon"), F.col("valid_latitude").alias("lat"))


def nearest_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every brewery with a position, the nearest other one and how far away it is."""
    return geo.nearest(_positions(spark, tables_dir))


def brewery_districts(spark: SparkSession, tables_dir: str, radius_km: float = 10.0, least: int = 5) -> DataFrame:
    """Districts where many breweries stand close together, for tours and to spot crowded markets."""
    return districts.districts(_positions(spark, tables_dir), radius_km, least)


def brewery_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per web-map tile at zoom 0 to 12, with the place of the marker."""
    tiles = geo.tile_counts(_positions(spark, tables_dir))
    return tiles.select(
        "zoom",
        "x",
        "y",
        F.col("n").alias("breweries"),
        F.col("mean_lon").alias("mean_longitude"),
        F.col("mean_lat").alias("mean_latitude"),
    )


def known_breweries_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, breweries loaded so far by the country and type of their latest row.

    A brewery adds one to its group on the date it enters it and takes one from
    it on the date it leaves. Running sums over these changes give all dates, without
    joining breweries with dates.
    """
    rows = _by_brewery(spark, tables_dir)
    by_date = rows.groupBy("id", "ingestion_date").agg(
        F.min(
            F.struct(
                (-F.unix_micros("ingestion_timestamp")).alias("age"),
                F.col("country").isNull().alias("no_country"),
                "country",
                F.col("brewery_type").isNull().alias("no_type"),
                "brewery_type",
            )
        ).alias("latest")
    )
    group = F.struct("latest.country", "latest.brewery_type")
    before = F.lag(group).over(Window.partitionBy("id").orderBy("ingestion_date"))
    moves = by_date.select("ingestion_date", group.alias("now"), before.alias("before"))
    changes = F.array(F.struct(F.col("now").alias("g"), F.lit(1).alias("d")), F.struct(F.col("before").alias("g"), F.lit(-1).alias("d")))
    changes = moves.select("ingestion_date", F.inline(changes)).where(F.col("g").isNotNull())
    changes = changes.groupBy("ingestion_date", "g.country", "g.brewery_type").agg(F.sum("d").alias("d"))
    # One row per load date, and one per date and group: small whatever the number of breweries.
    dates = summarize.rank_rows(rows.select("ingestion_date").distinct(), [F.col("ingestion_date")], "at")
    own = Window.partitionBy("country", "brewery_type").orderBy("at")
    spans = changes.join(dates, "ingestion_date").select(
        "country",
        "brewery_type",
        "at",
        F.sum("d").over(own).alias("breweries"),
        F.coalesce(F.lead("at").over(own) - 1, F.lit(dates.count())).alias("until"),
    )
    spans = spans.where("breweries > 0").withColumn("at", F.explode(F.sequence("at", "until")))
    return spans.join(dates.withColumnRenamed("ingestion_date", "as_of"), "at").select("as_of", "country", "brewery_type", "breweries")


def _usable(*names: str) -> Column:
    """The values as a key to join by, or NULL if one is missing, unknown or blank."""
    good = F.lit(True)
    for name in names:
        good = good & F.coalesce((trim_spaces(name) != "") & (F.col(name) != clean.UNKNOWN), F.lit(False))
    return F.when(good, F.struct(*names))


#: Where a missing position is taken from, the best source first.
POSITION_LEVELS = {"brewery": ("id",), "city": ("country", "state", "city"), "state": ("country", "state"), "country": ("country",)}


def fill_missing_coordinates(spark: SparkSession, tables_dir: str, run_date=presets.PRESET_RUN_DATE) -> DataFrame:
    """Every clean row with a position: its own, else the mean of its brewery, city, state or country.

    Only rows without a position are joined, and each level is one aggregate of the others.
    """
    rows = clean_rows(spark, tables_dir, run_date)
    located = rows.where(summarize.in_range())
    lacking = rows.where(~summarize.in_range()).select("id", "country", "state", "city")
    for level, names in POSITION_LEVELS.items():
        means = located.groupBy(_usable(*names).alias(f"_{level}")).agg(F.struct(*[F.avg(c).alias(c) for c in POSITION]).alias(f"by_{level}"))
        lacking = lacking.withColumn("_key", _usable(*names)).join(means, F.col("_key") == F.col(f"_{level}"), "left").drop("_key", f"_{level}")
    found = F.coalesce(*[f"by_{level}" for level in POSITION_LEVELS])
    source = F.coalesce(*[F.when(F.col(f"by_{level}").isNotNull(), F.lit(level)) for level in POSITION_LEVELS], F.lit("none"))
    out = ("id", "country", "state", "city")
    own = located.select(*out, F.col("valid_longitude").alias("longitude"), F.col("valid_latitude").alias("latitude"), F.lit("own").alias("source"))
    return own.unionByName(
        lacking.select(*out, found["valid_longitude"].alias("longitude"), found["valid_latitude"].alias("latitude"), source.alias("source"))
    )


def merged_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per business: listings of one city that share a phone number or website are merged.

    The table that maps each listing to its business is stored beside the result.
    """
    folder = workspace(spark, "merged_directory")
    golden_breweries(spark, tables_dir).write.parquet(f"{folder}/listings")
    golden = spark.read.parquet(f"{folder}/listings")
    place = F.struct("country", "state", F.lower("city").alias("city"))
    placed = golden.where(F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull())
    keys = F.array(F.struct(F.lit("phone").alias("kind"), phone_key("phone").alias("key")), F.struct(F.lit("host").alias("kind"), host_key("website_url").alias("key")))
    members = placed.select("id", place.alias("place"), F.inline(keys)).where(F.col("key").isNotNull())
    labels = graph.components(golden.select("id"), members.select("id", F.struct("place", "kind", "key").alias("key")))
    labels.select("id", F.col("label").alias("business_id")).write.parquet(f"{folder}/businesses")
    rows = golden.join(spark.read.parquet(f"{folder}/businesses"), "id")
    extra = {"listings": F.count(F.lit(1)), "last_loaded": F.max("last_loaded")}
    merged = survivorship.merge_fields(rows, "business_id", TEXT_FIELDS, [POSITION], "last_loaded", extra)
    return merged.select("business_id", "listings", *TEXT_FIELDS, *POSITION, "last_loaded")
