"""Paginated, sorted and split listings of the store's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.text import find_text, slice_text, split_on
from lakeshape.operators.joins import first_match_lookup
from lakeshape.operators.ordering import fetch_page, number_rows, compute_page_bounds
from lakeshape.plans.store.rows import reporting_zone, read_store_table
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.storage import materialize


def _read_tracks(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return read_store_table(open_tables(spark, source), "tracks", "track_id", *columns)


def assign_pages(spark: SparkSession, source: str, page_size: int = 100) -> DataFrame:
    """Split the tracks into pages by id and return each page's bounds for keyset pagination."""
    return compute_page_bounds(
        materialize(_read_tracks(spark, source)), "track_id", page_size
    ).selectExpr(
        "part AS page_no",
        "rows_before AS row_offset",
        "first.track_id AS first_id",
        "last.track_id AS last_id",
        "rows AS page_rows",
    )


def limit_offset(
    spark: SparkSession, source: str, head: int = 5, limit: int = 100, offset: int = 100
) -> DataFrame:
    """Return the first ``head`` tracks and one page at ``offset``, ordered by name with nulls last."""
    tracks = _read_tracks(spark, source, "name").withColumn("unnamed", F.isnull("name"))

    def fetch_slice(label: str, row_limit: int, row_offset: int) -> DataFrame:
        page = fetch_page(
            tracks, ["unnamed", "name", "track_id"], row_limit, row_offset, "row_num"
        )
        return page.select(F.lit(label).alias("slice"), "row_num", "track_id", "name")

    return fetch_slice("head", head, 0).unionByName(fetch_slice("page", limit, offset))


def sorted_track_export(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Export the tracks sorted by album and id with a sequential row index, and return the export.

    Reading the files in file name order preserves the sort order. Tracks without an album come last.
    """
    tracks = materialize(
        _read_tracks(
            spark, source, "album_id", "name", "unit_price", "album_id IS NULL AS loose"
        )
    )
    sorted_tracks = number_rows(
        tracks, ["loose", "album_id", "track_id"], "row_index", start=0
    )
    output_df = sorted_tracks.select(
        "row_index", "album_id", "track_id", "name", "unit_price"
    )
    target = Lake.open(spark, lake)
    with target.run("Sorted export of the tracks", "sorted_track_export") as run:
        export = run.publish(reporting_zone(target), "tracks_sorted", output_df)
    return export.read()


def csv_split_sink(
    spark: SparkSession, source: str, lake: str | None = None, rows_per_file: int = 100
) -> DataFrame:
    """Export the artists as small files for memory-constrained consumers, and return each row with its file name."""
    artists = read_store_table(
        open_tables(spark, source), "artists", "artist_id", "name"
    )
    target = Lake.open(spark, lake)
    with target.run("Dump of the artists in blocks", "csv_split_sink") as run:
        export = run.publish(
            reporting_zone(target),
            "artists_in_blocks",
            artists,
            max_rows_per_file=rows_per_file,
        )
    return export.read().withColumn("file_name", F.col("_metadata.file_name"))


def first_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Join each invoice to its customer's first invoice, chosen by lowest id because invoices can be backdated."""
    invoices = read_store_table(
        open_tables(spark, source),
        "invoices",
        "invoice_id",
        "customer_id",
        "invoice_date",
    )
    candidates = invoices.toDF("first_invoice_id", "customer_id", "first_invoice_date")
    return first_match_lookup(
        invoices.drop("invoice_date"), candidates, "customer_id", ["first_invoice_id"]
    )


def split_text(spark: SparkSession, source: str) -> DataFrame:
    """Explode each track's comma-separated composers into one row per token, both as is and with spaces removed."""
    tokens = F.posexplode(split_on("composer", ",")).alias("piece_no", "piece")
    without_spaces = F.replace(F.col("piece"), F.lit(" "))
    return (
        _read_tracks(spark, source, "composer")
        .select("track_id", tokens)
        .withColumn("compact_piece", without_spaces)
    )


def slice_find_text(spark: SparkSession, source: str, needle: str = "el") -> DataFrame:
    """Return three substrings of each track's name, and whether and where the name contains ``needle``."""
    match_index = find_text("name", needle)
    return _read_tracks(spark, source, "name").select(
        "track_id",
        slice_text("name", 1, 3).alias("slice_1_3"),
        slice_text("name", 4, 7).alias("slice_4_7"),
        slice_text("name", -4, -1).alias("slice_tail"),
        (match_index >= 0).alias("has_needle"),
        match_index.alias("needle_at"),
    )
