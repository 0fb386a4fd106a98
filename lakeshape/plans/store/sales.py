"""Track sales reports for the music store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.missing import coalesce_not_available
from lakeshape.functions.text import full_name, strip, title_case
from lakeshape.operators.aggregates import collect_records, collect_sorted_records
from lakeshape.operators.columns import empty_as_null
from lakeshape.operators.joins import semi_join, lookup, pad_missing_details
from lakeshape.operators.ordering import number_rows
from lakeshape.operators.ranking import top_per_key
from lakeshape.plans.landing.store import StoreDump, dump_tables
from lakeshape.plans.store.rows import reporting_zone, read_store_table
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.sources.tables import EntitySource
from lakeshape.storage import materialize, materialize_and_count

_BUYER_FIELDS = ("name", "company", "unit_price", "quantity")
_BUYER_SORT_COLUMNS = ("no_invoice", "invoice_id", "line_id")


def _rows(tables: EntitySource, table: str, key: str, *columns: str) -> DataFrame:
    return empty_as_null(read_store_table(tables, table, key, *columns))


def _read_tracks(tables: EntitySource, *extra_columns: str) -> DataFrame:
    columns = (
        "name AS track_name",
        "unit_price",
        "album_id",
        "genre_id",
        "media_type_id",
        *extra_columns,
    )
    return _rows(tables, "tracks", "track_id", *columns)


def _enrich_tracks(tracks: DataFrame, tables: EntitySource) -> DataFrame:
    """Join tracks to their album, artist, genre and media type.

    Name casing is normalized once per artist and album, before the joins fan out. Albums are deduplicated
    after the artist join to reuse the shuffle that the next join requires.
    """
    artists = _rows(tables, "artists", "artist_id", "name").select(
        "artist_id", title_case(strip("name")).alias("artist_name")
    )
    albums = empty_as_null(tables.entity("albums")).select(
        F.col("row_id").alias("album_id"),
        "artist_id",
        F.upper(strip("name")).alias("album_title"),
    )
    tracks = lookup(
        tracks,
        lookup(albums, artists, "artist_id").dropDuplicates(["album_id"]),
        "album_id",
        hot=True,
    )
    # Materialize these small lookup tables so the planner knows their size and can avoid shuffling tracks.
    genres = materialize(_rows(tables, "genres", "genre_id", "name AS genre_name"))
    media_types = materialize(
        _rows(tables, "media_types", "media_type_id", "name AS media_name")
    )
    return lookup(lookup(tracks, genres, "genre_id"), media_types, "media_type_id")


def _read_invoice_lines(tables: EntitySource) -> DataFrame:
    """Read invoice lines without deduplicating them."""
    columns = (
        "row_id AS line_id",
        "invoice_id",
        "track_id",
        "unit_price AS paid",
        "quantity",
    )
    return tables.entity("invoice_items").selectExpr(*columns)


def _read_customers(tables: EntitySource) -> DataFrame:
    return _rows(
        tables, "customers", "customer_id", "first_name", "last_name", "company"
    )


def _with_buyer(
    lines: DataFrame, customers: DataFrame, tables: EntitySource
) -> DataFrame:
    """Join invoice lines to customers, deduplicating invoices and lines where the joins co-locate duplicates."""
    invoices = tables.entity("invoices").selectExpr(
        "row_id AS invoice_id", "customer_id"
    )
    customer_invoices = lookup(invoices, customers, "customer_id").dropDuplicates(
        ["invoice_id"]
    )
    return lookup(lines, customer_invoices, "invoice_id").dropDuplicates(
        ["invoice_id", "line_id"]
    )


def build_track_sales(tables: EntitySource, price_paid: bool = False) -> DataFrame:
    """Return one row per track and invoice line, plus one row for each unsold track."""
    (tracks, track_count), lines = materialize_and_count(
        _read_tracks(tables)
    ), _read_invoice_lines(tables)
    numbered_tracks = number_rows(
        tracks, "track_id", "track_number", within="album_id", rows=track_count
    )
    catalog = _enrich_tracks(numbered_tracks, tables).withColumns(
        {
            "track_name": title_case(strip("track_name")),
            "genre_name": strip("genre_name"),
            "media_name": strip("media_name"),
        }
    )
    customers = _read_customers(tables).select(
        "customer_id",
        title_case(strip(full_name(strip("first_name"), strip("last_name")))).alias(
            "customer"
        ),
        strip("company").alias("company"),
    )
    sales = pad_missing_details(
        _with_buyer(lines, customers, tables), tracks, "track_id", same_keys=lines
    )
    sales = sales.withColumn("company", coalesce_not_available("company"))
    return lookup(sales, catalog, "track_id", "inner").selectExpr(
        "track_id AS id_cancion",
        "album_title AS nombre_album",
        "IF(album_id IS NULL, NULL, int(track_number)) AS numero_pista",
        "track_name AS nombre_cancion",
        "artist_name AS interprete",
        "genre_name AS genero_musical",
        "media_name AS tipo_medio",
        "customer AS nombre_completo_cliente",
        "company AS empresa",
        "invoice_id AS numero_factura",
        "line_id AS numero_linea_factura",
        f"{'paid' if price_paid else 'unit_price'} AS precio_unitario",
        "quantity AS cantidad",
    )


def _build_purchases(tables: EntitySource) -> DataFrame:
    """Return one row per invoice line with a matching track, including the buyer fields and sort columns."""
    customers = _read_customers(tables).select(
        "customer_id",
        F.upper(full_name("first_name", "last_name")).alias("name"),
        "company",
    )
    track_ids = tables.entity("tracks").selectExpr("row_id AS track_id")
    lines = semi_join(
        _read_invoice_lines(tables), track_ids, "track_id"
    ).withColumnRenamed("paid", "unit_price")
    return _with_buyer(lines, customers, tables).withColumns(
        {
            "company": coalesce_not_available("company"),
            "no_invoice": F.isnull("invoice_id"),
        }
    )


def build_track_buyers(tables: EntitySource) -> DataFrame:
    """Return one row per track with its purchases in the ``users`` array, which is null for unsold tracks."""
    buyers = collect_records(
        _build_purchases(tables),
        "track_id",
        _BUYER_FIELDS,
        _BUYER_SORT_COLUMNS,
        "users",
    )
    return (
        _enrich_tracks(_read_tracks(tables, "composer"), tables)
        .join(buyers, "track_id", "left")
        .select(
            "track_id",
            "track_name",
            "composer",
            "unit_price",
            "album_title",
            "artist_name",
            "genre_name",
            "media_name",
            "users",
        )
    )


def build_buyer_pages(tables: EntitySource, page_size: int) -> DataFrame:
    """Paginate each sold track's purchases into arrays of up to ``page_size``, with a zero-based ``page_no``."""
    purchases, row_count = materialize_and_count(_build_purchases(tables))
    numbered = number_rows(
        purchases,
        _BUYER_SORT_COLUMNS,
        "place",
        within="track_id",
        start=0,
        rows=row_count,
    )
    pages = numbered.groupBy(
        "track_id", F.expr(f"place DIV {page_size:d}").alias("page_no")
    )
    return pages.agg(collect_sorted_records(_BUYER_FIELDS, ["place"]).alias("users"))


def _open_inputs(lake: Lake, source: str, from_dump: bool) -> EntitySource:
    return StoreDump(lake) if from_dump else open_tables(lake.spark, source)


def track_sales_wide(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    from_dump: bool = False,
    price_paid: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Clean and denormalize the store's eight tables into ``canciones``, then publish and return it.

    ``from_dump`` reads the lake's CSV dump instead of ``source``. ``price_paid`` reports the invoice line price
    instead of the catalog price. ``single_file`` writes with a single task, so use it only for small results.
    """
    target_lake = Lake.open(spark, lake)
    with target_lake.run("Wide sales table of the store", "track_sales_wide") as run:
        publish = run.publish_single_file if single_file else run.publish
        sales = build_track_sales(
            _open_inputs(target_lake, source, from_dump), price_paid
        )
        published = publish(reporting_zone(target_lake), "canciones", sales)
    return published.read(keep_empty=True)


def store_landing_to_process(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Dump the store's database, then publish and return the wide sales table built only from that dump."""
    target_lake = Lake.open(spark, lake)
    dump_tables(open_tables(spark, source), target_lake)
    return track_sales_wide(spark, source, target_lake.root, from_dump=True)


def track_buyers_nested(
    spark: SparkSession, source: str, lake: str | None = None, from_dump: bool = False
) -> DataFrame:
    """Publish and return one row per track with an array of its buyers.

    All of a track's buyers are stored in one row. For tracks with millions of sales, use ``track_buyer_pages``.
    """
    target_lake = Lake.open(spark, lake)
    with target_lake.run("Buyers of each track", "track_buyers_nested") as run:
        buyers = build_track_buyers(_open_inputs(target_lake, source, from_dump))
        published = run.publish(reporting_zone(target_lake), "track_buyers", buyers)
    return published.read(keep_empty=True)


def track_buyer_pages(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    from_dump: bool = False,
    page_size: int = 100,
) -> DataFrame:
    """Publish and return paginated buyer lists, keeping row size bounded regardless of a track's sales."""
    target_lake = Lake.open(spark, lake)
    with target_lake.run("Buyers of each track, in pages", "track_buyer_pages") as run:
        pages = build_buyer_pages(
            _open_inputs(target_lake, source, from_dump), page_size
        )
        published = run.publish(reporting_zone(target_lake), "track_buyer_pages", pages)
    return published.read(keep_empty=True)


def top_artists_by_genre(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Return the top artists by units sold in each genre, with their revenue and distinct buyer count."""
    tables = open_tables(spark, source)
    artists = read_store_table(tables, "artists", "artist_id", "name AS artist_name")
    genres = read_store_table(tables, "genres", "genre_id", "name AS genre_name")
    albums = read_store_table(tables, "albums", "album_id", "artist_id")
    tracks = lookup(
        read_store_table(tables, "tracks", "track_id", "album_id", "genre_id"),
        albums,
        "album_id",
        "inner",
    )
    invoices = read_store_table(tables, "invoices", "invoice_id", "customer_id")
    totals = (
        lookup(
            lookup(_read_invoice_lines(tables).distinct(), tracks, "track_id", "inner"),
            invoices,
            "invoice_id",
        )
        .groupBy("genre_id", "artist_id")
        .agg(
            F.zeroifnull(F.sum("quantity")).alias("units"),
            F.zeroifnull(F.sum(F.expr("quantity * paid"))).alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    artist_totals = lookup(totals, artists, "artist_id", "inner")
    top_artists = top_per_key(
        artist_totals, "genre_id", [F.desc("units"), "artist_id"], top, "artist_rank"
    )
    return lookup(top_artists, genres, "genre_id", "inner").select(
        "genre_id",
        "artist_rank",
        "genre_name",
        "artist_id",
        "artist_name",
        "units",
        "revenue",
        "buyers",
    )
