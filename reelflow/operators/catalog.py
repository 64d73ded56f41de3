"""The film catalog: counts, page numbers, pages and card titles.

The catalog is the movies table, ranked 1, 2, ... by movieId. Ranks come
from ``number_rows`` (no single-task window), so paging every film costs two
small aggregations and one join, and any page is a range filter on rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.defaults import CARD_TITLE_WIDTH as CARD_WIDTH
from reelflow.defaults import CATALOG_PAGE_SIZE as DEFAULT_PAGE_SIZE
from reelflow.functions.text import card_title
from reelflow.operators.ranking import number_rows


def ranked_catalog(movies: DataFrame) -> DataFrame:
    """The movies table with ``rank`` (1-based, ascending movieId)."""
    return number_rows(movies, "movieId", name="rank")


def catalog_count(movies: DataFrame) -> DataFrame:
    """One row: n_films, the number of films in the catalog."""
    return movies.agg(F.count(F.lit(1)).alias("n_films"))


def page_count(n_films, size) -> F.Column:
    """ceil(n_films / size); 0 for an empty catalog."""
    return F.when(size >= 1, F.ceil(n_films / size)).cast("bigint")


def catalog_pages(movies: DataFrame, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One row: size, n_films and n_pages = ceil(n_films / size)."""
    counted = catalog_count(movies)
    return counted.select(F.lit(size).cast("int").alias("size"), "n_films",
                          page_count(F.col("n_films"), F.lit(size)).alias("n_pages"))


def catalog_page(movies: DataFrame, page: int | None = 1, size: int | None = DEFAULT_PAGE_SIZE
                 ) -> DataFrame:
    """Films ranked (page-1)*size+1 .. page*size; page below 1 is page 1."""
    page = max(1, page or 1)
    size = DEFAULT_PAGE_SIZE if size is None else size
    ranked = ranked_catalog(movies)
    lo, hi = (page - 1) * size + 1, page * size
    return (ranked.where(F.col("rank").between(lo, hi))
            .select("rank", "movieId", "title", "genre", "release_date", "url"))


def catalog_all_pages(movies: DataFrame, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every film with its rank and page = floor((rank - 1) / size) + 1."""
    ranked = ranked_catalog(movies)
    return ranked.select("movieId", "rank",
                         (F.floor((F.col("rank") - 1) / F.lit(size)) + 1).cast("bigint").alias("page"))


def write_paged_catalog(movies: DataFrame, path: str, size: int = DEFAULT_PAGE_SIZE,
                        pages_per_block: int = 1000) -> DataFrame:
    """Store the paged catalog partitioned by page range (``page_block``).

    A page request then reads one partition folder. Returns the stored table.
    """
    ranked = ranked_catalog(movies)
    paged = ranked.withColumn("page", (F.floor((F.col("rank") - 1) / F.lit(size)) + 1).cast("bigint"))
    paged = paged.withColumn("page_block", F.floor((F.col("page") - 1) / F.lit(pages_per_block)))
    (paged.repartition("page_block").sortWithinPartitions("rank")
     .write.mode("overwrite").partitionBy("page_block").parquet(path))
    spark: SparkSession = movies.sparkSession
    return spark.read.parquet(path)


def title_cards(movies: DataFrame, width: int = CARD_WIDTH) -> DataFrame:
    """movieId, title and card_title, the first ``width`` characters of the title."""
    return movies.select("movieId", "title", card_title(F.col("title"), width).alias("card_title"))


def serve_pages(requests: DataFrame, movies: DataFrame, width: int = CARD_WIDTH,
                chunk: int = 4096) -> DataFrame:
    """Answer every '/' request with the films of its page.

    page null or below 1 means 1; size null means 30; size below 1 or a page
    past the end gives no rows. Each request expands to the ranks on its
    page (clipped to the catalog size, so the work equals the answer size)
    and joins the ranked catalog on rank: an equi-join, no range join. The
    expansion goes in two steps - the page's rank range is cut into chunks
    of at most ``chunk`` ranks, the chunks are spread over the tasks, then
    each chunk expands - so a request for a huge page neither builds one
    huge array nor lands on one task. The sizes that Spark expects don't count
    the expanded ranks, so they are merged with the catalog and never broadcast.
    """
    page = F.greatest(F.coalesce(F.col("page"), F.lit(1)), F.lit(1)).cast("bigint")
    size = F.coalesce(F.col("size"), F.lit(DEFAULT_PAGE_SIZE)).cast("bigint")
    n_films = catalog_count(movies).scalar()
    reqs = (requests.where(F.col("route") == "/")
            .select("request_id", page.alias("page"), size.alias("size"))
            .withColumn("n_films", n_films))
    lo = (F.col("page") - 1) * F.col("size") + 1
    hi = F.least(F.col("page") * F.col("size"), F.col("n_films"))
    wanted = (reqs.withColumn("_lo", F.when(F.col("size") >= 1, lo))
              .withColumn("_hi", F.when(F.col("size") >= 1, hi))
              .where(F.col("_lo") <= F.col("_hi")))
    n_chunks = F.floor((F.col("_hi") - F.col("_lo")) / F.lit(chunk))
    chunks = (wanted.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)))
              .repartition("request_id", "_c"))
    first = F.col("_lo") + F.col("_c") * F.lit(chunk)
    last = F.least(F.col("_hi"), first + F.lit(chunk - 1))
    ranks = chunks.withColumn("rank", F.explode(F.sequence(first, last)))
    answered = ranks.hint("merge").join(ranked_catalog(movies), "rank", "inner")
    return answered.select(
        "request_id", F.col("page").cast("int").alias("page"), F.col("size").cast("int").alias("size"),
        "n_films", page_count(F.col("n_films"), F.col("size")).alias("n_pages"),
        "movieId", "rank", card_title(F.col("title"), width).alias("card_title"),
        "release_date", "url", "genre")
