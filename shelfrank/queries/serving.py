"""Batch serving jobs that process request tables using the stored factors, ratings and catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.refresh import with_folded_in_users
from shelfrank.operators import catalog, cold_start, popularity, recommendation
from shelfrank.operators.joins import join_lookup
from shelfrank.plans.serving import set_aside_rejected
from shelfrank.queries.scoring import RANKED_BOOKS_SQL
from shelfrank.queries.tables import (
    BOOK_DETAILS_SQL,
    BOOK_STATISTICS_SQL,
    CLEAN_USERS_SQL,
    PROCESSED_RATINGS_SQL,
    Tables,
)
from shelfrank.sources.scratch import materialize, resolve_output_folder

_DETAILS_SQL = "title, author, year, publisher, image_url"

POPULARITY_ORDER_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, isbn))::INT AS rank, *
FROM ({BOOK_STATISTICS_SQL}) WHERE rating_count >= 10
"""


def popular_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 books by mean rating among those with at least 10 ratings, with their metadata."""
    tables = Tables(spark, tables_dir)
    return popularity.describe(
        popularity.get_popular_books(tables.book_statistics()), tables.catalog()
    )


POPULAR_BOOKS_SQL = f"""
SELECT rank, isbn, {_DETAILS_SQL}, avg_rating, rating_count
FROM ({POPULARITY_ORDER_SQL}) LEFT JOIN ({BOOK_DETAILS_SQL}) USING (isbn) WHERE rank <= 20
"""


def popular_by_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 books by mean rating per age band and per country, for cold-start recommendations."""
    tables = Tables(spark, tables_dir)
    return popularity.popular_by_demographic(tables.processed_ratings(), tables.users())


_SEGMENTS_SQL = """
unnest(['age', 'country']) AS kind,
unnest([CASE WHEN age < 5 THEN NULL WHEN age < 18 THEN 'under 18' WHEN age < 30 THEN '18-29'
             WHEN age < 50 THEN '30-49' WHEN age <= 120 THEN '50+' END,
        lower(trim(regexp_extract(location, ',([^,]*)$', 1), ' '))]) AS segment
"""

POPULAR_BY_DEMOGRAPHIC_SQL = f"""
WITH segments AS (SELECT user_id, {_SEGMENTS_SQL} FROM ({CLEAN_USERS_SQL})), books_by_segment AS (
    SELECT kind, segment, isbn, sum(rating)::DOUBLE / count(*) AS avg_rating, count(*) AS rating_count
    FROM ({PROCESSED_RATINGS_SQL}) JOIN segments USING (user_id)
    WHERE segment <> '' GROUP BY ALL HAVING count(*) >= 10
)
SELECT kind, segment, (row_number() OVER best_first)::INT AS rank, isbn, avg_rating, rating_count
FROM books_by_segment
WINDOW best_first AS (PARTITION BY kind, segment ORDER BY avg_rating DESC, rating_count DESC, isbn)
QUALIFY rank <= 10
"""


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each requesting user's 10 highest-rated books."""
    tables = Tables(spark, tables_dir)
    requests = tables.read("recommend_requests")
    return popularity.user_history(
        requests, tables.processed_ratings(), tables.catalog()
    )


USER_HISTORY_SQL = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, isbn))::INT AS rank, isbn,
       title, author, rating::DOUBLE AS rating, image_url
FROM ({PROCESSED_RATINGS_SQL}) SEMI JOIN recommend_requests USING (user_id)
LEFT JOIN ({BOOK_DETAILS_SQL}) USING (isbn)
WHERE user_id <> '' QUALIFY rank <= 10
"""


def _read_valid_requests(
    tables: Tables, table_name: str, required: str, output_dir: str | None
) -> DataFrame:
    return set_aside_rejected(
        tables.read(table_name),
        required,
        resolve_output_folder(tables.spark, output_dir),
    )


def search_catalog(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search titles and authors by case-sensitive substring match; quarantine requests without query text."""
    tables = Tables(spark, tables_dir)
    requests = _read_valid_requests(tables, "search_requests", "query_text", output_dir)
    return catalog.search_catalog(requests, tables.catalog()).drop("total_matches")


SEARCH_RESULTS_SQL = f"""
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY isbn))::INT AS rank, isbn,
       {_DETAILS_SQL}
FROM search_requests JOIN ({BOOK_DETAILS_SQL}) ON contains(title, query_text) OR contains(author, query_text)
WHERE query_text <> '' QUALIFY rank <= coalesce(max_results, 20)
"""


def search_catalog_ignore_case(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a case-insensitive catalog search and include the total match count per request."""
    tables = Tables(spark, tables_dir)
    requests = _read_valid_requests(tables, "search_requests", "query_text", output_dir)
    hits = catalog.search_catalog(requests, tables.catalog(), ignore_case=True)
    return hits.select("request_id", "rank", "isbn", "title", "author", "total_matches")


CASELESS_SEARCH_RESULTS_SQL = f"""
WITH searches AS MATERIALIZED (SELECT *, lower(query_text) AS text FROM search_requests WHERE query_text <> ''),
     lowered AS MATERIALIZED (SELECT *, lower(title) AS t, lower(author) AS a FROM ({BOOK_DETAILS_SQL}))
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY isbn))::INT AS rank, isbn, title,
       author, count(*) OVER (PARTITION BY request_id) AS total_matches
FROM searches JOIN lowered ON contains(t, text) OR contains(a, text)
QUALIFY rank <= coalesce(max_results, 20)
"""


def als_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate the top ``3 * top_n`` ALS candidates per request for re-ranking."""
    tables = Tables(spark, tables_dir)
    return recommendation.als_candidates(
        tables.read("recommend_requests"), tables.factors()
    )


ALS_CANDIDATES_SQL = f"""
SELECT request_id, rank, user_id, isbn, als_score
FROM recommend_requests JOIN ({RANKED_BOOKS_SQL}) USING (user_id)
WHERE user_id <> '' AND rank <= 3 * coalesce(top_n, 10)::BIGINT
"""


def recommend_with_fallback(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend from the stored factors, falling back to popular books; quarantine requests without a user ID."""
    tables = Tables(spark, tables_dir)
    requests = _read_valid_requests(tables, "recommend_requests", "user_id", output_dir)
    recs = recommendation.recommend(
        requests, tables.factors(), tables.book_statistics()
    )
    return recommendation.describe(recs, tables.catalog()).drop("rerank_score")


SERVED_LISTS_SQL = f"""
WITH asked AS (
    SELECT request_id, user_id, coalesce(top_n, 10) AS n FROM recommend_requests WHERE user_id <> ''
), personal AS (
    SELECT request_id, rank, user_id, 'als' AS source, isbn, als_score
    FROM asked JOIN ({RANKED_BOOKS_SQL}) USING (user_id) WHERE rank <= n
)
SELECT * FROM personal
UNION ALL
SELECT request_id, rank, user_id, 'popular', isbn, NULL
FROM asked ANTI JOIN personal USING (request_id) JOIN ({POPULARITY_ORDER_SQL}) ON rank <= n
"""

ENRICHED_LISTS_SQL = f"""
SELECT request_id, rank, user_id, source, isbn, {_DETAILS_SQL}, als_score
FROM ({SERVED_LISTS_SQL}) LEFT JOIN ({BOOK_DETAILS_SQL}) USING (isbn)
"""


def recommend_with_fold_in(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend from the stored factors after folding in requesting users who have ratings but no factors."""
    tables = Tables(spark, tables_dir)
    requests = _read_valid_requests(tables, "recommend_requests", "user_id", output_dir)
    user_ratings = join_lookup(
        tables.clean_ratings(),
        requests.select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    factors = with_folded_in_users(user_ratings, tables.factors())
    return recommendation.recommend(requests, factors, tables.book_statistics()).drop(
        "rerank_score"
    )


def author_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return candidate books by each new user's favourite authors, ranked by mean rating."""
    tables = Tables(spark, tables_dir)
    requests = tables.read("new_user_requests")
    return cold_start.author_candidates(
        requests, tables.catalog(), tables.book_statistics()
    ).drop("top_n")


AUTHOR_CANDIDATES_SQL = f"""
WITH entries AS (
    SELECT request_id, coalesce(top_n, 10) AS n, unnest(favorite_authors) AS name,
           generate_subscripts(favorite_authors, 1)::INT AS entry_no
    FROM new_user_requests
), offered AS (
    SELECT request_id, n, entry_no, isbn, coalesce(avg_rating, 0) AS avg_rating,
           coalesce(rating_count, 0) AS rating_count, 'By your favorite author: ' || author AS reason
    FROM entries JOIN ({BOOK_DETAILS_SQL}) ON contains(author, name)
    LEFT JOIN ({BOOK_STATISTICS_SQL}) USING (isbn)
    QUALIFY row_number() OVER (PARTITION BY request_id, entry_no ORDER BY isbn) <= 5
)
SELECT request_id, (row_number() OVER best_first)::INT AS rank, entry_no, isbn, avg_rating, rating_count, reason
FROM offered
WINDOW best_first AS (PARTITION BY request_id ORDER BY avg_rating DESC, rating_count DESC, entry_no, isbn)
QUALIFY rank <= n
"""


def recommend_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate cold-start recommendations: books by the user's favourite authors first, then popular books."""
    tables = Tables(spark, tables_dir)
    requests = tables.read("new_user_requests")
    return cold_start.recommend_cold_start(
        requests, tables.catalog(), tables.book_statistics()
    )


_COLD_START_SOURCES_SQL = f"""
asked AS (SELECT *, coalesce(top_n, 10)::BIGINT AS n FROM new_user_requests), authors_and_popular AS (
    SELECT request_id, 1 AS list, rank AS place, isbn, avg_rating, rating_count, reason FROM ({AUTHOR_CANDIDATES_SQL})
    UNION ALL
    SELECT request_id, 4, rank, isbn, avg_rating, rating_count, NULL
    FROM asked JOIN ({POPULARITY_ORDER_SQL}) ON rank <= 3 * n
)"""

_DEDUPLICATE_CANDIDATES_SQL = f"""
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY list, place))::INT AS rank, isbn,
       {_DETAILS_SQL}, avg_rating, rating_count, reason
FROM (SELECT * FROM lined_up QUALIFY row_number() OVER (PARTITION BY request_id, isbn ORDER BY list, place) = 1)
JOIN asked USING (request_id) LEFT JOIN ({BOOK_DETAILS_SQL}) USING (isbn)
QUALIFY rank <= n
"""

COLD_START_LISTS_SQL = f"""
WITH {_COLD_START_SOURCES_SQL}, lined_up AS (SELECT * FROM authors_and_popular) {_DEDUPLICATE_CANDIDATES_SQL}
"""


def recommend_cold_start_by_demographic(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Generate cold-start recommendations that also use the top-rated books for the user's age band and country."""
    tables = Tables(spark, tables_dir)
    ratings = materialize(tables.processed_ratings())
    requests = tables.read("new_user_requests")
    popular_by_segment = materialize(
        popularity.popular_by_demographic(ratings, tables.users())
    )
    return cold_start.recommend_cold_start(
        requests,
        tables.catalog(),
        popularity.book_statistics(ratings),
        popular_by_segment,
    )


DEMOGRAPHIC_COLD_START_LISTS_SQL = f"""
WITH {_COLD_START_SOURCES_SQL}, lined_up AS (
    SELECT * FROM authors_and_popular
    UNION ALL
    SELECT request_id, if(kind = 'age', 2, 3), rank, isbn, avg_rating, rating_count,
           'Popular with readers ' || if(kind = 'age', 'aged ', 'from ') || segment
    FROM (SELECT request_id, {_SEGMENTS_SQL} FROM asked) JOIN ({POPULAR_BY_DEMOGRAPHIC_SQL}) USING (kind, segment)
)
{_DEDUPLICATE_CANDIDATES_SQL}
"""
