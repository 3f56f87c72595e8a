"""Jobs that build, apply and extend the dictionaries mapping user and book IDs to contiguous indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import indexing
from shelfrank.operators.indexing import IdIndex
from shelfrank.plans.dictionaries import extend_dictionaries, save_dictionaries
from shelfrank.queries.tables import NEW_RATINGS_SQL, PROCESSED_RATINGS_SQL, Tables
from shelfrank.sources.schemas import ITEM, USER
from shelfrank.sources.scratch import resolve_output_folder
from shelfrank.sources.storage import join_path


def _build_and_save_index(tables: Tables, data_dir: str) -> IdIndex:
    return save_dictionaries(IdIndex.build(tables.processed_ratings()), data_dir)


def build_id_index(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign zero-based indices to users and books by descending rating count, and save both dictionaries."""
    return _build_and_save_index(
        Tables(spark, tables_dir), resolve_output_folder(spark, output_dir)
    ).entries


ID_INDEX_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY side ORDER BY rating_count DESC, id) - 1)::INT AS id_index
FROM (SELECT side, id, count(*) AS rating_count
      FROM (SELECT unnest(['user', 'item']) AS side, unnest([user_id, isbn]) AS id
            FROM ({PROCESSED_RATINGS_SQL}))
      GROUP BY side, id)
"""


def encode_ids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each event's user and book IDs with the saved dictionaries, then decode the item index to an ISBN."""
    tables = Tables(spark, tables_dir)
    index = _build_and_save_index(tables, resolve_output_folder(spark, output_dir))
    events = (
        tables.read("rating_events").select("event_id", "user_id", "isbn").distinct()
    )
    return index.decode(index.encode(events), ITEM, "decoded_isbn")


ENCODED_EVENTS_SQL = f"""
WITH entries AS ({ID_INDEX_SQL})
SELECT DISTINCT event_id, user_id, isbn,
       coalesce(u.id_index, (SELECT count(*) FROM entries WHERE side = 'user'))::INT AS user_index,
       coalesce(i.id_index, (SELECT count(*) FROM entries WHERE side = 'item'))::INT AS item_index,
       i.id AS decoded_isbn
FROM rating_events
LEFT JOIN entries u ON u.side = 'user' AND u.id = user_id
LEFT JOIN entries i ON i.side = 'item' AND i.id = isbn
"""


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each requesting user's index from the processed ratings, without a saved dictionary."""
    tables = Tables(spark, tables_dir)
    user_dictionary = IdIndex.build(tables.processed_ratings()).dictionary(USER)
    return indexing.resolve_users(tables.read("recommend_requests"), user_dictionary)


RESOLVED_USERS_SQL = f"""
SELECT request_id, user_id, id_index AS user_index, id_index IS NOT NULL AS known
FROM recommend_requests LEFT JOIN ({ID_INDEX_SQL}) ON side = 'user' AND id = user_id
WHERE user_id <> ''
"""


def extend_id_index(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append unseen users and books from new ratings to the saved dictionaries, preserving existing indices."""
    tables = Tables(spark, tables_dir)
    data_dir = resolve_output_folder(spark, output_dir)
    base_index = _build_and_save_index(tables, data_dir)
    extended_index = extend_dictionaries(
        tables.read("rating_events"), data_dir, join_path(data_dir, "extended")
    )
    is_new = F.col("id_index") >= base_index.size_of_side()
    return extended_index.entries.select(
        "side", "id", "id_index", is_new.alias("is_new")
    )


EXTENDED_ID_INDEX_SQL = f"""
WITH entries AS ({ID_INDEX_SQL}), unseen AS (
    SELECT side, id, count(*) AS events
    FROM (SELECT unnest(['user', 'item']) AS side, unnest([user_id, isbn]) AS id FROM ({NEW_RATINGS_SQL}))
    ANTI JOIN entries USING (side, id)
    GROUP BY side, id
)
SELECT side, id, id_index, false AS is_new FROM entries
UNION ALL
SELECT side, id,
       ((SELECT count(*) FROM entries WHERE side = unseen.side)
        + row_number() OVER (PARTITION BY side ORDER BY events DESC, id) - 1)::INT,
       true
FROM unseen
"""
