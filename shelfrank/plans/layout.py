"""Directory names and schemas of the outputs shared between batch jobs."""

# In the data directory.
RATINGS = "ratings"
USERS = "users"
BOOKS = "books"
CATALOG = "catalog"
BOOK_STATISTICS = "book_statistics"
DICTIONARIES = "dictionaries"
SPLITS = "splits"
PREDICTIONS = "predictions"

# In the model directory.
FACTOR_MODEL = "factor_model"
RERANKER = "reranker"
CANDIDATE = "candidate"

# In a candidate's directory, alongside its splits and factor model.
COMPARISON = "comparison"

# In the embedding directory.
USER_EMBEDDINGS = "user_embeddings"
ITEM_EMBEDDINGS = "item_embeddings"

BOOK_STATISTICS_SCHEMA = (
    "isbn string, num_ratings bigint, avg_rating double, stddev_rating double"
)
DICTIONARIES_SCHEMA = "side string, id string, rating_count bigint, id_index int"
RATINGS_SCHEMA = (
    "user_id string, isbn string, rating int, user_index int, item_index int"
)
SPLITS_SCHEMA = f"{RATINGS_SCHEMA}, split string"
PREDICTIONS_SCHEMA = f"{RATINGS_SCHEMA}, prediction double, split string"
