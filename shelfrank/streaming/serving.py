"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.factors import Factors
from shelfrank.operators.popularity import filter_eligible_books
from shelfrank.operators.recommendation import Scorer, recommend
from shelfrank.operators.requests import rejected_requests
from shelfrank.sources.schemas import RECOMMEND_REQUESTS
from shelfrank.sources.scratch import materialize
from shelfrank.sources.stored_tables import BatchTable
from shelfrank.streaming.job import StreamJob

_RESPONSE_SCHEMA = "request_id bigint, rank int, user_id string, source string, isbn string, als_score double, rerank_score double"


class RecommendationServingJob(StreamJob):
    """Appends one recommendation list per request to the answers table.

    Recommendations come from the latent factors, falling back to the popular books in ``statistics``.
    If a ``scorer`` is given, lists are re-ranked when the request asks for it. Requests without a user ID
    are written to the rejected table.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        factors: Factors,
        statistics: DataFrame,
        scorer: Scorer | None = None,
    ) -> None:
        super().__init__(spark, base_dir)
        self.factors, self.scorer = factors, scorer
        self.statistics = materialize(filter_eligible_books(statistics))
        self.answers = BatchTable(spark, self.path("answers"), _RESPONSE_SCHEMA)
        self.rejected = BatchTable(
            spark, self.path("rejected"), f"{RECOMMEND_REQUESTS}, error string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = materialize(batch_df, self.spark)
        self.answers.write(
            recommend(requests, self.factors, self.statistics, self.scorer), batch_id
        )
        self.rejected.write(rejected_requests(requests, "user_id"), batch_id)

    def read(self) -> DataFrame:
        return self.answers.read()
