"""Mappings between string IDs and the dense integer indices that the factor model requires.

IDs are indexed like MLlib's ``StringIndexer``: from 0 by descending frequency, with ties in ascending string
order. Unlike a ``StringIndexerModel``, the mappings are DataFrames, so they need not fit on one machine.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_lookup, union_all
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.profiling import count_activity
from shelfrank.operators.requests import has_text
from shelfrank.sources.schemas import ITEM, SIDES, USER, Side


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a user DataFrame and an item DataFrame, adding ``side`` as the first column."""
    side_dfs = zip(SIDES, (users, items))
    return union_all(
        df.select(F.lit(side.name).alias("side"), "*") for side, df in side_dfs
    )


def _assign_id_indices(counts: DataFrame, start: Column) -> DataFrame:
    numbered = with_row_number(
        counts.dropna(), [F.desc("rating_count"), "id"], "id_index", within=["side"]
    )
    return numbered.withColumn("id_index", (start + F.col("id_index")).cast("int"))


@dataclass(frozen=True)
class IdIndex:
    """User and book ID dictionaries, with columns ``side``, ``id``, ``rating_count`` and ``id_index``."""

    entries: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame) -> "IdIndex":
        """Build an index of the users and books in ``ratings``."""
        return cls(_assign_id_indices(count_activity(ratings), start=F.lit(0)))

    def extend(self, ratings: DataFrame) -> "IdIndex":
        """Append the unseen users and books in ``ratings``, preserving all existing indices."""
        unseen = count_activity(ratings).join(self.entries, ["side", "id"], "left_anti")
        return IdIndex(
            self.entries.unionByName(
                _assign_id_indices(unseen, start=self.size_of_side())
            )
        )

    @cached_property
    def sizes(self) -> dict[Side, int]:
        """The number of users and the number of books."""
        return dict(
            zip(
                SIDES,
                self.entries.agg(
                    *(F.count_if(side.matches()) for side in SIDES)
                ).first(),
            )
        )

    def size_of_side(self) -> Column:
        """Return the dictionary size for each row's ``side``, which is also its next available index."""
        return F.when(USER.matches(), self.sizes[USER]).otherwise(self.sizes[ITEM])

    def dictionary(self, side: Side) -> DataFrame:
        """Return one side's dictionary with that side's column names, such as ``user_id`` and ``user_index``."""
        return (
            self.entries.filter(side.matches())
            .select("id", "id_index")
            .toDF(side.key, side.number)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``user_index`` and ``item_index``. Null and unknown IDs map to the dictionary size."""
        for side in SIDES:
            df = join_lookup(df, self.dictionary(side), side.key, "left")
        return df.fillna({side.number: size for side, size in self.sizes.items()})

    def decode(
        self, df: DataFrame, side: Side, output_col: str | None = None
    ) -> DataFrame:
        """Add the original ID for a side's index, as ``output_col`` if given. Unknown indices map to null."""
        ids = self.dictionary(side).withColumnRenamed(side.key, output_col or side.key)
        return join_lookup(df, ids, side.number, "left")


def resolve_users(requests: DataFrame, indexed: DataFrame) -> DataFrame:
    """Look up each request's ``user_index`` in any DataFrame that has it, such as the indexed ratings.

    Use this when no dictionary was saved. ``known`` indicates whether the user was found.
    """
    valid_requests = requests.filter(has_text("user_id")).select(
        "request_id", "user_id"
    )
    indices = indexed.select("user_id", "user_index").distinct()
    return join_lookup(valid_requests, indices, "user_id", "left").withColumn(
        "known", F.col("user_index").isNotNull()
    )
