"""Clean and deduplicate parsed listens before merging them into the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from playlog.functions.text import null_if_token
from playlog.schemas import LISTEN_TEXT_COLUMNS


def replace_null_tokens(listens: DataFrame) -> DataFrame:
    """Replace null tokens, such as "" or NA, with null in the id and name columns."""
    return listens.withColumns(
        {name: null_if_token(col(name)) for name in LISTEN_TEXT_COLUMNS}
    )


def is_complete() -> Column:
    """Return whether `user_id`, `track_id` and `listened_at` are all non-null."""
    return isnotnull("user_id") & isnotnull("track_id") & isnotnull("listened_at")


def filter_complete(listens: DataFrame) -> DataFrame:
    """Drop rows with a missing user, track or timestamp."""
    return listens.where(is_complete())


def deduplicate(listens: DataFrame) -> DataFrame:
    """Return distinct complete rows. Name variants of the same listen remain separate rows."""
    return filter_complete(listens).distinct()
