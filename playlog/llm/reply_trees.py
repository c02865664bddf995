"""Select the best root-to-leaf branches of reply trees, using pointer-doubling self-joins.

A tree of depth d takes log2(d) joins to score its paths and as many to reconstruct them. No row
holds a full path and no task holds a whole tree, so conversations can be arbitrarily deep or wide.
The joins carry only ids. Texts are shuffled once, at the end, into the partitions that format them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    nanvl,
    row_number,
    struct,
    zeroifnull,
)

from playlog.operators.joins import Dimension, join_dimensions, union_all
from playlog.operators.keys import assign_keys
from playlog.sources.scratch import (
    freeing_shuffles,
    keeps_only_result,
    materialize,
    materialize_with_aggregates,
)

_TURNS_PER_CHUNK = 2**10
_MESSAGE_KEY = ["conv_id", "message_id"]
_CONTENT_COLUMNS = ["role", "text"]
_BRANCH_COLUMNS = ["conv_id", "branch", "branch_score", "length"]


def to_reply_chain(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to single-branch trees.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept as
    separate messages. Rows with a null `conv_id` are dropped. `message_id` is the turn number,
    except that conversations with duplicate or null turns are renumbered.
    """
    rows = _renumber_ambiguous_turns(
        turns.select("conv_id", "turn", *_CONTENT_COLUMNS).dropna(subset="conv_id")
    )
    rows = rows.withColumn("stretch", floor(col("turn") / _TURNS_PER_CHUNK))
    chunk_keys = ["conv_id", "stretch"]

    def lag_turn(*partition_cols: str) -> Column:
        return lag("turn").over(Window.partitionBy(*partition_cols).orderBy("turn"))

    # Spark prunes both the window and this join if `parent_id` is not selected downstream.
    chunk_ends = rows.groupBy(chunk_keys).agg(F.max("turn").alias("turn"))
    joined = rows.join(
        chunk_ends.select(*chunk_keys, lag_turn("conv_id").alias("carried")),
        chunk_keys,
        "left",
    )
    return joined.select(
        "conv_id",
        col("turn").alias("message_id"),
        coalesce(lag_turn(*chunk_keys), "carried").alias("parent_id"),
        *_CONTENT_COLUMNS,
        lit(0).alias("score"),
    )


def best_branches(
    messages: DataFrame, branches: int = 1, turns_per_part: int = 1024
) -> DataFrame:
    """Return the messages on the top `branches` root-to-leaf paths of each conversation.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns
    are ignored. Paths are ranked by mean score, then by length (both descending), then by leaf
    id. The result has `conv_id`, `branch` (1-based rank), `branch_score`, the branch's
    `length`, `position` (0 at the root), `message_id`, `part`, `is_split`, `role` and `text`.
    Paths longer than `turns_per_part` are split and flagged `is_split`; others have only `part` 0.

    Null and NaN scores count as 0. A message with a null or missing parent is a root. Messages in
    or below a cycle have no root and are dropped, as are rows with a null `conv_id` or
    `message_id`. Rows are deduplicated on these ids by greatest (score, parent, role, text).
    `messages` must be deterministic, because its parent links and texts are read separately.
    """
    if min(branches, turns_per_part) < 1:
        raise ValueError("branches and turns_per_part must be positive")
    score = nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("score")
    messages = messages.select(
        *_MESSAGE_KEY, score, "parent_id", *_CONTENT_COLUMNS
    ).dropna(subset=_MESSAGE_KEY)
    with freeing_shuffles(messages.sparkSession):
        messages = _deduplicate_messages(messages)
        paths = _best_paths(messages.drop(*_CONTENT_COLUMNS), branches)
        large_convs = materialize(
            messages.groupBy("conv_id").count().where(col("count") > turns_per_part)
        )
    path_rows = paths.select(
        "*",
        floor(col("position") / turns_per_part).alias("part"),
        (col("length") > turns_per_part).alias("is_split"),
    )
    return _join_texts(
        path_rows, messages.select(*_MESSAGE_KEY, *_CONTENT_COLUMNS), large_convs
    )


def _renumber_ambiguous_turns(turns: DataFrame) -> DataFrame:
    """Renumber conversations that have duplicate or null turns, using a distributed sort."""
    is_ambiguous = (col("count") > 1) | isnull("turn")
    with freeing_shuffles(turns.sparkSession):
        turn_counts = turns.groupBy("conv_id", "turn").count()
        ambiguous_convs = materialize(
            turn_counts.where(is_ambiguous).groupBy("conv_id").count()
        )
        if ambiguous_convs.isEmpty():
            return turns
        flagged = join_dimensions(
            turns, Dimension(ambiguous_convs, ["conv_id"], "left")
        )
        null_flags = {
            f"no_{name}": isnull(name) for name in ("turn", *_CONTENT_COLUMNS)
        }
        sort_cols = ["conv_id", "no_turn", "turn", "no_role", "role", "no_text", "text"]
        ambiguous_turns = flagged.where(isnotnull("count")).withColumns(null_flags)
        renumbered = assign_keys(ambiguous_turns, sort_cols, "number", after=0).rows
    unambiguous_turns = flagged.where(isnull("count")).select(turns.columns)
    return unambiguous_turns.union(
        renumbered.select("conv_id", "number", *_CONTENT_COLUMNS)
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by message key, shuffling the texts only if duplicate keys exist."""
    if messages.groupBy(_MESSAGE_KEY).count().where(col("count") > 1).isEmpty():
        return messages
    max_content = F.max(struct("score", "parent_id", *_CONTENT_COLUMNS)).alias(
        "content"
    )
    return materialize(
        messages.groupBy(_MESSAGE_KEY)
        .agg(max_content)
        .select(*_MESSAGE_KEY, "content.*")
    )


def _join_texts(
    path_rows: DataFrame, texts: DataFrame, large_convs: DataFrame
) -> DataFrame:
    """Attach texts to path rows, partitioned by conversation and part for formatting.

    A regular join would partition by message, so formatting would shuffle every text again.
    Only texts in `large_convs` need a join first to look up their part, if they have one.
    """
    if large_convs.isEmpty():
        texts_with_part = [texts.withColumn("part", lit(0))]
    else:
        conv_sizes = Dimension(large_convs, ["conv_id"], "left")
        is_large = isnotnull("count")
        texts = join_dimensions(texts, conv_sizes)
        parts = (
            join_dimensions(path_rows, conv_sizes)
            .where(is_large)
            .select(*_MESSAGE_KEY, "part")
            .distinct()
        )
        texts_with_part = [
            texts.where(~is_large).withColumn("part", lit(0)),
            texts.where(is_large).join(parts, _MESSAGE_KEY),
        ]
    message_window = Window.partitionBy("conv_id", "part", "message_id")
    content = {
        name: first(name, ignorenulls=True).over(message_window)
        for name in _CONTENT_COLUMNS
    }
    combined = (
        union_all([path_rows, *texts_with_part])
        .drop("count")
        .repartition("conv_id", "part")
    )
    return combined.withColumns(content).dropna(subset="branch")


@keeps_only_result
def _best_paths(messages: DataFrame, branches: int) -> DataFrame:
    messages = materialize(messages)
    path_stats, ancestor_tables = _build_ancestor_tables(messages)

    parents = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("branch_score"), desc("length"), "message_id"
    )
    paths = (
        path_stats.join(parents, _MESSAGE_KEY, "left_anti")
        .withColumn("branch_score", col("total") / col("length"))
        .withColumn("branch", row_number().over(rank_window))
        .where(col("branch") <= branches)
        .withColumn("position", col("length") - 1)
        .select(*_BRANCH_COLUMNS, "position", "message_id")
    )
    for level in reversed(range(len(ancestor_tables))):
        paths = _with_ancestors(materialize(paths), ancestor_tables[level], 2**level)
    return paths


def _build_ancestor_tables(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `length` and `total` score of each root-to-message path, and the ancestor tables.

    Table k maps each message not yet resolved to a root to its 2**k-th ancestor, in `above`.
    """
    frontier = messages.select(
        "conv_id",
        "message_id",
        col("parent_id").alias("above"),
        lit(1).cast("long").alias("length"),
        col("score").alias("total"),
    )
    resolved = []
    ancestor_tables = []
    reached_root = col("above").isNull()
    while True:
        frontier, counts = materialize_with_aggregates(
            frontier, all=count("*"), arrived=count_if(reached_root)
        )
        resolved.append(frontier.where(reached_root))
        # Path lengths have no gaps, so if no message reaches a root, only cycles remain.
        if counts["all"] == counts["arrived"] or (
            ancestor_tables and not counts["arrived"]
        ):
            return union_all(resolved), ancestor_tables

        ancestor_tables.append(frontier.where(~reached_root))
        pointers = union_all([*resolved[:-1], frontier])
        next_hops = pointers.toDF(
            "conv_id", "above", "next_above", "more_length", "more_total"
        )
        joined = join_dimensions(
            ancestor_tables[-1], Dimension(next_hops, ["conv_id", "above"], "left")
        )
        frontier = joined.select(
            "conv_id",
            "message_id",
            col("next_above").alias("above"),
            (col("length") + zeroifnull("more_length")).alias("length"),
            (col("total") + zeroifnull("more_total")).alias("total"),
        )


def _with_ancestors(
    paths: DataFrame, ancestor_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for each message's ancestor `distance` levels up, if the path is long enough."""

    def build_node(position: Column, id_col: str) -> Column:
        return struct(position.alias("position"), col(id_col).alias("message_id"))

    ancestors = Dimension(ancestor_table.drop("length", "total"), _MESSAGE_KEY, "left")
    position = col("position")
    nodes = array(
        build_node(position, "message_id"), build_node(position - distance, "above")
    )
    return (
        join_dimensions(paths, ancestors)
        .select(*_BRANCH_COLUMNS, inline(nodes))
        .where(position >= 0)
    )
