r"""Format conversations as training text with a loss mask, and parse them back.

Each turn is rendered as `<turn>role<text>content</turn>` plus a newline. Within a role or text,
backslashes are doubled and markers get a backslash after the `<`, as in `<\/turn>`. This prevents
marker injection, and removing the escape backslashes restores the original.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    ifnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from playlog.operators.joins import union_all

_OPEN = "<turn>"
_SAYS = "<text>"
_CLOSE = "</turn>\n"
_ESCAPE_PATTERN = r"\\|<(?=/?turn>|text>)"
_TURN_PATTERN = re.compile(f"{_OPEN}(.*?){_SAYS}(.*?){_CLOSE}", re.DOTALL)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_branches(branches: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render `best_branches` output as `conv_id`, `branch`, `part`, `formatted` and `loss_spans`.

    A loss span gives the `start` and exclusive `end` of a `trained_role` message, as code point
    offsets into `formatted`. Each branch is one row with `part` 0, unless `is_split` is set; its
    parts then concatenate to the full branch. Null roles and texts are rendered as empty strings.
    """
    role, text = (_escape(ifnull(name, lit(""))) for name in ("role", "text"))
    keys = ["conv_id", "branch", "part", "is_split"]
    turns = branches.select(
        *keys,
        "position",
        concat(lit(_OPEN), role, lit(_SAYS), text, lit(_CLOSE)).alias("written"),
        when(col("role") == trained_role, length(text)).alias("loss_chars"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", F.sum(length("written")).over(running_window) - len(_CLOSE)
    )

    def to_loss_span(turn: Column) -> Column:
        return struct(
            (turn.end - turn.loss_chars).alias("start"), turn.end.alias("end")
        )

    sorted_turns = sort_array(
        collect_list(struct("position", "written", "loss_chars", "end"))
    )
    loss_turns = F.filter("turns", lambda turn: turn.loss_chars.isNotNull())
    return (
        turns.groupBy(*keys)
        .agg(sorted_turns.alias("turns"))
        .select(
            *keys,
            array_join("turns.written", "").alias("formatted"),
            transform(loss_turns, to_loss_span).alias("loss_spans"),
        )
    )


def digest_formatted_branches(parts: DataFrame) -> DataFrame:
    """Parse `format_branches` output and checksum each branch for auditing against its source.

    `turns_sha256` hashes the newline-terminated role and text of each of the `n_turns` turns.
    `loss_chars` and `loss_sha256` cover the unescaped text within the loss spans.
    """
    keys = ["conv_id", "branch"]
    split_parts = (
        parts.where("is_split").repartition(*keys).sortWithinPartitions(*keys, "part")
    )
    schema = f"{parts.select(keys).schema.toDDL()}, {_DIGEST_SCHEMA}"
    ordered_dfs = (parts.where("NOT is_split"), split_parts)
    return union_all(df.mapInArrow(_digest_branches, schema) for df in ordered_dfs)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted part into one (role, text) pair per turn."""
    return (
        (unescape(turn[1]), unescape(turn[2]))
        for turn in _TURN_PATTERN.finditer(formatted)
    )


def unescape(escaped: str) -> str:
    """Remove template escaping from a role or text, such as the contents of a loss span."""
    return re.sub(r"\\(.)", r"\1", escaped)


def _escape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def _digest_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for part in zip(
            batch["conv_id"], batch["branch"], batch["formatted"], batch["loss_spans"]
        )
    )
    digests = (
        _digest_branch(*key, group) for key, group in groupby(parts, itemgetter(0, 1))
    )
    while rows := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(rows)


def _digest_branch(
    conv_id: pa.Scalar, branch: pa.Scalar, parts: Iterable[tuple]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, _, formatted_scalar, spans in parts:
        formatted = formatted_scalar.as_py()
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans.as_py():
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "branch": branch,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
