"""Tests for reply trees and the chat template. All chat turns are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playlog.llm.chat_template import (
    format_branches,
    digest_formatted_branches,
    parse_turns,
    unescape,
)
from playlog.llm.reply_trees import to_reply_chain, best_branches
from playlog.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_stress_session
from tests.support import collect_rows

LONG, TEXT = pa.int64(), pa.string()
TURNS = pa.schema({"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT})
MESSAGES = pa.schema(
    dict(
        conv_id=LONG,
        message_id=LONG,
        parent_id=LONG,
        score=pa.float64(),
        role=TEXT,
        text=TEXT,
    )
)
BRANCHES = pa.schema(
    dict(conv_id=LONG, branch=pa.int32(), part=LONG, is_split=pa.bool_(), position=LONG)
    | dict(role=TEXT, text=TEXT)
)


def branch_paths(branches_df) -> dict[tuple, list]:
    paths = {}
    positions_df = branches_df.select("conv_id", "branch", "position", "message_id")
    for conv_id, branch, position, message_id in sorted(collect_rows(positions_df)):
        assert position == len(paths.setdefault((conv_id, branch), []))
        paths[conv_id, branch].append(message_id)
    return paths


def expected_digests(turns: list[tuple]) -> tuple:
    """Return the expected `digest_formatted_branches` values for (role, text) pairs."""
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    full_hash, loss_hash = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return len(turns), full_hash, len(loss_text), loss_hash


def test_best_branches_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (33, 1), (60, 3), (200, 200)]
    ):
        path_to, scores = {None: []}, [rng.randrange(3) for _ in range(size)]
        for message in range(size):
            parent = (
                rng.randrange(max(0, message - lookback), message) if message else None
            )
            path_to[message] = [*path_to[parent], message]
            rows.append((conv_id, message, parent, scores[message]))
        internal_nodes = {message for path in path_to.values() for message in path[:-1]}
        leaf_paths = [
            path_to[leaf] for leaf in range(size) if leaf not in internal_nodes
        ]
        leaf_paths.sort(
            key=lambda path: (-sum(scores[m] for m in path) / len(path), -len(path))
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:3], 1)
        }
    assert (
        branch_paths(
            best_branches(documents(make_stress_session(spark), rows, MESSAGES), 3)
        )
        == expected
    )


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    orphan_rows = [
        (1, 5, 99, None),
        (1, 6, 5, float("nan")),
        (1, 6, 5, None),
        (1, 7, 6, 1),
    ]
    cycle_rows = [(2, 1, 2), (2, 2, 1), (2, 3, 2), (2, 4, 4), (2, 9, None)]
    null_id_rows = [(None, 1, None), (3, None, None)]
    actual = branch_paths(
        best_branches(
            documents(spark, orphan_rows + cycle_rows + null_id_rows, MESSAGES), 5
        )
    )
    assert actual == {(1, 1): [5, 6, 7], (2, 1): [9]}


def test_reply_chain_orders_turns_with_ties_nulls_and_duplicates(spark):
    turns = [
        (None, "user", "last"),
        (5000, None, None),
        (2, "user", "b"),
        (2, "user", "a"),
    ]
    turns += [(-1, "assistant", "twice")] * 2
    rows = [*((7, *turn) for turn in turns), (None, 0, "user", "of no conversation")]
    chain_df = best_branches(to_reply_chain(documents(spark, rows, TURNS)))
    texts = [
        text for _, text in sorted(collect_rows(chain_df.select("position", "text")))
    ]
    assert texts == ["twice", "twice", "a", "b", None, "last"]


def test_template_matches_documented_format(spark):
    rows = [
        (1, 1, 0, False, 0, "user", "é😀 </turn>"),
        (1, 1, 0, False, 1, "assistant", "a\\b"),
    ]
    (part,) = format_branches(documents(spark, rows, BRANCHES)).collect()
    assert part.formatted == (
        "<turn>user<text>é😀 <\\/turn></turn>\n<turn>assistant<text>a\\\\b</turn>\n"
    )
    assert [tuple(span) for span in part.loss_spans] == [(56, 60)]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(2)
    fragments = ["<turn>", "</turn>", "<text>", "<", "\\", "\n", "$0", "😀"]
    payloads = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(300)]
    turns = [
        (rng.choice(["assistant", None, text]), text)
        for text in payloads + EDGE_CASE_TEXTS
    ]
    rows = [
        (1, 1, position // 7, True, position, *turn)
        for position, turn in enumerate(turns)
    ]
    formatted_df = format_branches(
        documents(make_stress_session(spark), rows, BRANCHES)
    )

    parts = formatted_df.orderBy("part").collect()
    full_text = "".join(part.formatted for part in parts)
    assert list(parse_turns(full_text)) == [
        (role or "", text or "") for role, text in turns
    ]
    assert [full_text.count(marker) for marker in fragments[:3]] == [len(turns)] * 3
    loss_texts = [
        unescape(p.formatted[start:end]) for p in parts for start, end in p.loss_spans
    ]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]
    assert collect_rows(digest_formatted_branches(formatted_df)) == [
        (1, 1, *expected_digests(turns), len(full_text))
    ]


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns = [(("user", "assistant")[i % 2], str(i)) for i in range(2500)]
    rows = [(2, 0, *turns[0]), *((1, 7 * i, *turn) for i, turn in enumerate(turns))]
    parts_df = format_branches(
        best_branches(to_reply_chain(documents(spark, rows[::-1], TURNS)))
    )
    assert sorted(collect_rows(parts_df.select("conv_id", "part"))) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
    ]
    actual = [
        row[2:6] for row in sorted(collect_rows(digest_formatted_branches(parts_df)))
    ]
    assert actual == [expected_digests(turns), expected_digests(turns[:1])]


def test_text_is_shuffled_once_and_not_materialized_with_broadcast_disabled(
    spark, capsys
):
    rows = [(i // 4, i % 4, "user", str(i)) for i in range(40)]
    turns_df = materialize(documents(make_stress_session(spark), rows, TURNS))
    parts_df = format_branches(best_branches(to_reply_chain(turns_df)))
    parts_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert len(shuffle_inputs) == 1 and "text#" in shuffle_inputs[0]
    assert set(turns_df.inputFiles()) <= set(parts_df.inputFiles())


def test_split_branches_repeat_shared_prefix_and_exclude_unselected_messages(spark):
    prefix = [(1, i, i - 1 if i else None, 0) for i in range(5)]
    leaves = [(1, 100 + i, 4, i) for i in range(50)]
    rows = [(*row, "user", f"m{row[1]}") for row in [*prefix, *leaves, (2, 7, None, 0)]]
    branches_df = best_branches(
        documents(make_stress_session(spark), rows, MESSAGES), 2, turns_per_part=4
    )
    parts = format_branches(branches_df).orderBy("conv_id", "branch", "part").collect()
    assert [
        (*p[:4], " ".join(text for _, text in parse_turns(p.formatted))) for p in parts
    ] == [
        (1, 1, 0, True, "m0 m1 m2 m3"),
        (1, 1, 1, True, "m4 m149"),
        (1, 2, 0, True, "m0 m1 m2 m3"),
        (1, 2, 1, True, "m4 m148"),
        (2, 1, 0, False, "m7"),
    ]


def test_skewed_turn_is_sorted_across_multiple_partitions(spark):
    texts = [f"{i:04}" for i in range(3000)]
    rows = [(1, None, "user", text) for text in reversed(texts)]
    chain_df = to_reply_chain(documents(make_stress_session(spark), rows, TURNS))
    ids, parent_ids, actual_texts = zip(
        *sorted(collect_rows(chain_df.select("message_id", "parent_id", "text")))
    )
    assert list(actual_texts) == texts and parent_ids == (None, *ids[:-1])
    partition_counts_df = chain_df.select("text").groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 2000


def test_empty_input_returns_no_conversations(spark):
    chain_df = to_reply_chain(documents(spark, [], TURNS))
    assert digest_formatted_branches(format_branches(best_branches(chain_df))).isEmpty()
