"""Tests for strict and lenient JSON line parsing, using synthetic and deliberately corrupted lines."""

import random
import re
from datetime import datetime

import pyarrow as pa
import pytest

from playlog.functions.text import WHITE_SPACE
from playlog.plans.raw import read_leniently
from playlog.plans.validation import select_accepted, validate_lines
from playlog.sources.tables import read_listen_lines
from tests import odd_rows, row_by_row
from tests.odd_rows import raw_line
from tests.support import collect_rows, make_isolated_session

DEFAULT_TIME = datetime(2019, 3, 1, 0, 26, 40)

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def collect_outcomes(spark, parse, lines):
    """Return each line's error reason, or its parsed values if there is none, in input order."""
    table = pa.table({"place": range(len(lines)), "line_text": lines})
    rows = sorted(collect_rows(parse(spark.createDataFrame(table).repartition(4))))
    return [error or tuple(values) for _, _, error, *values in rows]


def generate_corrupted_lines(count):
    """Generate lines with edge-case values, replacing, inserting or deleting a character in some."""
    rng, lines = random.Random(1), []
    for _ in range(count):
        fields = rng.sample(
            ["user", "track", "time", "title", "artist"], rng.randrange(3)
        )
        line = raw_line(
            **{field: rng.choice(odd_rows.JSON_VALUES[:-1]) for field in fields}
        )
        if rng.random() < 0.7:
            pos = rng.randrange(len(line))
            replacement = rng.choice(["", *"{}[]\",:\\' \t0.-é"])
            line = line[:pos] + replacement + line[pos + rng.randrange(2) :]
        lines.append(line)
    return lines


LINES = (
    odd_rows.malformed_lines()
    + odd_rows.lines_with_every_value()
    + generate_corrupted_lines(4000)
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_matches_reference_parser(spark, ansi):
    session = make_isolated_session(spark, {"spark.sql.ansi.enabled": ansi})
    for line, outcome in zip(
        LINES, collect_outcomes(session, validate_lines, LINES), strict=True
    ):
        assert outcome == row_by_row.validate(line), line


def test_lenient_parsing_matches_reference_parser(spark):
    for line, outcome in zip(
        LINES, collect_outcomes(spark, read_leniently, LINES), strict=True
    ):
        listen = outcome if isinstance(outcome, tuple) else None
        assert listen == row_by_row.read_leniently(line), line


def test_validation_returns_expected_values_and_errors(spark):
    examples = {
        raw_line(user='" U "', title='"\\u00a0Ünï "'): (
            " U ",
            "m",
            "ünï",
            "a",
            DEFAULT_TIME,
        ),
        raw_line(user="1.50", track="true", metadata=None): (
            "1.50",
            "True",
            "",
            "",
            DEFAULT_TIME,
        ),
        raw_line(time='"0"'): ("u", "m", "t", "a", datetime(1970, 1, 1)),
        raw_line(time="-0.5"): ("u", "m", "t", "a", datetime(1969, 12, 31, 23, 59, 59)),
        raw_line() + " more": "not_json",
        raw_line(time="0", user="[1]"): "missing_field",
        raw_line(user="[1]", time='"soon"'): "bad_id",
        raw_line(time="1551400000000", title="null"): "bad_time",
        raw_line(title="null"): "bad_metadata",
    }
    assert collect_outcomes(spark, validate_lines, list(examples)) == list(
        examples.values()
    )


def test_lenient_parsing_returns_expected_values_and_errors(spark):
    examples = {
        raw_line(user='""', track=None, title='" NA "', artist="null"): (
            "",
            " NA ",
            None,
        ),
        raw_line(title='{"z": 1, "a": [true]}'): ("u", '{"z":1,"a":[true]}', "A"),
    }
    assert collect_outcomes(spark, read_leniently, list(examples)) == [
        (*values, DEFAULT_TIME) for values in examples.values()
    ]
    errors = {
        " \u3000": "blank",
        "{": "not_json",
        raw_line(user="7"): "bad_user",
        raw_line(time='"7"'): "bad_time",
        raw_line(artist=None): "bad_metadata",
    }
    assert collect_outcomes(spark, read_leniently, list(errors)) == list(
        errors.values()
    )


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_filtering_validated_lines_parses_json_once(spark, sample_tables, capsys):
    listens_df = select_accepted(
        validate_lines(read_listen_lines(spark, sample_tables))
    )
    listens_df.where("user_id > 'a' AND track_name != ''").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("read", [validate_lines, read_leniently])
def test_generated_methods_stay_below_jit_size_limit(
    spark, sample_tables, capsys, read
):
    read(spark.read.parquet(f"{sample_tables}/listen_lines.parquet")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
