"""Fuzz tests that compare CSV and JSON record validation with Python's standard library parsers.

All input lines are synthetic and deliberately corrupted.
"""

import csv
import json
import random
from roadflow.operators.result_records import find_malformed_records
from tests.builders import make_file_lines, make_input_df
from tests.compare import collect_rows


def make_corrupted_lines(line: str, noise: str, count: int = 5_000) -> list[str]:
    """Return copies of the line, each with a few random insertions, deletions or truncations."""
    rng, lines = random.Random(6), []
    for _ in range(count):
        text = line
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            suffix = text[position:]
            mutated_suffixes = [rng.choice(noise) + suffix, suffix[1:], ""]
            text = text[:position] + rng.choices(mutated_suffixes, weights=[5, 4, 1])[0]
        lines.append(text)
    return lines


def parse_csv_fields(line: str) -> list[str] | None:
    """Split a CSV line, unquoting only fully quoted fields. Return None for unbalanced quotes."""
    fields, remaining = [], line + ","
    while remaining:
        field = next(csv.reader([remaining]))[0]
        raw_field = '"' + field.replace('"', '""') + '"'
        if not remaining.startswith(raw_field + ","):
            field = raw_field = remaining.partition(",")[0]
        if raw_field.count('"') % 2:
            return None
        fields.append(field)
        remaining = remaining.removeprefix(raw_field + ",")
    return fields


def is_json_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_result_line_is_valid_only_if_it_is_a_single_json_object(spark):
    lines = make_corrupted_lines(
        '{"n":10,"s":{"a":[1.5,null],"b":"x\\"}"}}', noise="{}[],:\"'\\ 0-\t"
    )
    rows = make_file_lines(
        lines, study_id=1, file_path="original/cluster_summary.json/part.json"
    )
    malformed_df = find_malformed_records(
        make_input_df(spark, "result_lines", rows)
    ).select("line_text")
    expected = {line for line in lines if is_json_object(line)}
    assert len(expected) > 200
    assert set(lines) - {line for (line,) in collect_rows(malformed_df)} == expected
