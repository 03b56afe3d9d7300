"""Tests for request schema edge cases and serving by model stage. All requests are synthetic."""

from __future__ import annotations

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta

from scoreloom.functions.dates import utc_now
from scoreloom.models.linear import LinearModel
from scoreloom.operators.intervals import max_over_covering_intervals
from scoreloom.plans.requests import serve_requests_by_stage
from scoreloom.presets import CHURN
from scoreloom.sources.requests import parse_requests
from scoreloom.tracking.registry import Run
from tests.helpers import create_df, collect_sorted_rows, create_table_df
from tests.odd_tables import CUSTOMER

VALID_BODY = json.dumps({"customers": [CUSTOMER]})


def get_validation_results(spark, bodies) -> list:
    """Return the parsed age for each body, or the reason for its first validation error if it is rejected."""
    rows = [
        {"request_id": request_id, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    parsed_df = parse_requests(create_table_df(spark, "scoring_requests", rows))
    return [
        row.records[0].age if row.records else row.faults[0].reason
        for row in collect_sorted_rows(parsed_df)
    ]


def test_accepts_duplicate_json_keys_and_rejects_trailing_text(spark):
    expected = {
        '{"note": 1, "note": 2, ' + VALID_BODY[1:]: 35,
        '{"note": {"a": [{"b": 1, "b": 2}]}, "end": [], ' + VALID_BODY[1:]: 35,
        VALID_BODY.replace('"age": 35', '"age": 20, "age": 21'): 21,
        VALID_BODY + ",0] junk": "bad_body",
        VALID_BODY + ',{"end": ""}]': "bad_body",
        VALID_BODY + "," + VALID_BODY: "bad_body",
    }
    assert get_validation_results(spark, expected) == list(expected.values())


def test_integer_validation_uses_exact_decimal_digits(spark):
    valid = {
        "35.000": 35,
        "3.5e1": 35,
        '"350e-1"': 35,
        '"0.0035E+4"': 35,
        '"-0.0e-9"': 0,
    }
    valid[f'"{2**63 - 1}.0"'] = 2**63 - 1
    invalid = [
        "35.0000000000000000001",
        f'"35.{"0" * 60}1"',
        '"351e-1"',
        '"1e-400"',
        '"1e19"',
        "9007199254740993.5",
    ]
    bodies = [
        VALID_BODY.replace('"age": 35', f'"age": {age}') for age in [*valid, *invalid]
    ]
    assert get_validation_results(spark, bodies) == [
        *valid.values(),
        *["wrong_type"] * len(invalid),
    ]


def test_served_version_changes_on_promotion_and_rollback_but_not_failed_reload(
    spark, lake
):
    for score in (0.25, 0.5, None):
        run = Run("other", "trial")
        if score:
            lake.registry.log_model(
                run, LinearModel(CHURN.signature(["age"]), score, (0.0,))
            )
        lake.registry.register_run("other", run, {})
    times = [utc_now()]
    for version, stage in [
        (1, "Staging"),
        (2, "Production"),
        (2, "Archived"),
        (3, "Production"),
    ]:
        lake.registry.set_stage("other", version, stage)
        times.append(utc_now())

    rows = [
        {"request_id": n, "received_at": time, "pinned_version": 2, "body": VALID_BODY}
        for n, time in enumerate(times)
    ]
    responses = serve_requests_by_stage(
        lake,
        replace(lake.churn_model, name="other"),
        create_table_df(spark, "scoring_requests", rows),
    )
    staging = ("ok", "other", 1, "Staging", [0.25])
    production = ("ok", "other", 2, "Production", [0.5])
    expected = [("no_model", *[None] * 4), staging, production, staging, staging]
    assert [row[2:7] for row in collect_sorted_rows(responses)] == expected


def test_max_over_covering_intervals_matches_brute_force(spark):
    rng = random.Random(0)
    times = [
        datetime(2025, 3, 9) + timedelta(microseconds=rng.choice([1, 7**14]) * step)
        for step in range(40)
    ]
    times += [datetime.min, datetime(1969, 1, 1), datetime.max]
    intervals = [
        (rng.choice(times), rng.choice([*times, None]), value) for value in range(30)
    ]
    intervals_df = create_df(
        spark, "since timestamp_ntz, until timestamp_ntz, value int", intervals
    )
    points_df = create_df(spark, "at timestamp_ntz", [(time,) for time in times * 2])
    result = max_over_covering_intervals(points_df, "at", intervals_df, "value")
    covering = {
        ts: [
            v
            for start, end, v in intervals
            if start <= ts and (end is None or ts < end)
        ]
        for ts in times
    }
    assert dict(zip(*result.toArrow().to_pydict().values())) == {
        ts: max(vals) for ts, vals in covering.items() if vals
    }
