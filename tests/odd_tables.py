"""Small input tables covering nulls, ties, boundary values and malformed text. All data is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.sources.schemas import CUSTOMER_INPUTS, TABLE_SCHEMAS

START = datetime(2025, 3, 7)
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
TEXTS = [
    "North",
    "north",
    "North ",
    "",
    "Süd",
    "Süd",
    'a,"b"',
    "two\nlines",
    "c\\d",
    "\U0001f600",
    "Ａ",
    None,
]

CUSTOMER = dict(
    zip(
        CUSTOMER_INPUTS,
        [35, 75000.0, 720, 500, 3, 1200.0, 25, "North", "Premium", True, 8, 0],
    )
)


def write_table(
    directory: Path, table_name: str, rows: list[dict], file_name: str | None = None
) -> str:
    """Write rows to Parquet with the table's declared schema and return the file path."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"{file_name or table_name}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )
    return str(path)


def generate_table_rows(table_name: str) -> list[dict]:
    """Generate deterministic edge-case rows for a table."""
    return _BUILDERS[table_name](random.Random(table_name))


def write_all_tables(directory: Path) -> None:
    for table_name in TABLE_SCHEMAS:
        write_table(directory, table_name, generate_table_rows(table_name))


def _time(rng: random.Random, days: int = 12) -> datetime:
    """Sample a timestamp within a microsecond of a coarse grid, so many tie or are exactly a day or a week apart."""
    offset = timedelta(
        days=rng.randrange(days), minutes=rng.choice([0, 0, 150, 540, 1079, 1080])
    )
    return START + offset + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows and add skew by repeating one row until it is about a third of the table."""
    rows_with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _build_customer_days(rng: random.Random) -> list[dict]:
    def generate_customer() -> dict:
        row = {
            name: rng.choice([None, -1, 0, 1, 2, 3, 10, 11, rng.randrange(900)])
            for name in CUSTOMER
        }
        return row | {
            "customer_id": rng.choice(
                [None, "", "CUST_000001", "CUST_000001", f"CUST_{rng.randrange(9):06d}"]
            ),
            "age": rng.choice([None, 17, 18, 45, 80, 81, 100, 101]),
            "credit_score": rng.choice([None, 299, 300, 700, 850, 851]),
            "income": rng.choice(
                [*MISSING_VALUES, -0.0, 1e9, *[rng.uniform(0, 9e4)] * 8]
            ),
            "total_spend_last_30d": rng.choice(
                [*MISSING_VALUES, -5.0, *[rng.uniform(0, 900)] * 8]
            ),
            "region": rng.choice(TEXTS),
            "customer_segment": rng.choice(
                ["Basic", "Premium", "Premium", "PREMIUM", None]
            ),
            "has_mobile_app": rng.choice([True, False, None]),
            "ts": rng.choice([None, *[_time(rng)] * 5]),
            "churn_probability": rng.choice([*MISSING_VALUES, *[rng.random()] * 20]),
        }

    constant_row = CUSTOMER | {
        "income": 0.1,
        "customer_id": "CUST_000002",
        "churn_probability": 0.7,
    }
    records_by_day = {
        date(2025, 3, 7): [
            generate_customer() | {"region": rng.choice(TEXTS[:5])} for _ in range(41)
        ],
        date(2025, 3, 8): [generate_customer() | {"churn_probability": 0.5}],
        date(2025, 3, 9): [constant_row] * 7,
        date(2025, 3, 12): [{}] * 4,
        date(2025, 3, 13): [generate_customer() for _ in range(2)],
        date(2025, 3, 14): [CUSTOMER] * 9 + [CUSTOMER | {"age": 17}],
        date(2025, 4, 1): [generate_customer() for _ in range(150)],
    }
    rows = [
        row | {"ds": day} for day, records in records_by_day.items() for row in records
    ]
    rng.shuffle(rows)
    return [row | {"record_id": 7 * i - 100} for i, row in enumerate(rows)]


def _build_user_activity(rng: random.Random) -> list[dict]:
    rows = [
        {
            "activity_id": i,
            "user_id": rng.choice([None, 1, 1, 1, 2, 3, rng.randrange(4, 40), -1]),
            "ts": rng.choice([None, *[_time(rng, 20)] * 15]),
            "activity_type": rng.choice(
                ["purchase", "purchase", "purchase", "Purchase", "login", "view", None]
            ),
            "amount": rng.choice(
                [*MISSING_VALUES, 0.0, -3.25, *[rng.randrange(10_000) / 64] * 8]
            ),
        }
        for i in range(500)
    ]
    return _add_skewed_duplicates(rng, rows)


def _build_user_stats(rng: random.Random) -> list[dict]:
    return [
        {
            "stat_id": i,
            "user_id": rng.choice([1, 1, 2, 99, rng.randrange(4, 30)]),
            "event_timestamp": _time(rng, 18),
            "total_purchases": rng.choice([None, *[rng.randrange(50)] * 9]),
            "avg_purchase_value": rng.choice(
                [*MISSING_VALUES, *[rng.uniform(1, 99)] * 20]
            ),
            "days_since_last_purchase": rng.choice([None, *[rng.randrange(30)] * 9]),
        }
        for i in range(200)
    ]


def _build_usage_csv_lines(rng: random.Random) -> list[dict]:
    timestamps = ["2025-03-09 02:30:00"] * 12 + [
        "",
        '""',
        '"2024-02-29 23:59:59"',
        "2025-02-29 00:00:00",
        "2025-03-09",
    ]
    timestamps += [
        "2025-03-09 24:00:00",
        "2025-03-09T01:00:00",
        " 2025-03-09 01:00:00",
        "2025-3-9 01:00:00",
    ]
    user_ids = ["7"] * 9 + [
        "",
        '"8"',
        "-9223372036854775808",
        "9223372036854775808",
        "1.0",
        "guest",
        " 7",
    ]
    values = ["2.5"] * 6 + [
        "",
        "-1e3",
        '"4"',
        ".5",
        "5.",
        "1e999",
        "NaN",
        "Infinity",
        "5d",
        "0x10",
        "1 ",
    ]
    categories = [
        "a",
        "a",
        "A",
        " a",
        "",
        '""',
        '"a"',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "é",
        '"open',
        '"a"b',
        "a,b",
    ]
    lines = [
        ",".join(map(rng.choice, (timestamps, user_ids, values, categories)))
        for _ in range(400)
    ]
    lines += [
        "",
        " ",
        ",,,",
        ",,",
        "timestamp,user_id,value,category",
        "Timestamp,user_id,value,category",
        ",,,idle",
    ]
    lines += [',,1,"' + 'long ""text"" ' * 3000 + '"']
    return [
        {
            "line_id": i,
            "file_date": date(2025, 3, rng.choice([7, 7, 9])),
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ] + [{"line_id": -1, "file_date": date(2025, 3, 10), "line_text": "nothing useful"}]


def _build_scoring_requests(rng: random.Random) -> list[dict]:
    def make_body(*records: object) -> str:
        return json.dumps({"customers": records}, indent=rng.choice([None, 2]))

    field_variants = {
        "age": [
            41.0,
            "41",
            "41.0",
            4.1e1,
            "4.1e1",
            37.5,
            "",
            "x",
            True,
            None,
            [1],
            {},
            2**63,
            -1,
        ],
        "income": [1, "2.5", "1e3", "NaN", "inf", "1e999", "1d", " 1", False, 1e300],
        "region": ["", "north", "Süd", 'q"\\\n', "null", 4, True, None, ["North"]],
        "has_mobile_app": [
            0,
            1,
            2,
            "No",
            "YES",
            "t",
            "off",
            "0",
            "maybe",
            " y",
            "y\n",
            None,
        ],
    }
    bodies = [
        make_body(CUSTOMER),
        make_body(CUSTOMER, CUSTOMER | {"age": 70, "note": {"age": "x"}}, CUSTOMER),
    ]
    bodies += [
        make_body(CUSTOMER, CUSTOMER | {name: value})
        for name, values in field_variants.items()
        for value in values
    ]
    bodies += [
        make_body(),
        make_body({}),
        make_body(None, 3, "x", [CUSTOMER], CUSTOMER),
        make_body({"Age": 1} | CUSTOMER),
    ]
    bodies += [
        None,
        "",
        "null",
        "7",
        "[]",
        "{}",
        '{"customers": null}',
        '{"customers": "[]"}',
        '{"customers": [',
    ]
    bodies += [
        json.dumps({"customers": CUSTOMER}),
        json.dumps({"Customers": [CUSTOMER]}),
        f"[{make_body(CUSTOMER)}]",
    ]
    bodies += [make_body(CUSTOMER) + suffix for suffix in (" \n", "]", " x", ",1")] + [
        make_body(CUSTOMER).replace('"age"', '"AGE"')
    ]
    bodies += [
        make_body(*[CUSTOMER | {"age": age} for age in range(rng.randrange(1, 40))])
        for _ in range(25)
    ]
    rows = [
        {
            "request_id": i,
            "received_at": _time(rng, 8),
            "pinned_version": rng.choice([None, None, None, 2, 3, 4, 9, 10]),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return _add_skewed_duplicates(rng, rows)


def _build_prediction_log(rng: random.Random) -> list[dict]:
    rows = [
        {
            "prediction_id": 1_000 * i - 7_000,
            "call_id": rng.choice([1, 1, rng.randrange(2, 60)]),
            "scored_at": _time(rng),
            "prediction_date": rng.choice(
                [date(2025, 3, 7), date(2025, 3, 8), date(2025, 3, 9), date(2025, 4, 1)]
            ),
            "customer_id": rng.choice(
                [
                    None,
                    "",
                    "CUST_000001",
                    "CUST_000002",
                    f"CUST_{rng.randrange(12):06d}",
                ]
            ),
            "model_version": rng.choice([2, 2, 3, 4, 9]),
            "model_stage": rng.choice(["staging", "Staging", "unknown"]),
            "churn_probability": rng.choice(
                [
                    *MISSING_VALUES,
                    -0.1,
                    0.0,
                    0.3,
                    0.7,
                    1.0,
                    1.1,
                    1.1,
                    rng.random(),
                    rng.random(),
                ]
            ),
        }
        for i in range(400)
    ]
    nan_only_day_row = rows[0] | {
        "prediction_id": 5,
        "prediction_date": date(2025, 3, 20),
        "churn_probability": math.nan,
    }
    return _add_skewed_duplicates(rng, [*rows, nan_only_day_row])


def _build_lab_samples(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(121):
        x, y = rng.gauss(0, 1), rng.gauss(50, 10)
        row = {
            "feature_0": x,
            "feature_1": y,
            "feature_2": 2 * x,
            "feature_3": 0.1,
            "feature_4": rng.random(),
        }
        row |= {
            "target": 3 * x + y + rng.gauss(0, 0.1),
            "category": rng.choice(TEXTS),
            "ts": _time(rng),
        }
        if i % 6 == 0:
            row |= {
                rng.choice(["feature_1", "feature_4", "target"]): rng.choice(
                    MISSING_VALUES
                ),
                "ts": None,
            }
        rows.append(row | {"sample_id": i})
    return rows


def _build_events(rng: random.Random) -> list[dict]:
    strings = [
        *TEXTS,
        " ",
        '"',
        "\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "end\n",
        "#x",
        "\t",
        "null",
        "NaN",
        "event_type",
        '""',
    ]
    rows = [
        {
            "event_id": i,
            "ts": rng.choice(
                [None, _time(rng), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
            ),
            "user_id": rng.choice([None, 2**63 - 1, -(2**63), 1]),
            "event_type": rng.choice(strings),
            "value": rng.choice(
                [
                    *MISSING_VALUES,
                    5e-324,
                    1.7976931348623157e308,
                    0.1 + 0.2,
                    rng.random(),
                ]
            ),
            "props": rng.choice(strings),
        }
        for i in range(200)
    ]
    return _add_skewed_duplicates(rng, rows)


def _build_training_runs(rng: random.Random) -> list[dict]:
    def generate_tags() -> dict | None:
        training_tags = {
            "dag_run_id": rng.choice(
                ["a", "A", "", None, f"t{rng.randrange(25)}", f"t{rng.randrange(25)}"]
            )
        }
        tags_with_date = training_tags | {"data_date": rng.choice(["2025-03-01", None])}
        return rng.choice(
            [None, {}, training_tags, tags_with_date] * 2 + [training_tags]
        )

    run_names = [
        "linear_regression",
        "random_forest_0",
        "random_forest_2",
        "gradient_boosting",
        "by hand",
        None,
    ]
    rows = [
        {
            "run_id": f"run{i}",
            "experiment": rng.choice(
                [
                    "big",
                    "big",
                    "Big",
                    "churn_predictor",
                    "fresh",
                    f"e{rng.randrange(9)}",
                ]
            ),
            "run_name": rng.choice(run_names),
            "start_time": _time(rng, 2),
            "status": rng.choice(["FINISHED"] * 5 + ["finished", "FAILED"]),
            "tags": generate_tags(),
        }
        for i in range(400)
    ]
    return [*rows, rows[0] | {"run_id": "churn2", "tags": {"data_date": "2025-02-01"}}]


def _build_run_metrics(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": rng.choice(
                ["run1", f"run{rng.randrange(420)}", f"run{rng.randrange(420)}"]
            ),
            "metric_key": rng.choice(
                ["test_rmse", "test_rmse", "test_r2", "TEST_RMSE"]
            ),
            "metric_value": rng.choice(
                [*MISSING_VALUES[1:], 0.0, 0.1, 0.1, 0.1, 0.2, 0.2, rng.random()]
            ),
            "step": rng.choice([0, 0, 1, -1]),
            "logged_at": START + timedelta(hours=rng.randrange(3)),
        }
        for _ in range(1500)
    ]
    return _add_skewed_duplicates(rng, rows)


def _build_model_versions(rng: random.Random) -> list[dict]:
    def make_version(
        name: str, version: int, run_id: str | None, day_offset: int, tags: dict | None
    ) -> dict:
        row = {
            "model_name": name,
            "model_version": version,
            "run_id": run_id,
            "tags": tags,
        }
        return row | {
            "source_uri": f"models/{name}/{version}",
            "created_at": START + timedelta(days=day_offset),
        }

    def generate_tags() -> dict | None:
        status_tags = {
            "deployment_status": rng.choice(
                ["staging", "Staging", "production", "production ", None]
            )
        }
        return rng.choice(
            [
                None,
                {},
                status_tags,
                status_tags
                | {"data_date": rng.choice(["soon", "", None]), "model_type": "x"},
            ]
        )

    churn_versions = [
        make_version("churn_predictor", 1, None, 0, None),
        make_version(
            "churn_predictor", 2, "churn2", 1, {"deployment_status": "staging"}
        ),
        make_version(
            "churn_predictor",
            3,
            "churn3",
            5,
            {"deployment_status": "Staging", "data_date": "no date"},
        ),
        make_version("churn_predictor", 9, "no terms", 2, {"deployment_status": None}),
        make_version("churn_predictor", 10, "churn10", 4, None),
    ]
    other_keys = {
        (
            rng.choice(["big", "big", "Big", "", f"e{rng.randrange(30)}"]),
            rng.randrange(1, 30),
        )
        for _ in range(150)
    }
    run_ids = [None, "run1", "gone", *[f"run{i}" for i in range(0, 400, 25)]]
    return churn_versions + [
        make_version(name, version, rng.choice(run_ids), 0, generate_tags())
        for name, version in sorted(other_keys)
    ]


def _build_stage_events(rng: random.Random) -> list[dict]:
    registered_keys = [
        (row["model_name"], row["model_version"])
        for row in generate_table_rows("model_versions")
    ]
    candidate_keys = (
        registered_keys
        + registered_keys[:5] * 3
        + [("churn_predictor", 4), ("big", 99), ("unregistered", 1)] * 2
    )
    stages = ["None", "Staging", "Staging", "Production", "Archived", "production"]
    transitions = [
        (*rng.choice(candidate_keys), rng.choice(stages)) for _ in range(220)
    ]
    final_stages = {
        1: "None",
        2: "Production",
        3: "Production",
        4: "Production",
        9: "Archived",
        10: "Staging",
    }
    transitions += [
        ("churn_predictor", version, stage) for version, stage in final_stages.items()
    ]
    rows = [
        {
            "seq": 3 * seq,
            "model_name": name,
            "model_version": version,
            "stage": stage,
            "changed_at": _time(rng),
        }
        for seq, (name, version, stage) in enumerate(transitions)
    ]
    rng.shuffle(rows)
    return rows


def _build_model_terms(rng: random.Random) -> list[dict]:
    features = [
        *CUSTOMER,
        "hour",
        "spend_per_transaction",
        "retired",
        "churn_probability",
        "record_id",
        "AGE",
    ]
    features += [f"region_{level}" for level in TEXTS[:8]] + [
        "customer_segment_Premium",
        "customer_segment_Gone",
    ]
    return [
        {
            "run_id": run_id,
            "term_no": rng.randrange(12),
            "feature": name,
            "train_mean": rng.uniform(0, 0.5),
            "train_std": (
                rng.choice([0.0, 2.0])
                if name not in CUSTOMER
                else 3e4 if name == "income" else 300.0
            ),
            "weight": 0.9 if name == "intercept" else rng.uniform(-0.01, 0.01),
        }
        for run_id in ("churn2", "churn3", "churn10", "unregistered")
        for name in ["intercept", *rng.sample(features, 24)]
    ]


def _build_tree_models(rng: random.Random) -> list[dict]:
    """Build models with a shared run and IDs out of ``saved_at`` order. Model 4 has no root and model 9 no inputs."""
    return [
        {
            "model_id": model_id,
            "run_id": "churn2" if model_id < 3 else f"outside{model_id}",
            "model_type": "random_forest",
            "saved_at": START + timedelta(days=day_offset),
            "base_score": rng.random(),
            "tree_weight": 0.1,
            "logistic": model_id == 2,
        }
        for model_id, day_offset in [(7, 5), (2, 1), (-1, 3), (4, 0), (9, 6), (5, 3)]
    ]


def _build_tree_inputs(rng: random.Random) -> list[dict]:
    features = [
        *CUSTOMER,
        "hour",
        "day_of_week",
        "is_weekend",
        "is_business_hours",
        "spend_per_transaction",
        "retired",
    ]
    features += [
        "avg_product_value",
        "engagement_score",
        "high_support_tickets",
        "low_engagement",
    ]
    features += ["region_", "region_north"]
    scalers = [(0.0, 1.0), (0.0, 1.0), (1.0, 0.0), (0.5, 3.0), (0.0, 1e-308)]
    return [
        {"model_id": model_id, "input_no": 3 * i - 5, "feature": name}
        | dict(zip(("train_mean", "train_std"), rng.choice(scalers)))
        for model_id in (-1, 2, 4, 5, 7, 99)
        for i, name in enumerate(rng.sample(features, len(features)))
    ]


def _build_tree_nodes(rng: random.Random) -> list[dict]:
    def generate_node(model_id: int, tree_no: int, node_no: int) -> dict:
        return {
            "model_id": model_id,
            "tree_no": tree_no,
            "node_no": node_no,
            "input_no": rng.choice([None, 0, *range(-5, 67, 3)]),
            "threshold": rng.choice(
                [*MISSING_VALUES, *[0.0, 0.5, 1.0, 2.0, 3.5, 45.0] * 6]
            ),
            "levels": rng.choice([None, [], *[rng.sample(TEXTS, 6) + ["Premium"]] * 8]),
            "node_value": rng.uniform(-1, 1),
        }

    rows = [
        generate_node(model_id, tree_no, node_no)
        for model_id in (-1, 2, 4, 5, 7, 9)
        for tree_no in range(-2, 20, 2)
        for node_no in range(-1, 32)
        if rng.random() < 0.92 and (model_id, node_no) != (4, 1)
    ]
    always_right_split = {"input_no": 1, "threshold": -math.inf, "levels": []}
    return rows + [
        generate_node(7, 99, 2**depth - 1) | always_right_split
        for depth in range(1, 64)
    ]


_BUILDERS = {
    "customer_days": _build_customer_days,
    "user_activity": _build_user_activity,
    "user_stats": _build_user_stats,
    "usage_csv_lines": _build_usage_csv_lines,
    "scoring_requests": _build_scoring_requests,
    "prediction_log": _build_prediction_log,
    "lab_samples": _build_lab_samples,
    "events": _build_events,
    "training_runs": _build_training_runs,
    "run_metrics": _build_run_metrics,
    "model_versions": _build_model_versions,
    "stage_events": _build_stage_events,
    "model_terms": _build_model_terms,
    "tree_models": _build_tree_models,
    "tree_inputs": _build_tree_inputs,
    "tree_nodes": _build_tree_nodes,
}
