"""Synthetic edge-case test rows for every table. The malformed text is intentional."""

import json
import math
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.schema import ATTRIBUTES, CUSTOMER_COLUMNS
from tests.builders import (
    CSV_HEADER,
    START_TIME,
    make_csv_line,
    make_customer,
    make_record,
    make_request,
    update,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "nan",
    "it's",
    'say "hi", twice',
    "back\\slash\\",
    "${env:HOME}",
    "a\r\nb",
    "ｚ",
    "😀",
    "x" * 2000,
]
EDGE_CASE_TOTALS = [
    "1e999",
    "1e2 ",
    "\t5",
    "5\n",
    "٣",
    "+.5e-1",
    ".",
    "-",
    "0x1p3",
    "1f",
    "Infinity",
]
ALL_NULL_ATTRIBUTES = dict.fromkeys(ATTRIBUTES)


def _subscribers() -> list[dict]:
    cases = [
        *(
            {"payment_method": text, "churn": ("Yes", "No")[i % 2]}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *({"total_charges": text} for text in EDGE_CASE_TOTALS),
        *(
            {"monthly_charges": charge}
            for charge in (math.nan, math.inf, -math.inf, 0.0, -20.0, None)
        ),
        *({"tenure": months} for months in (-7, 0, 6, 7, 24, 25, 72, 73, 400, None)),
        {"gender": "nan", "contract": "", "churn": ""},
        {"tenure": None, "churn": "Unsure"},
        ALL_NULL_ATTRIBUTES,
        ALL_NULL_ATTRIBUTES | {"churn": None},
    ]
    return [
        make_customer(f"odd-{i}", **overrides) for i, overrides in enumerate(cases)
    ] + [make_customer("ODD-0 ")]


def _updates() -> list[dict]:
    return [
        update(-1, "odd-0", day=9, tenure=30),
        update(-1, "odd-0", day=9, tenure=30),
        update(-2, "odd-0", day=9, tenure=31),
        update(0, "odd-0", day=1, tenure=32),
        update(-3, "odd-1", day=1, **ALL_NULL_ATTRIBUTES),
        update(-4, None, day=1),
        update(-5, "", day=1, monthly_charges=math.nan),
        update(-6, "newcomer", day=1, total_charges="1,5"),
    ]


def _lines() -> list[dict]:
    column_subset = [
        name
        for name in CUSTOMER_COLUMNS
        if name not in ("tenure", "total_charges", "streaming_tv")
    ]
    files = [
        [
            CSV_HEADER,
            make_csv_line(
                "f-1",
                payment_method='"Cash, ""automatic"""',
                tenure="1.2e1",
                gender='"NA"',
            ),
            make_csv_line(
                "f-2",
                tenure="7.5",
                senior_citizen="3000000000",
                partner=" NA",
                contract='""',
            ),
            make_csv_line("f-3", partner='Y"es'),
            make_csv_line("f-4", partner='"Yes" '),
            make_csv_line("f-5") + ",",
            make_csv_line("f-6", payment_method='"' + 'long,""' * 20000 + '"'),
            "",
            " ",
            ",,,",
        ],
        [",".join(column_subset), make_csv_line("f-7", column_subset)],
        ['" customer_id ",Tenure,"note, ""free""",', "f-8,3,x,y", "f-8"],
        ["churn"],
    ]
    return [
        {"file_id": -file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines)
    ]


def _requests() -> list[dict]:
    cases = [
        *({"payment_method": text, "gender": text} for text in EDGE_CASE_TEXTS),
        *(
            {"monthly_charges": charge}
            for charge in (math.nan, math.inf, -0.01, -0.0, None)
        ),
        {"tenure": 6, "monthly_charges": 100.0},
        {"tenure": 26, "monthly_charges": 100.0},
        {"tenure": 2**31 - 1},
        {"tenure": -(2**31), "caller": None},
        {"senior_citizen": 2, "total_charges": math.nan, "caller": ""},
        {"sent_at": None, "customer_id": None},
        {"sent_at": START_TIME - timedelta(days=30000, microseconds=1)},
        ALL_NULL_ATTRIBUTES,
    ]
    return 2 * [make_request(-i, **overrides) for i, overrides in enumerate(cases)]


def _batches() -> list[dict]:
    customer_lists = [
        None,
        [],
        [None],
        [make_record(), make_record()],
        [make_record(), make_record(tenure=-1)],
        [make_record(customer_id=None)],
    ]
    return 2 * [
        {
            "batch_id": -i,
            "caller": None,
            "received_at": START_TIME,
            "customers": customers,
        }
        for i, customers in enumerate(customer_lists)
    ]


def _calls() -> list[dict]:
    valid_body = json.dumps(make_record())
    calls = [
        (
            "churn",
            json.dumps(
                make_record(
                    tenure="1.2e1", customer_id=5, gender='\\"', extra={"tenure": -1}
                )
            ),
        ),
        ("churn", '{"tenure": -1, ' + valid_body[1:]),
        ("churn", valid_body[:-1] + ', "tenure": null}'),
        ("churn", valid_body + valid_body),
        ("churn", f"[{valid_body}]"),
        ("ltv", json.dumps(make_record(gender=1))),
        ("ltv", json.dumps(make_record(customers=7))),
        ("batch", '{"customers": []}'),
        ("batch", f'{{"customers": [{valid_body}, null]}}'),
        ("batch", json.dumps({"customers": f"[{valid_body}]"})),
        ("batch", valid_body),
        (" churn", valid_body),
        (None, None),
    ]
    return 2 * [
        {"call_id": -i, "received_at": START_TIME, "endpoint": endpoint, "body": body}
        for i, (endpoint, body) in enumerate(calls)
    ]


def _churn_holdout() -> list[dict]:
    scores = [
        (1, 0.5),
        (0, 0.5),
        (1, 0.7),
        (0, 0.4),
        (1, 1.0),
        (0, 0.0),
        (1, -0.0),
        (0, 0.15),
        (2, 0.3),
        (1, math.nan),
    ]
    runs = [(-1, name, scores) for name in ("zeta", "Alpha", "boosted")]
    runs += [(-2, "forest", [(1, 0.9)]), (-3, "forest", [(None, 0.2), (1, 1.01)])]
    return [
        {
            "run_id": run_id,
            "model_name": name,
            "customer_id": str(i),
            "churned": churned,
            "probability": probability,
        }
        for run_id, name, rows in runs
        for i, (churned, probability) in enumerate(rows)
    ]


def _ltv_holdout() -> list[dict]:
    runs = {
        -1: [(5.0, 6.0)],
        -2: [(0.1, 0.1)] * 3,
        -3: [(0.1, 0.1), (0.1, 0.2)],
        -4: [(math.inf, 1.0), (1.0, None)],
    }
    return [
        {
            "run_id": run_id,
            "customer_id": str(i),
            "actual": actual,
            "predicted": predicted,
        }
        for run_id, rows in runs.items()
        for i, (actual, predicted) in enumerate(rows)
    ]


def _churn_model() -> list[dict]:
    terms = [
        ("payment_method", "back\\slash\\"),
        ("payment_method", "it's"),
        ("gender", ""),
        ("churn", None),
    ]
    terms += [("gender", f"unused {i}") for i in range(30)] + [
        ("gender", "😀"),
        ("contract", None),
    ]
    preprocessing_params = {"center": 0.25, "spread": 2.0, "fill_value": 0.5}
    return [
        {"term_no": -i, "feature": feature, "category": category}
        | preprocessing_params
        | {"weight": 1.3 / i}
        for i, (feature, category) in enumerate(terms, start=1)
    ]


def _ltv_model() -> list[dict]:
    nodes = [
        (1, "tenure", 9.0, 99.0),
        (2, "tenure", 20.0, 0.0),
        (3, "end", 0.0, 3.0),
        (4, "", 0.0, 1.0),
        (5, "", 0.0, 50.0),
    ]
    return [
        dict(
            zip(
                ("tree_no", "node_no", "feature", "threshold", "leaf_value"),
                (-1, *node),
            )
        )
        for node in nodes
    ]


def write_edge_case_data(source_dir: Path, target_dir: Path) -> None:
    """Copy each standard table into its own directory and add a second Parquet file with its edge-case rows."""
    edge_cases_by_table = {
        "subscribers": _subscribers(),
        "subscriber_updates": _updates(),
        "extract_lines": _lines(),
        "score_requests": _requests(),
        "batch_requests": _batches(),
        "api_calls": _calls(),
        "churn_holdout": _churn_holdout(),
        "ltv_holdout": _ltv_holdout(),
        "churn_model": _churn_model(),
        "ltv_model": _ltv_model(),
    }
    for name, rows in edge_cases_by_table.items():
        standard_table = pq.read_table(source_dir / f"{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(standard_table, table_dir / "usual.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, standard_table.schema), table_dir / "odd.parquet"
        )
