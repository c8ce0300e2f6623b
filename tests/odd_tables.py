"""Small versions of the standard tables, filled with the edge cases their schemas allow.

All data is synthetic, including the corrupted CSV lines and JSON payloads.
The data is skewed: one policy ID and one combination of categorical levels each account for
about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratewood.schema import (
    CSV_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    POLICY_COLUMNS,
    RECORD_KEYS,
    REQUEST_SCHEMA,
    STORED_POLICY_SCHEMA,
    UPDATE_SCHEMA,
)

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 1, 1)

# The last two brands sort in opposite orders by code point and by UTF-16 code unit.
LEVELS = {
    "area": ["A", "B", "", None, "a", "B "],
    "vehbrand": ["B1", "B10", "B2", 'B7, "sport"', "\uff21", "\U0001f697"],
    "vehgas": ["Diesel", "Regular", None, "\u00c9", "E\u0301"],
    "region": ["R11", "R82", "R.70", None, "it's `R\\n`", "R" * 500],
}
MODELS = {"freq_v1": (100, 3, 10), "freq_v2": (7, 6, 40), "freq_v3": (210, 6, 40)}
HOT_POLICY_ID = 7

_NODE_TYPE = pa.struct(
    {
        "slot": pa.int32(),
        "off_child": pa.int32(),
        "on_child": pa.int32(),
        "rate": pa.float64(),
    }
)
_TREE_SCHEMA = pa.schema(
    {"model_name": pa.string(), "tree_no": pa.int32(), "nodes": pa.list_(_NODE_TYPE)}
)


def _sample_with_edge_cases(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_policy(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 1 / 3
    categories = {
        name: levels[0] if is_hot_key else rng.choice(levels)
        for name, levels in LEVELS.items()
    }
    policy_id = HOT_POLICY_ID if rng.random() < 1 / 3 else rng.randrange(-20, 400)
    n_claims = rng.choice([0, 0, 0, 1, 2]) + (categories["area"] == "B")
    return categories | {
        "idpol": _sample_with_edge_cases(rng, policy_id, None, 2**63 - 1, 2**63 - 2),
        "claimnb": _sample_with_edge_cases(rng, n_claims, None, -1, 9),
        "exposure": _sample_with_edge_cases(
            rng, rng.randint(1, 100) / 100, None, 0.0, -0.5, NAN, INF, -INF
        ),
        "vehpower": _sample_with_edge_cases(rng, rng.randint(4, 9), None, 0),
        "vehage": _sample_with_edge_cases(rng, rng.randint(0, 9), None, -1),
        "drivage": _sample_with_edge_cases(rng, rng.randint(18, 80), None, 999),
        "bonusmalus": _sample_with_edge_cases(rng, 50, None, 49, 230, 231),
        "density": _sample_with_edge_cases(
            rng, float(rng.randint(1, 900)), None, NAN, INF, 0.0, -0.0
        ),
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return one of a few timestamps at or just before a day or month boundary, never in March."""
    day_offset = rng.choice([0, 10, 31, 40, 58, 100, 120])
    return START_TIME + timedelta(days=day_offset, microseconds=rng.choice([0, -1]))


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=20) + [rows[0]] * 40
    return rng.sample(rows, len(rows))


def _generate_request(rng: random.Random, request_id: int) -> dict:
    requested_at = _generate_timestamp(rng)
    delay = timedelta(hours=rng.choice([0, 1, 1.001, -3, 200]))
    return _generate_policy(rng) | {
        "request_id": request_id,
        "requested_at": _sample_with_edge_cases(rng, requested_at, None),
        "received_at": requested_at + delay,
        "model_name": _sample_with_edge_cases(
            rng, rng.choice(list(MODELS)), None, "FREQ_V3", "freq_v3 ", ""
        ),
    }


def _format_csv_field(rng: random.Random, value: object) -> str:
    text = "" if value is None else str(value)
    if rng.random() < 0.02:
        text = rng.choice(
            ["1.0", "1e+05", " 7 ", "+3", "1.5", "abc", "NA", "na", "1e999", ".5"]
        )
    needs_quotes = '"' in text or "," in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_file(
    rng: random.Random, header: str, n_lines: int, line_ending: str
) -> list[str]:
    columns = header.lstrip("\ufeff").replace('"', "").lower().split(",")
    lines = [header]
    for _ in range(n_lines):
        policy = _generate_policy(rng)
        line = ",".join(
            _format_csv_field(rng, policy.pop(name, "note")) for name in columns
        )
        malformed_lines = [
            "",
            "  ",
            header,
            line + ",extra",
            line[:9],
            f'{line}"',
            f' "1",{line}',
            ",",
        ]
        lines.append(_sample_with_edge_cases(rng, line, *malformed_lines))
    return [line + line_ending for line in lines]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    default_header = ",".join(POLICY_COLUMNS)
    file_specs = {
        "b big.csv": (default_header, 200, ""),
        "B+windows.csv": ("\ufeff" + default_header.upper(), 40, "\r"),
        "\uff21.csv": (
            ",".join(f'"{name}"' for name in ["Remark", *POLICY_COLUMNS[::-1]]),
            40,
            "",
        ),
        "\U0001f697.csv": (default_header + ",IDpol", 20, ""),
        "lacks a column.csv": (default_header.replace("exposure,", ""), 5, ""),
        "broken header.csv": ('"' + default_header, 5, ""),
        "only a header.csv": (default_header, 0, ""),
        "blank header.csv": ("", 3, ""),
    }
    lines = [
        {"file_name": name, "line_no": 3 * i - 5, "line": line}
        for name, spec in file_specs.items()
        for i, line in enumerate(_generate_csv_file(rng, *spec))
    ]
    return rng.sample(lines, len(lines))


def _generate_record(rng: random.Random) -> dict:
    policy = _generate_policy(rng) | {"exposure": 0.5}
    edge_cases = ["7", 6.0, 2.5, True, [1], {"Area": "A"}, None, 77]
    record = {}
    for key in rng.sample(RECORD_KEYS, len(RECORD_KEYS)):
        json_key = key.lower() if rng.random() < 0.03 else key
        record[json_key] = _sample_with_edge_cases(
            rng, policy[key.lower()], *edge_cases
        )
    return record


def _generate_messages(rng: random.Random) -> list[dict]:
    batches = [
        [_generate_record(rng) for _ in range(size)] for size in [1, 2, 3] * 10 + [60]
    ]
    payloads = [json.dumps(batch, indent=rng.choice([None, 1])) for batch in batches]
    payloads += [
        None,
        "",
        "[]",
        "[{}]",
        "{}",
        "[1]",
        "[{}, null]",
        "oops",
        payloads[0][:-5],
    ]
    payloads += ['[{"Area": "A", "Area": "B"}]', "[{}] trailing"]
    return [{"message_id": i, "payload": payload} for i, payload in enumerate(payloads)]


def _generate_tree(rng: random.Random, n_slots: int, max_depth: int) -> list[dict]:
    """Return the nodes of a random tree in depth-first order. Splits may be redundant."""
    nodes = []

    def build_subtree(depth: int) -> int:
        node_index = len(nodes)
        rate = rng.choice([0, rng.random(), 5 * rng.random()])
        nodes.append({"slot": -1, "off_child": -1, "on_child": -1, "rate": rate})
        if depth < max_depth and rng.random() < 0.8:
            children = {
                "on_child": build_subtree(depth + 1),
                "off_child": build_subtree(depth + 1),
            }
            nodes[node_index] |= {"slot": rng.randrange(n_slots), **children}
        return node_index

    build_subtree(0)
    return nodes


def _models(rng: random.Random) -> tuple[pa.Table, pa.Table]:
    models, trees = [], []
    for n_unseen, (name, (n_trees, max_depth, day_offset)) in zip(
        [3, 2, 1], MODELS.items(), strict=True
    ):
        known_levels = {
            f"{feature}_levels": sorted(
                levels[:-n_unseen], key=lambda level: (level is None, level)
            )
            for feature, levels in LEVELS.items()
        }
        params = {"n_trees": n_trees, "max_depth": max_depth}
        models.append(
            {
                "model_name": name,
                "saved_at": START_TIME + timedelta(day_offset),
                **params,
                **known_levels,
            }
        )
        n_slots = sum(map(len, known_levels.values()))
        for i in range(n_trees):
            nodes = _generate_tree(rng, n_slots, max_depth)
            trees.append({"model_name": name, "tree_no": 2 * i, "nodes": nodes})
    rng.shuffle(trees)
    return pa.Table.from_pylist(models), pa.Table.from_pylist(trees, _TREE_SCHEMA)


def write(output_dir: Path, max_rows: int | None = None, seed: int = 1) -> str:
    """Write all tables as Parquet files, limiting each non-model table to ``max_rows`` rows."""
    rng = random.Random(seed)
    row_numbers = rng.sample([*range(-300, 900), *range(2**62, 2**62 + 300)], 600)
    policies = [_generate_policy(rng) | {"row_no": row_no} for row_no in row_numbers]
    policies += [
        policy | {"row_no": 1000 + i} for i, policy in enumerate(policies[:10])
    ]
    updates = [
        _generate_policy(rng) | {"update_id": i, "updated_at": _generate_timestamp(rng)}
        for i in range(200)
    ]
    requests = [_generate_request(rng, request_id) for request_id in range(400)]
    data_tables = {
        "policies": (policies, STORED_POLICY_SCHEMA),
        "policy_updates": (_add_duplicates(rng, updates), UPDATE_SCHEMA),
        "scoring_requests": (_add_duplicates(rng, requests), REQUEST_SCHEMA),
        "policy_csv_lines": (_generate_csv_lines(rng), CSV_LINE_SCHEMA),
        "request_messages": (_generate_messages(rng), MESSAGE_SCHEMA),
    }
    tables = dict(zip(["saved_models", "model_trees"], _models(rng), strict=True))
    for name, (rows, schema) in data_tables.items():
        tables[name] = pa.Table.from_pylist(rows[:max_rows], to_arrow_schema(schema))
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
