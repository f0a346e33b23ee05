"""Generate a small project dataset from pools of edge-case values. All data, including malformed lines, is synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
NAMES = pa.list_(pa.string())

NUMBER_TEXTS = [
    *("1", " 2 ", "+3", "-0.0", ".5", "5.", "1e3", "1E-2"),
    *(None, "", " ", "1,5", "n/a", "NaN", "1e999", "1d", "7\n"),
]
LEVELS = [
    None,
    "",
    " ",
    "card",
    "Card",
    "card ",
    "a.b",
    "x;y",
    'say "hi"',
    "é",
    "é",
    "007",
    "7",
    "📞",
    "two\nlines",
]
METRICS = [
    None,
    math.nan,
    math.inf,
    0.5,
    0.8,
    0.845,
    0.85,
    0.85,
    0.9,
    0.905,
    0.95,
    0.99,
]
VARIABLES = [
    *(None, "", "fee", "Fee", "age", "é", "plan"),
    *("plan.a", "plan.b.c", "plan.", "zone.x;y", 'zone."q"', "zone.\r\n"),
]
RANKED_NAMES = [
    *("FEE", "age", "plan", "PLAN_TYPE.gold", "x_plan=b", "zone_plan", "agent_note"),
    *(None, "", " fee", "churn", "gone"),
]
EXTRACT_FIELDS = [
    *(
        "",
        "",
        " ",
        "0",
        "1",
        "0",
        "1",
        " 1 ",
        "01",
        "+7",
        "2147483648",
        "9223372036854775808",
        "1.5",
        "NaN",
        "1,5",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "TRUE",
        "yes",
        '"a|b"',
        '""',
        '"1"',
        '5" disk',
        '"open',
        '"a"b"',
        "é",
    ),
]
VARIMP_CELLS = [
    "{}",
    "{'variable': {0: 'a', 1: 'b.x.y'}, 'relative_importance': {0: 9.5, 1: 2.0}, 'percentage': {0: 0.8, 1: 0.2}}",
    "\"{'variable': {0: 'b.x;y', 1: 'é.'}, 'relative_importance': {1: 1e-05, 0: 3}}\"",
    "{'variable': {0: 'a', 1: 'b'}, 'relative_importance': {0: nan}}",
    "{'variable': {0: 'a'}}",
    "{'variable': {0: 'a', 1: 'b'}",
    "{'variable': {0: 'a'}, 'relative_importance': {0: 9.",
    "dict(variable=None)",
    "",
]


def write_edge_case_tables(output_dir: Path, seed: int, num_rows: int = 240) -> str:
    """Write all project tables, skewed so about a third of the rows share one key, and return the directory path."""
    rng = random.Random(seed)
    tables = {
        "churn_train": _make_observations(rng, num_rows),
        "churn_valid": _make_validation(rng, num_rows // 2),
        "feature_dictionary": _make_dictionary(),
        "feature_ranking": _random_table(
            rng,
            12,
            line_no=(pa.int64(), range(12)),
            feature=(pa.string(), RANKED_NAMES),
        ),
        "ranking_archive": _random_table(
            rng,
            num_rows,
            ranking_id=(pa.int64(), _skewed_keys(30)),
            line_no=(pa.int64(), range(num_rows, 0, -1)),
            feature=(pa.string(), RANKED_NAMES),
        ),
        "extract_lines": _make_extracts(rng, num_rows),
        "log_lines": _make_archived_logs(rng, num_rows // 4),
        "run_settings": _make_run_settings(rng, num_rows // 8),
        "run_log": _run_log(rng, num_rows),
        "model_scores": _random_table(
            rng,
            4 * num_rows,
            trial_id=(pa.int64(), [1] * 60 + [2] * 20 + [3, 4, 5]),
            step=(pa.int32(), [0, 1, 3]),
            split=(pa.string(), ["train", "valid", "valid", "valid", "Valid"]),
            subscriber_id=(pa.int64(), _skewed_keys(60)),
            churn=(pa.int32(), [0, 0, 0, 1, 1, None, 2]),
            score=(
                pa.float64(),
                [None, math.nan, math.inf, -0.0, 0.0, 1.0, -3.0, 1e30]
                + [k / 17 for k in range(17)],
            ),
            scored_at=(TIMESTAMP, _timestamps(50)),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_table(rng: random.Random, count: int, **column_specs: tuple) -> pa.Table:
    """Build a table from ``(data_type, pool)`` specs. Ranges are used in order; other pools are sampled at random."""
    return pa.table(
        {
            name: pa.array(
                list(pool) if isinstance(pool, range) else rng.choices(pool, k=count),
                data_type,
            )
            for name, (data_type, pool) in column_specs.items()
        }
    )


def _skewed_keys(count: int) -> list[int]:
    return [1] * (count // 2) + list(range(-2, count))


def _timestamps(count: int) -> list[datetime]:
    return [
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=k, microseconds=k)
        for k in range(count)
    ]


def _make_observations(rng: random.Random, count: int) -> pa.Table:
    table = _random_table(
        rng,
        count,
        subscriber_id=(pa.int64(), _skewed_keys(100)),
        account_id=(pa.int64(), [None, *_skewed_keys(20)]),
        snapshot_date=(
            pa.date32(),
            [None, date(2023, 1, 1), date(2023, 1, 31), date(2023, 12, 1)],
        ),
        extracted_at=(TIMESTAMP, _timestamps(9)),
        age=(pa.int32(), [None, -987654321, *range(20, 45)]),
        fee=(
            pa.float64(),
            [
                None,
                math.nan,
                -math.inf,
                -0.0,
                0.0,
                0.0,
                0.0,
                0.1,
                0.2,
                0.3,
                19.99,
                -1.0,
            ],
        ),
        flat=(pa.float64(), [None, 0.1, 0.1]),
        rare=(pa.int64(), [None] * 99 + [2**40]),
        unused_fax=(pa.string(), [None]),
        total_billed=(pa.string(), NUMBER_TEXTS),
        plan=(pa.string(), LEVELS),
        plan_type=(pa.string(), ["gold"]),
        contract_term=(
            pa.string(),
            [None, "monthly", "monthly", "monthly", "two_year"],
        ),
        zone=(pa.int32(), [None, 1, 7, -7]),
        has_fiber=(pa.bool_(), [None, True, False]),
        agent_note=(pa.string(), [*LEVELS, "a|b", "back\\", '"', "\r"]),
        churn=(pa.int32(), [0, 0, 0, 0, 1, 1, 1, None]),
    )
    return pa.concat_tables([table, table.slice(0, count // 10)])


def _make_validation(rng: random.Random, count: int) -> pa.Table:
    table = _make_observations(rng, count).drop_columns(
        ["rare", "has_fiber", "zone", "churn"]
    )
    zones = [None, "7", "07", "XX"]
    labels = [0, 0, 1, 2, None]
    overrides = _random_table(
        rng, len(table), zone=(pa.string(), zones), churn=(pa.int32(), labels)
    )
    return table.append_column("zone", overrides["zone"]).append_column(
        "churn", overrides["churn"]
    )


def _make_dictionary() -> pa.Table:
    numerical = [
        "AGE",
        "fee",
        "flat",
        "rare",
        "unused_fax",
        "Total_Billed",
        "churn",
        "gone",
        "fee ",
        "",
        None,
    ]
    categorical = [
        "Plan_Type",
        "plan",
        "zone",
        "has_fiber",
        "contract_term",
        "age",
        "plan",
        "",
    ]
    rows = [(name, True, "Numerical", -987654321.0) for name in numerical]
    rows += [(name, True, "Categorical", None) for name in categorical]
    rows += [
        ("FEE", True, "Numerical", -1.0),
        ("fee", False, "Numerical", 0.1),
        ("fee", True, "Numerical", math.nan),
    ]
    rows += [
        ("total_billed", True, "Numerical", -0.0),
        ("agent_note", None, "Categorical", None),
    ]
    rows += [
        ("account_id", True, "numerical", None),
        ("snapshot_date", True, None, None),
    ]
    columns = ["feature", "used", "feature_type", "missing"]
    return pa.Table.from_pylist(
        [{"line_no": 3 * i} | dict(zip(columns, row)) for i, row in enumerate(rows)][
            ::-1
        ]
    )


def _lines(rng: random.Random, files: dict[str, list[str]]) -> pa.Table:
    rows = [
        (file_name, 2 * i - 1, line)
        for file_name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return pa.table(
        list(map(list, zip(*rows))), names=["file_name", "line_no", "line_text"]
    )


def _make_extracts(rng: random.Random, count: int) -> pa.Table:
    headers = [
        "subscriber_id|snapshot_date|monthly_fee|postal_zone|has_fiber|churn",
        'CHURN|"Agent_Note"|Subscriber_Id|churn|Usage.Total|AÑOS |',
        "account_id|tenure_months",
    ]
    files = {
        "only_header": [headers[0]],
        "blank_header": ["", "1", "1|2"],
        "typed": [
            "a|b|c|d|e|f",
            "1|1|1|2024-01-31|true| ",
            " -2 |2147483648|NaN||False|",
            "+3|1|1e3|2024-02-29",
        ],
        "sorted": ["subscriber_id|churn", *(f"{i}|{int(i > 20)}" for i in range(40))],
    }
    for i, header in enumerate(headers):
        field_counts = [
            header.count("|") + rng.choice([0, 1, 1, 1, 1, 2])
            for _ in range(count // 3)
        ]
        lines = [
            "|".join(rng.choices(EXTRACT_FIELDS, k=num_fields))
            for num_fields in field_counts
        ]
        files[f"drawn_{i}"] = [header, *lines, header, "  ", header.lower(), *lines[:3]]
    return _lines(rng, files)


def _make_archived_logs(rng: random.Random, count: int) -> pa.Table:
    metrics = ["0.9", "", "nan", "inf", "1e-1"]
    lines = [
        f"{rng.choice(metrics)};{rng.choice(metrics)};{rng.choice(VARIMP_CELLS)}"
        for _ in range(count)
    ]
    return _lines(
        rng,
        {
            "plain": [
                "auc_train;auc_valid;varimp",
                *lines,
                "",
                "0.9;0.9",
                "0.9;0.9;{};",
                "auc_train;auc_valid;varimp",
            ],
            "reordered": [
                "auc_valid;auc_train;varimp;vars_used",
                *(f"{line};['a']" for line in lines),
            ],
            "no_varimp": ["auc_train;auc_valid;other", *lines],
        },
    )


def _make_run_settings(rng: random.Random, count: int) -> pa.Table:
    names = [
        None,
        "",
        "fee",
        "age",
        "plan",
        "zone",
        "Fee",
        "é",
        "churn",
        "flat",
        "has_fiber",
        "random_variable",
    ]
    name_lists = [None, [], *(rng.choices(names, k=12) for _ in range(12))]
    learner_type = pa.struct(
        [
            ("ntrees", pa.int32()),
            ("max_depth", pa.int32()),
            ("learn_rate", pa.float64()),
        ]
    )
    return _random_table(
        rng,
        count,
        run_id=(pa.int64(), range(count)),
        project_name=(pa.string(), ["main", "main", "main", "Main", "a/b=c", ""]),
        started_at=(TIMESTAMP, _timestamps(4)),
        auc_limit=(pa.float64(), [None, math.nan, math.inf, 0.8, 0.9]),
        learner=(
            learner_type,
            [None, (None, None, math.nan), (420, 4, 0.05), (100, 6, 0.1)],
        ),
        table_columns=(NAMES, name_lists),
        enabled_features=(NAMES, name_lists),
    )


def _run_log(rng: random.Random, count: int) -> pa.Table:
    def random_varimp() -> list | None:
        gains = [None, math.nan, math.inf, -1.0, 0.0, 0.1, 0.2, 0.3, 5.0]
        names = VARIABLES + 3 * ["random_variable"]
        entries = [
            (rng.choice(names), rng.choice(gains)) for _ in range(rng.randrange(9))
        ]
        return rng.choice([None, [None, *entries], *[entries] * 8])

    workflows = [
        "baseline",
        "forward",
        "forward",
        "elimination",
        "elimination",
        "elimination",
        "Forward",
        "",
    ]
    run_ids = _skewed_keys(count // 8)
    steps = [0, 1, 2, 3, 63, 64]
    keys = sorted(
        {
            (rng.choice(run_ids), rng.choice(workflows), rng.choice(steps))
            for _ in range(2 * count)
        }
    )
    entry_type = pa.struct([("variable", pa.string()), ("importance", pa.float64())])
    table = _random_table(
        rng,
        len(keys),
        logged_at=(TIMESTAMP, _timestamps(30)),
        **dict.fromkeys(
            ("auc_train", "auc_valid", "prauc_train", "prauc_valid"),
            (pa.float64(), METRICS),
        ),
        new_var_used=(pa.string(), [*VARIABLES, " padded ", "back\\"]),
        varimp=(pa.list_(entry_type), [random_varimp() for _ in range(200)]),
    )
    key_types = {"run_id": pa.int64(), "workflow": pa.string(), "step": pa.int32()}
    for i, (name, data_type) in enumerate(key_types.items()):
        table = table.add_column(i, name, pa.array([key[i] for key in keys], data_type))
    indices_with_duplicates = [
        *range(len(keys)),
        *rng.choices(range(len(keys)), k=count // 2),
    ]
    return table.take(
        pa.array(
            rng.sample(indices_with_duplicates, len(indices_with_duplicates)),
            pa.int64(),
        )
    )
