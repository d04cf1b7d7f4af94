"""Generators for small random tables made up mostly of edge cases.

Timestamps come from a coarse grid to produce ties and hit every boundary. Each table is skewed,
with one hot key in a third of its rows, and nulls, duplicates and dangling foreign keys are common.
All rows, including the corrupted JSON and metrics text, are synthetic test data.
"""

import json
import random
from datetime import timedelta

from syncgauge import catalog
from tests.tables import at, stats

MICROSECOND = timedelta(microseconds=1)
LONG_ID = "x" * 200

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Shop",
    "shop",
    " pad ",
    'q"\\n\n',
    "a\r\nb\t",
    "null",
]
EDGE_CASE_NAMES += ["é😀" * 130, "\uffee"]
CONNECTION_STATUSES = ["active"] * 6 + [
    "ACTIVE",
    "inactive",
    "deprecated",
    "active ",
    "",
    None,
]
JOB_STATUSES = (
    ["succeeded"] * 8
    + ["failed"] * 6
    + ["Failed", "SUCCEEDED", "cancelled", "canceled"]
)
JOB_STATUSES += ["running", "Pending", "incomplete", "failed ", "", None]
JOB_TYPES = ["sync"] * 14 + ["SYNC", "reset", " sync", None]
JSON_LEAF_VALUES = [
    "0",
    "1",
    "7",
    "50",
    "50",
    "52",
    "900",
    "1.5e3",
    '"50"',
    '"+2E2"',
    "-3",
    "12345678901",
]
JSON_LEAF_VALUES += [
    "null",
    '"n/a"',
    '"12,500"',
    "true",
    '""',
    '{"value":1}',
    '"1d"',
    '" 5"',
    '"NaN"',
]
EDGE_CASE_OUTPUTS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "3",
    '{"sync":"skipped"}',
    '{"sync":',
    "{} x",
    "{}{}",
]
EDGE_CASE_OUTPUTS += [
    "{'a':1}",
    '[[1,"a"],[{"a.b":null,"":[true]}]]',
    f"[{stats(4)}]",
    "1,2",
    "1]",
]
EDGE_CASE_OUTPUTS += [
    stats(5).replace("records", "Records"),
    stats(5).replace("sync", "Sync"),
]
EDGE_CASE_OUTPUTS += [
    json.dumps({"failures": failures})
    for failures in (
        [
            {"message": 'lost 1\n\tin "a"'},
            {"message": 'lost 22 in "b 3"'},
            {"message": ""},
        ],
        [{"message": 'lost 4 in ""'}, {"message": None}, {}, None, "text"],
        "none",
    )
]
STREAM_NAMES = ['"a"', '"a"', '"A"', '""', "7", "null"]
METRIC_VALUES = [
    0.0,
    0.0,
    1.0,
    4.0,
    9.0,
    9.0,
    35.0,
    2000.0,
    2500.5,
    None,
    float("nan"),
    float("inf"),
]

SCRAPE_LINES = [
    "# HELP elt_exporter_up Up.",
    "",
    "elt_exporter_up 1.0",
    "elt_exporter_up 1",
    "other_exporter_up 0.0",
    "elt_exporter_up NaN",
    "elt_exporter_up n/a",
    'elt_exporter_up{zone="a"} 0',
    "exporter_up 0",
    "elt_exporter_last_success_timestamp_seconds 1.7066592005e+09",
    "_exporter_last_success_timestamp_seconds 1706650000",
    "elt_exporter_last_success_timestamp_seconds 0.0",
    "elt_running_jobs +Inf",
    "elt_running_jobs  2",
    "elt_running_jobs 2\r",
    "elt_running_jobs 2 1706650000",
    "9lives 1",
    'm{b="2",a="1"} 1',
    'm{a="1",b="2"} -2.5',
    'm{a="1",a="2"} 3',
    'm{a="1",} 3',
    r'm{a="x\\n\n\"y\",b=\"z\"} #",a1="é😀",B=""} 4',
    r'm{a="bad\t"} 5',
    'm{a="tab\there"} 6',
    'm{a="open 7',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = random.Random(seed)
    actors = [(f"a{number}", rng.choice(EDGE_CASE_NAMES)) for number in range(40)]
    actor_ids = (
        [actor_id for actor_id, _ in actors] + ["a0"] * 6 + [None] * 6 + ["gone", ""]
    )
    connection_ids = [f"c{number}" for number in range(40)] + [
        "unknown",
        LONG_ID + "1",
        LONG_ID + "2",
    ]
    connections = [
        (key, rng.choice(EDGE_CASE_NAMES), rng.choice(actor_ids), rng.choice(actor_ids))
        + (
            rng.choice(CONNECTION_STATUSES),
            rng.choice([False] * 5 + [None, key != "c0"]),
        )
        for key in connection_ids
    ]
    config_ids = (
        connection_ids + ["c0"] * 24 + [None, None, "", "C1", "gone", LONG_ID + "3"]
    )
    jobs = [
        (number, *_random_job(rng, config_ids, "01-31")) for number in range(1, 700)
    ]
    runs = _runs(rng)
    tables = {
        "actors": actors,
        "connections": connections,
        "jobs": jobs,
        "attempts": _with_duplicates(rng, [_random_attempt(rng) for _ in range(1500)]),
        "job_changes": _with_duplicates(
            rng, [_random_job_change(rng, n, config_ids) for n in range(600)]
        ),
        "collection_runs": [
            run for run in runs if rng.random() < 0.93 and run[0] != "unlogged"
        ],
        "metric_history": _with_duplicates(
            rng, [row for run in runs for row in _random_samples(rng, run)]
        ),
        "scrapes": _with_duplicates(
            rng, [_random_scrape(rng, number) for number in range(80)]
        ),
        "critical_connections": [
            (key, None) for key in ("c0", "c0", "c1", "", "gone", "unknown")
        ],
        "metric_families": [
            (family.suffix, number, family.help_text, json.dumps(family.label_names))
            for number, family in enumerate(catalog.METRIC_FAMILIES, start=1)
        ],
        "alert_rules": [
            ("down", "elt_exporter_up", "<", 1.0, 900),
            ("slow", "elt_exporter_last_collection_duration_seconds", ">=", 5.0, 0),
            ("old", "elt_exporter_last_success_timestamp_seconds", "<=", 9.0, 0),
            ("busy", "elt_running_jobs", ">", 4.0, 1800),
            ("not_idle", "elt_running_jobs", "!=", 0.0, 3600),
            ("nothing", "elt_sync_records_committed", "==", 0.0, 900),
            ("unreported", "elt_queue_depth", ">", 0.0, 0),
        ],
    }
    tables["attempts"] += _with_duplicates(
        rng, [_random_attempt_with_streams(rng) for _ in range(60)]
    )
    tables["scrapes"] += _with_duplicates(
        rng, [_random_cached_scrape(rng, n) for n in range(100, 160)]
    )
    return tables


def _random_timestamp(rng: random.Random, anchor: str, nullable: bool = True):
    if nullable and rng.random() < 0.1:
        return None
    hours = rng.choice([-2, 0, 1, 6, 24, 24 * 30, 24 * 33] + list(range(0, 240, 6)))
    return (
        at(anchor)
        - timedelta(hours=hours)
        + MICROSECOND * rng.choice([0, 0, 0, 1, -1, 10**9])
    )


def _random_job(rng: random.Random, config_ids: list, anchor: str) -> tuple:
    types_and_status = (
        rng.choice(JOB_TYPES),
        rng.choice(JOB_TYPES),
        rng.choice(JOB_STATUSES),
    )
    return (
        rng.choice(config_ids),
        *types_and_status,
        _random_timestamp(rng, anchor),
        _random_timestamp(rng, anchor),
    )


def _random_attempt(rng: random.Random) -> tuple:
    job_id = 7 if rng.random() < 0.33 else rng.randrange(720)
    output = (
        rng.choice(EDGE_CASE_OUTPUTS)
        if rng.random() < 0.2
        else stats(*rng.choices(JSON_LEAF_VALUES, k=4))
    )
    return (
        job_id,
        _random_timestamp(rng, "01-31"),
        _random_timestamp(rng, "01-31"),
        output,
    )


def _random_attempt_with_streams(rng: random.Random) -> tuple:
    template = '{"stream":%s,"stats":{"recordsEmitted":%s,"recordsCommitted":%s}}'
    entries = [
        template % (name, *rng.choices(JSON_LEAF_VALUES, k=2)) for name in STREAM_NAMES
    ]
    stream_stats = ",".join(
        rng.choices([*entries, "3", "null", '{"stream":"b"}'], k=rng.randrange(6))
    )
    return (
        *_random_attempt(rng)[:3],
        '{"sync":{"standardSyncOutput":{"streamStats":[%s]}}}' % stream_stats,
    )


def _random_job_change(rng: random.Random, change_id: int, config_ids: list) -> tuple:
    op = rng.choice(["insert", "update", "update", "update", "delete"])
    job_id = 7 if rng.random() < 0.33 else rng.randrange(640, 760)
    job = (None,) * 6 if op == "delete" else _random_job(rng, config_ids, "02-05")
    return change_id, op, _random_timestamp(rng, "02-05", nullable=False), job_id, *job


def _runs(rng: random.Random) -> list[tuple]:
    runs = []
    instance_specs = [
        ("hot", 170, 0.85),
        ("Hot", 30, 0.5),
        ("", 20, 0.7),
        ("new", 1, 1.0),
    ]
    for instance, count, success_rate in [
        *instance_specs,
        ("broken", 5, 0.0),
        ("unlogged", 2, 1.0),
    ]:
        run_id, timestamp = -3, at("01-27")
        for _ in range(count):
            run_id += rng.choice([1, 1, 2, 10**15])
            timestamp += timedelta(
                minutes=rng.choice([-30, 0, 1, 14, 15, 15, 30, 60, 240])
            )
            error = rng.choice([None, "Timeout", "timeout", "Refused"])
            ok = rng.random() < success_rate
            runs.append(
                (instance, run_id, timestamp, rng.choice([0.5, 5.0, 7.25]), ok, error)
            )
    return runs


def _random_samples(rng: random.Random, run: tuple) -> list[tuple]:
    unlabelled = [
        *catalog.JOB_GAUGES.values(),
        *catalog.HEALTH_GAUGES,
        "sync_failed_last_7d",
    ]
    series = [(f"elt_{suffix}", {}) for suffix in unlabelled]
    series += [
        ("agent_elt_running_jobs", {"Zone": "b", "a": ""}),
        ("lag", {"connection_id": "c0"}),
    ]
    for key in ("c0", "c1", "unknown", ""):
        base_labels = {"connection_id": key}
        series += [
            (f"elt_{suffix}", base_labels) for suffix in catalog.SYNC_GAUGES.values()
        ]
        for status in sorted(
            set(rng.choices(["active", "inactive", ""], [6, 1, 3], k=2))
        ):
            series.append(("elt_connection_status", {**base_labels, "status": status}))
        for name in sorted(
            set(rng.choices(EDGE_CASE_NAMES[1:], [1, 1, 60] + [1] * 7, k=2))
        ):
            name_labels = {
                "connection_name": name,
                "source_name": "s",
                "destination_name": name[::-1],
            }
            series.append(("elt_connection_info", {**base_labels, **name_labels}))
    keep_probability = rng.choice([1.0, 1.0, 1.0, 0.9, 0.5, 0.0])
    collected_at = run[2] - MICROSECOND * rng.choice([0, 0, 1])
    samples = [
        (*series_key, rng.choice(METRIC_VALUES))
        for series_key in series
        if rng.random() < keep_probability
    ]
    return [
        (run[0], run[1], collected_at, metric, _random_labels_json(rng, labels), value)
        for metric, labels, value in samples + samples[::5]
    ]


def _random_labels_json(rng: random.Random, labels: dict) -> str:
    shuffled = dict(rng.sample(list(labels.items()), len(labels)))
    return json.dumps(
        shuffled, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_scrape(rng: random.Random, scrape_id: int) -> tuple:
    body = "\n".join(rng.choices(SCRAPE_LINES, k=rng.randrange(25))) + rng.choice(
        ["\n", ""]
    )
    status = rng.choice([200] * 8 + [503, None])
    scraped_at = _random_timestamp(rng, "01-30", nullable=False)
    return (
        scrape_id,
        rng.choice("pq"),
        scraped_at,
        status,
        rng.choice([body] * 9 + [None]),
    )


def _random_cached_scrape(rng: random.Random, scrape_id: int) -> tuple:
    health_samples = zip(
        catalog.HEALTH_GAUGES, (rng.choice("1110"), rng.choice("5556"), "0.5")
    )
    lines = rng.choices(SCRAPE_LINES, k=4) + [
        f"elt_{name} {value}" for name, value in health_samples
    ]
    return *_random_scrape(rng, scrape_id)[:3], 200, "\n".join(lines) + "\n"


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    duplicated_rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 30
    rng.shuffle(duplicated_rows)
    return duplicated_rows
