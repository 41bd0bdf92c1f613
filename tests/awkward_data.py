"""A small synthetic test dataset with a high density of edge cases.

Values are sampled from short lists, so nulls, ties, duplicate rows and duplicate keys are common. The data is also
skewed: one contract, one set-top box, one record ID and one device each account for about a third of their table.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import april, make_arrow_table
from viewmart.sources.extracts import SCHEMAS

CONTRACT_VALUES = (
    ["HOTEL"] * 20
    + [f"C{number:02d}" for number in range(32)]
    + ["c01", "C01 ", "É1", "0", "", "😀", None]
)
MAC_VALUES = (
    ["02AA00000000"] * 6
    + [None] * 200
    + ["02aa00000000", "02:aa:00:00:00:00", "", "000000000000", "é1", "É1"]
)
APP_NAMES = [
    "CHANNEL",
    "KPLUS",
    "VOD",
    "FIMS",
    "BHD",
    "SPORT",
    "CHILD",
    "RELAX",
    "vod",
    "ARCADE",
    "Unknown",
    "",
    None,
]
DURATION_SECONDS = [60, 60, 60, 120, 300, 301, 3600, 0, -5, None]
OUT_OF_RANGE_DATES = [date(2021, 12, 31), date(2022, 3, 30), date(2022, 5, 2), None]
LOG_DATES = [april(day) for day in range(1, 31) if day != 17] + OUT_OF_RANGE_DATES
PATHS = [
    "20220401.json",
    "20220402.json",
    "late/20220402.json",
    "a/dump 202204050930.json",
    "20220431.json",
    "x.json",
]
TIMESTAMPS = [
    datetime(2021, 1, 1),
    datetime(2022, 4, 1),
    datetime(2022, 4, 1, microsecond=1),
    datetime(2022, 4, 9, 12),
    datetime(2022, 4, 20),
    datetime(2022, 4, 30),
    datetime(2022, 5, 1),
]
# Synthetic log lines and payloads, intentionally malformed.
MALFORMED_LINES = [
    "",
    " \t",
    '{"_id": "cut',
    "WARN not json",
    "[]",
    '[{"_id": "a"}]',
    "null",
    '{"_id": "a"} more',
    '{"_id": "a"}{"_id": "b"}',
    '{"_score": "1"}',
    '{"_score": 1.0}',
    '{"_source": "text"}',
    '{"_source": "{\\"Hidden\\": 1}"}',
    '{"_source": {"TotalDuration": 9223372036854775808}}',
]
SPARSE_LINES = [
    "{}",
    '{"_source": null}',
    '{"_source": {}}',
    '{"_ID": "a", "_source.Mac": 1, "_source": {"Mac": "m"}}',
]
PAYLOADS = [
    None,
    "",
    "{}",
    "[1]",
    '{"1": 2',
    '{"1": 12.75, "2": 0.1, "3": -5}',
    '{"1": null}',
    '{"1": "5"}',
    '{"1": 1, "2": 2, "1": 4}',
    '{"1": 3, "1": null}',
    '{"1": "void", "1": 1e2}',
    '{"1": true}',
    '{"1": {"2": 3}}',
    '{"a": 1, "A": 2} ',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def shuffle_with_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_log_id():
        return choice(
            [
                "again",
                f"id{rng.randrange(400)}",
                choice([f"id{rng.randrange(400)}", None]),
            ]
        )

    def make_source() -> dict:
        contract = choice(CONTRACT_VALUES)
        # Some contracts share a MAC address with the next contract, creating transitive links.
        contract_index = CONTRACT_VALUES.index(contract)
        contract_mac = (
            f"02BB{contract_index + choice([0, 1 if contract_index % 6 else 0]):08d}"
        )
        mac = choice(
            ["02AA00000000" if contract == "HOTEL" else contract_mac] * 9
            + [choice(MAC_VALUES)]
        )
        seconds = 2**32 if rng.random() < 0.01 else choice(DURATION_SECONDS)
        return {
            "Contract": contract,
            "Mac": mac,
            "TotalDuration": seconds,
            "AppName": choice(APP_NAMES),
        }

    def make_subscription() -> tuple:
        status = choice(
            ["active", "active", "active", "suspended", "Active", None] * 2
            + ["terminated"]
        )
        return choice(["basic", "plus", None]), choice(["North", "Süd", None]), status

    def make_validity_period() -> tuple:
        return (
            choice([True, False]),
            choice(TIMESTAMPS),
            choice([choice(TIMESTAMPS), None]),
        )

    def make_device() -> dict:
        mac = choice(
            [
                choice(MAC_VALUES[-6:]),
                "02aa-0000-0000",
                f"02BB{rng.randrange(20, 80):08d}",
                None,
            ]
        )
        return {
            "mac": mac,
            "contract": choice(["HOTEL", choice(CONTRACT_VALUES)]),
            "model": "M",
            "firmware": None,
        }

    def make_cdc_event(lsn: int) -> tuple:
        device_id = choice([1, rng.randrange(30), rng.randrange(30)])
        event_time = choice(TIMESTAMPS[1:])
        return (
            lsn,
            choice("ccuuudr"),
            device_id,
            event_time,
            choice([make_device(), None]),
            choice([make_device(), make_device(), None]),
        )

    def make_line() -> str:
        valid_line = json.dumps(
            {
                "_index": "viewing",
                "_id": make_log_id(),
                "_score": choice([0, None]),
                "_source": make_source(),
            }
        )
        return choice(
            [valid_line, valid_line, choice(MALFORMED_LINES), choice(SPARSE_LINES)]
        )

    def make_resend(number: int) -> tuple:
        arrival_time = datetime(2022, 4, 3) + timedelta(minutes=30 * rng.randrange(200))
        return (
            number,
            choice(PATHS),
            arrival_time,
            "viewing",
            "log",
            make_log_id(),
            0,
            choice([make_source()] * 5 + [None]),
        )

    def make_profile() -> tuple:
        rfm = choice([111, 131, 132, 222, 223, 312, 313, 0, 999, None])
        return (
            *[choice(DURATION_SECONDS) for _ in range(5)],
            rfm,
            choice(["TV", "Movie", None]),
        )

    non_null_contracts = [
        contract for contract in CONTRACT_VALUES if contract is not None
    ]
    return {
        "watch_log": shuffle_with_duplicates(
            [
                (
                    make_log_id(),
                    choice(LOG_DATES),
                    "viewing",
                    "log",
                    choice([0, 0, None]),
                    *make_source().values(),
                )
                for _ in range(700)
            ]
        ),
        "log_lines": [(number, choice(PATHS), make_line()) for number in range(300)],
        "log_resends": [make_resend(number) for number in range(120)],
        "contract_dim": shuffle_with_duplicates(
            [
                (
                    choice(non_null_contracts),
                    *make_subscription(),
                    *make_validity_period(),
                )
                for _ in range(130)
            ]
        ),
        "contract_updates": shuffle_with_duplicates(
            [
                (
                    choice(CONTRACT_VALUES),
                    *make_subscription(),
                    choice([*TIMESTAMPS, None]),
                )
                for _ in range(60)
            ]
        ),
        "profile_history": shuffle_with_duplicates(
            [
                (choice(non_null_contracts), *make_profile(), *make_validity_period())
                for _ in range(120)
            ]
        ),
        "devices": [(number, *make_device().values()) for number in range(0, 40, 2)]
        + [(1, *make_device().values())],
        "device_changes": shuffle_with_duplicates(
            [make_cdc_event(lsn) for lsn in range(100)]
        ),
        "order_batches": [
            (number, april(1), payload) for number, payload in enumerate(PAYLOADS)
        ],
        "app_catalog": [
            ("CHANNEL", "Live"),
            ("VOD", "Demand"),
            ("vod", "Demand"),
            ("CHILD", "Family"),
            ("ARCADE", None),
            ("SPORT", "Other"),
            ("BAZAAR", "Shop"),
        ],
    }


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write one Parquet file per table in ``SCHEMAS``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder
