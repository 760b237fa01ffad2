"""Build a small dataset in which most rows exercise an edge case.

All data is synthetic, including the deliberately malformed CSV text.
"""

import random
from pathlib import Path

import pyarrow as pa

from paykiln.layout import AMOUNT, CARD, KEY, LABEL, OFFSET, declared_types
from tests.building import (
    DeliveryBuilder,
    write_part_file,
    format_csv_line,
    raw_header,
    build_valid_export,
    write_sources,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "\ttab ",
    "#x",
]
EDGE_CASE_TEXTS += [
    "caf\u00e9",
    "cafe\u0301",
    "Caf\u00e9",
    "\uff5e",
    "\U0001f4f1",
    "${x}",
    "it's",
]


def _generate_transactions(rng: random.Random, split: str) -> list[dict]:
    is_test = split == "test"
    days = (
        [213, 214, 240]
        if is_test
        else [-2, -1, 0, 1, 9, 92, 93, 122, 123, 152, 153, 182]
    )
    seconds = [0, 0, 1, 599, 600, 601, 1200, 1801, 3599, 3600, 43_200, 86_399]
    rows = []
    for key in range(250, 450) if is_test else range(-3, 300):
        value = rng.randrange(200)
        rows.append(
            {
                KEY: key,
                LABEL: rng.choice([None, 1] + [0] * 10),
                OFFSET: (
                    None
                    if key % 23 == 0
                    else rng.choice(days) * 86_400 + rng.choice(seconds)
                ),
                AMOUNT: rng.choice(
                    [None, 0.0, -0.0, -3.5, 10.0, 10.0, 1e12, value / 8]
                ),
                "ProductCD": rng.choice([None, "", "A", "A", "A", "a"]),
                CARD: rng.choice([7, 7, 7, None, -32_768, 32_767, value, value, value]),
                "addr1": rng.choice([None, -1.0, 300.0, 300.0, 300.0, 300.0]),
                "card2": rng.choice([None, 255.0, 256.0 if is_test else 0.0]),
                "card4": rng.choice(["1", "22", None, ""]),
                "card6": rng.choice(["1.5", "2", None]),
                "P_emaildomain": rng.choice(
                    EDGE_CASE_TEXTS[3:] if is_test else EDGE_CASE_TEXTS[:-3]
                ),
                "D8": rng.choice([2.0**31, 1.0]),
                "D9": rng.choice([0.5, 1.0]) if is_test else 1.0,
                "M1": rng.choice(["T", "F", "true", "", None]),
                "M4": rng.choice(["M0", "T", None]),
                "V1": value if key % 9 else None,
                "V2": 200 - value if key % 9 else None,
                "V3": value if key % 9 != 1 else None,
                "V4": 5 if key % 9 else 6,
                "V5": 1 if is_test else None,
                "V6": 0 if key % 20 else 255,
                "V126": 1e6 + value / 1000,
                "V127": 0.1,
                "V128": 1e30 if key == 260 else None,
            }
        )
    rows += [rows[10]] * (len(rows) // 2) + rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _identity(rng: random.Random, keys: range) -> list[dict]:
    def build_record(key: int) -> dict:
        return {
            KEY: key,
            "id_01": rng.choice([None, -100.0, 0.0]),
            "id_02": rng.choice([40_000.0, 1.0]),
            "id_19": rng.choice([None, 1.0, 2.0, 3.0, 4.0, 5.0]),
            "id_20": 9.0,
            "id_31": rng.choice([None, "", "viewer 3"]),
            "id_35": rng.choice([None, "T", "F"]),
            "DeviceType": rng.choice([None, "", "mobile"]),
            "DeviceInfo": rng.choice(EDGE_CASE_TEXTS),
        }

    rows = [build_record(key) for key in keys if key % 5] + [
        {KEY: key} for key in keys if key % 25 == 0
    ]
    return rows + rng.sample(rows, 10) + [build_record(keys[21]) for _ in range(40)]


def build_edge_case_deliveries() -> DeliveryBuilder:
    """Build deliveries that together cover every validation verdict and error type."""
    builder = DeliveryBuilder()
    valid_export = build_valid_export()
    builder.add_folder(1, **valid_export)
    builder.add_folder(
        2, **valid_export | {"train_identity": [{KEY: "0.0"}, {KEY: "+0"}]}
    )
    builder.add_folder(
        3, **valid_export | {"train_transaction": [{KEY: key} for key in range(4)]}
    )
    builder.add_folder(
        4, **valid_export | {"test_identity": [{}], "test_transaction": [{}]}
    )
    builder.add_folder(5)
    builder.add(
        "train",
        "identity",
        [{KEY: 7, "id_02": "1.5e2"}, {KEY: 9999}],
        delivery=6,
        hour=5,
    )
    reversed_header = raw_header("test", "identity")[::-1]
    late_rows = [
        {KEY: key, "DeviceInfo": text}
        for key, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    builder.add(
        "train",
        "identity",
        [*late_rows, {KEY: 1, "id_36": "FALSE"}],
        reversed_header,
        delivery=7,
        hour=2,
    )

    columns = raw_header("train", "transaction")
    valid_line = format_csv_line(columns, {KEY: 1, LABEL: 0, "V1": "3.0"})
    valid_rows = [
        {"V1": text} for text in ("+007", "2.55e2", "255.", "-0", "0e99", "2500e-2")
    ]
    valid_rows += [
        {"D1": "-32768"},
        {AMOUNT: ".5"},
        {"M1": "tRuE"},
        {"V7": "1"},
        {"V95": "32767.0"},
    ]
    invalid_rows = [
        {"V1": text}
        for text in ("256", "-1", "2.5", "1e-3", " 1", "1d", "0x1", ".", "1e")
    ]
    invalid_rows += [
        {AMOUNT: text}
        for text in ("NaN", "Infinity", "1e999", "1,5", "\u0663", "1\u2028")
    ]
    invalid_rows += [
        {"M1": "M0", "V2": "x"},
        {"M2": "1"},
        {OFFSET: 2**31},
        {KEY: 2**63},
        {"D1": "1e30"},
    ]
    malformed_lines = [
        "",
        valid_line[:40],
        valid_line + ",",
        '"' + valid_line,
        'x"y' + valid_line,
        '"a"b' + valid_line,
    ]
    quoted_line = ",".join(f'"{field}"' for field in valid_line.split(","))
    lines = [
        *valid_rows,
        *invalid_rows,
        *malformed_lines,
        quoted_line,
        valid_line,
        valid_line,
        ",".join(columns),
    ]
    identity_rows = [{KEY: 251}, {KEY: 252, "id_13": "300", "id_35": "yes"}, "1,2"]
    builder.add_folder(8, train_transaction=lines, test_identity=identity_rows)

    identity_header = ",".join(declared_types("train", "identity"))
    builder.add_raw(
        "train_identity.csv",
        identity_header.replace("id_20", "id_39"),
        ["1"],
        delivery=9,
    )
    builder.add_raw(
        "test_identity.csv", identity_header + ",,DeviceType", ["," * 42], delivery=9
    )
    builder.add_raw(
        "train_transaction.csv",
        ",".join(columns[::-1]) + ",,x,x",
        [valid_line],
        delivery=9,
    )
    builder.add_raw("test_transaction.csv", None, [valid_line], delivery=9)
    builder.add_raw("train_identity.csv", '"' + identity_header, delivery=10)
    builder.add_raw(
        "test_identity.csv", identity_header.replace("Device", "device"), delivery=10
    )
    builder.add_raw("train_transaction.csv", "", [""], delivery=10)
    notes_lines = [
        "1,T,1,9223372036854775807,",
        '-2,false,T,9223372036854775808,""',
        "x",
    ]
    builder.add_raw(
        "notes.csv", 'id-01,"id-02",id-1,ID-01,"a,""b"', notes_lines, delivery=1
    )
    builder.lines.append((10_000, 999, valid_line))
    return builder


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all tables that the queries read."""
    rng = random.Random(11)
    write_sources(
        data_dir,
        train_transaction=_generate_transactions(rng, "train"),
        test_transaction=_generate_transactions(rng, "test"),
        train_identity=_identity(rng, range(0, 320, 2)),
        test_identity=_identity(rng, range(240, 460, 3)),
    )
    build_edge_case_deliveries().write(data_dir)
    lineitem_columns = {
        "l_orderkey": [1, 2**40, 2**40],
        "l_returnflag": ["1", "2", None],
        "l_linenumber": pa.array([-1, 5, None], pa.int32()),
        "l_quantity": [0.0, 255.0, None],
        "l_extendedprice": [1.0, float("nan"), float("-inf")],
        "l_tax": pa.array([None] * 3, pa.float64()),
    }
    write_part_file(data_dir, "lineitem", pa.table(lineitem_columns))
