"""Small edge-case tables for the tests. All rows are synthetic, and the malformed text is intentional."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from featurelab.sources.storage import create_arrow_table
from featurelab.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
MODEL_TABLES = ("model_layers", "model_weights", "token_embeddings")
EXTRA_SCHEMAS = {
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double",
}

HEADER = (
    "RowNumber,CustomerId,Surname,CreditScore,Geography,Gender,Age,Tenure,Balance,"
    "NumOfProducts,HasCrCard,IsActiveMember,EstimatedSalary,Exited"
)
VALID_FIELDS = [
    "1",
    "101",
    "Alder",
    "500",
    "France",
    "Female",
    "30",
    "0",
    "0.0",
    "1",
    "1",
    "1",
    "40000.0",
    "1",
]

# Timestamps on either side of a UTC month boundary.
MONTH_END = datetime(2024, 1, 31, 23, 59, 59, 999_999, tzinfo=UTC)
TIMESTAMPS = [
    MONTH_END,
    MONTH_END + timedelta(microseconds=1),
    datetime(2024, 4, 2, 13, tzinfo=UTC),
]


def make_export_line(**overrides):
    """Build a CSV export line from the valid defaults, overriding fields by position (f1 to f14)."""
    return ",".join(
        overrides.get(f"f{position}", default)
        for position, default in enumerate(VALID_FIELDS, 1)
    )


def customer_records():
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        age = int(rng.integers(18, 80))
        fields = [
            str(i),
            "00000000" if i % 3 == 0 else f"c{i % 70}",
            "Alder",
            int(rng.integers(400, 850)),
            ["France", "Germany", "Spain"][i % 7 % 3],
            ["Female", "Male"][i % 2],
            age,
            i % 11,
            0.0 if i % 4 == 0 else float(rng.integers(1, 10**7)) / 100,
            1 + i % 4,
            1,
            int(i % 5 < 2),
            float(rng.integers(1, 10**7)) / 100,
            int(rng.random() < age / 120),
        ]
        rows.append(
            [
                i * 7 - 300,
                1 if i % 3 == 0 else 2 + i % 4,
                [*TIMESTAMPS, None][i % 13 % 4],
                *fields,
            ]
        )
    edge_cases = [
        (4, [None, "", " c1", "C1"]),
        (
            5,
            [
                None,
                "",
                'say "hi", twice',
                " padded ",
                "two\nlines",
                "cr\r\nlf\r",
                "\\",
                "é☃𝄞",
                "x" * 9000,
                "#",
                '"',
            ],
        ),
        (6, [None, -5, 2**31 - 1]),
        (7, [None, "", "france", "France ", "Italy"]),
        (8, [None, "male"]),
        (11, [None, NAN, INF, -INF, -0.01, -0.0, 1e-320]),
        (15, [None, NAN, 0.1 + 0.2]),
        (16, [None, 2, -1]),
    ]
    for column_index, values in edge_cases:
        for value in values:
            row = list(rows[len(rows) % 50])
            row[0], row[column_index] = 10**15 + len(rows), value
            rows.append(row)
    return rows


def churn_lines():
    rng = np.random.default_rng(2)
    lines = [
        HEADER,
        HEADER.lower(),
        "﻿" + HEADER,
        '"RowNumber"' + HEADER[9:],
        "",
        " ",
        ",",
        "," * 13,
    ]
    lines += [
        make_export_line() + ",",
        make_export_line()[:-2],
        make_export_line() + "\r",
        make_export_line() + "\n",
        make_export_line(f1="", f2=""),
    ]
    for surname in [
        '"Birch, Jr"',
        '"a ""b"" c"',
        '""',
        '""""',
        '"open',
        'in"side',
        '"a"b',
        ' "a"',
        '","',
        '"a\nb"',
    ]:
        lines.append(make_export_line(f3=surname))
    lines += [
        make_export_line(f3='"' + 'long ""text"", ' * 4000 + '"'),
        make_export_line(f2='"c""1"'),
        make_export_line(f3='"a', f4='b"'),
    ]
    for number in [
        "+702",
        "0655",
        "-3",
        "1.0",
        " 7",
        "7 ",
        "2147483647",
        "2147483648",
        "１２",
        "1e2",
        "+",
        '"41"',
        "",
    ]:
        lines.append(make_export_line(f7=number))
    for amount in [
        ".5",
        "5.",
        "1.2E+01",
        "-0.0",
        "-0.01",
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "inf",
    ]:
        lines.append(make_export_line(f9=amount))
    lines += [
        make_export_line(f13=amount)
        for amount in ["1d", "0x10", "1e", ".", "1_0", '"1,5"', "1e-999", "+3"]
    ]
    lines += [
        make_export_line(f5=country)
        for country in ["Italy", "france", " France", '"Spain"', ""]
    ]
    lines += [make_export_line(f14=label) for label in ["", "2", "x", "+1", "01", "-0"]]
    lines.append(make_export_line(f4="x", f5="", f9="NaN", f13="-1", f14="7"))
    for i in range(150):
        age = int(rng.integers(18, 95))
        overrides = {
            "f2": "00000000" if i % 3 == 0 else f"c{i % 90}",
            "f4": str(rng.integers(300, 900)),
        }
        overrides |= {
            "f5": ["France", "Germany", "Spain"][i % 3],
            "f6": ["Female", "Male"][i % 2],
            "f7": str(age),
        }
        lines.append(
            make_export_line(
                **overrides,
                f9=f"{rng.random() * 2e5:.2f}",
                f14=str(int(rng.random() < age / 110)),
            )
        )
    files = ["backfill.csv", "backfill.csv", "a.csv", "A.csv"]
    rows = [
        [2**62 + 3 * i, files[i % 4], TIMESTAMPS[i % 5 % 3], line]
        for i, line in enumerate(lines)
    ]
    return [
        *rows,
        [-1, "only_header.csv", datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), HEADER],
    ]


def token_examples():
    rng = np.random.default_rng(3)
    rows = []
    for i in range(700):
        tokens = [0] * int(rng.integers(0, 9)) + rng.integers(
            1, 60, rng.integers(1, 9)
        ).tolist()
        rows.append(
            [
                i * 5 - 100,
                "test" if i % 4 == 0 else "train",
                tokens,
                int(max(tokens) % 3 == 0),
            ]
        )
    edge_cases = [
        [None, [1], 1],
        ["Train", [1], 1],
        ["train", [1], None],
        ["test", [1], 2],
        [None, None, None],
    ]
    edge_cases += [
        ["train", t, 1]
        for t in (
            None,
            [],
            [None],
            [1, None],
            [30000, 30000, 2],
            [-1],
            [29999],
            [0],
            [7] * 3000,
        )
    ]
    return rows + [[10**12 + i, *row] for i, row in enumerate(edge_cases)]


def shard_lines():
    files = {
        "train/data_0.csv": [
            "0,0,1,1",
            "0,2,2,3\r",
            "1.0e+00,1,1,3",
            "5",
            "+7,-0,8.",
            "",
            "\r",
        ],
        "train/label_0.csv": ["1", "0\r", "1.0", "1e+00", "-0.0"],
        "train/data_2.csv": [
            "1,x",
            "1,,2",
            "nan",
            "12.5",
            "30000",
            "-1",
            " 1",
            "1,2,",
            "3e9",
            "1",
            "2",
            "3",
            "4\r\r",
        ],
        "train/label_2.csv": ["1"] * 9 + ["2", "1,0", "x", "0"],
        "train/data_10.csv": ["1,2", "3,4", "5,6"],
        "train/label_10.csv": ["1", "0"],
        "train/data_11.csv": ["1,2", "", "5,6"],
        "train/label_11.csv": ["1", "0", ""],
        "train/data_999999999999999999.csv": ["9"],
        "test/label_3.csv": ["1"],
        "test/data_5.csv": [""],
        "test/data_9.csv": [f"0,0,{i},{i % 7}" for i in range(120)],
        "test/label_9.csv": [str(i % 2) for i in range(120)],
        "test/data_10.csv": ["0,0,0,3", "0001,2"],
        "test/label_10.csv": ["1", "0"],
        "test/data_781.csv": ["1"],
        "test/data_782.csv": ["2"],
    }
    invalid_paths = [
        "test/data_07.csv",
        "Test/data_1.csv",
        "x/test/data_1.csv",
        "test/data_1.csv.tmp",
        "test/data_1.csv\n",
    ]
    files |= dict.fromkeys(
        [
            *invalid_paths,
            "test/data_.csv",
            "test/data_1000000000000000000.csv",
            "test/data_1xcsv",
        ],
        ["1"],
    )
    rows = [
        [path, i, TIMESTAMPS[0], line]
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rows + rows[:3] + [rows[0]] * 100


def prediction_log():
    rng = np.random.default_rng(4)
    score_label_pairs = [([i / 100], [i % 2]) for i in range(101)]
    score_label_pairs += [
        ([float(np.nextafter(i / 100, direction))], [i % 3 % 2])
        for i in range(0, 101, 7)
        for direction in (-1, 2)
    ]
    score_label_pairs += [
        ([float(s) for s in rng.random(3).round(1)], rng.integers(0, 2, 3).tolist())
        for _ in range(90)
    ]
    score_label_pairs += [
        (None, [1]),
        ([0.3], None),
        ([], []),
        ([0.2, 0.9], [1]),
        ([NAN, 0.7], [1, 1]),
        ([None, 0.7], [0, 0]),
    ]
    score_label_pairs += [
        ([0.4, 0.6], [None, 2]),
        ([-0.0], [1]),
        ([INF], [1]),
        ([0.5], [1]),
        ([0.5], [0]),
    ]
    rows = [
        [
            i,
            "big" if i % 3 else "Big",
            "00000000",
            [*TIMESTAMPS, None][i % 11 % 4],
            *pair,
        ]
        for i, pair in enumerate(score_label_pairs)
    ]
    return [
        *rows,
        *rows[::5],
        *[rows[1]] * 120,
        [-1, "one class", None, TIMESTAMPS[0], [0.8], [1]],
    ]


def embeddings():
    vectors = np.random.default_rng(5).normal(size=(12, 64)).tolist()
    edge_cases = [None, [], [0.0, -0.0], vectors[0] + [1.0, NAN], vectors[0]]
    edge_cases += [[value, *vectors[1][1:]] for value in (None, NAN, INF, -INF)]
    return [[i, vector, 0] for i, vector in enumerate(vectors + edge_cases)]


def lineitem():
    return [
        [float(i % 50), float(i * i), [NAN, INF, None, 0.05][i % 4], None]
        for i in range(400)
    ]


TABLE_BUILDERS = (
    customer_records,
    churn_lines,
    token_examples,
    shard_lines,
    prediction_log,
    embeddings,
    lineitem,
)


def write_rows(data_dir, table_name, rows, part=0):
    """Write the rows to a table as a single Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, (SCHEMAS | EXTRA_SCHEMAS)[table_name]),
        table_dir / f"part-{part}.parquet",
    )


def copy_models(source_dir, target_dir):
    for table_name in MODEL_TABLES:
        shutil.copyfile(
            Path(source_dir) / f"{table_name}.parquet",
            Path(target_dir) / f"{table_name}.parquet",
        )


def write_tables(data_dir, models_dir, files=3, empty=False):
    """Write each table round-robin across `files` part files and copy the saved models alongside them."""
    for builder in TABLE_BUILDERS:
        rows = [] if empty else builder()
        for part in range(files):
            write_rows(data_dir, builder.__name__, rows[part::files], part)
    copy_models(models_dir, data_dir)
    return str(data_dir)
