"""Small versions of the standard tables, with an injected signal and all their edge cases.

All customers, errors and corrupted lines are synthetic test data.
"""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FEATURES = [f"var{number}" for number in range(1, 241)]
POINT_FEATURES = FEATURES[10:18]
START_MONDAY = datetime(2024, 3, 4)


def write_synthetic_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    tables, scoring_targets = {}, {}
    for training_name, scoring_name, n_features, first_id in (
        ("training_rows", "scoring_rows", 240, -7),
        ("processed_training", "processed_scoring", 64, 2**33),
    ):
        labelled = _generate_customers(rng, 1200, first_id)
        # The last three training ids overlap with the first three scoring ids.
        unlabelled = _generate_customers(rng, 700, labelled[-3]["id"])
        for row, training_row in zip(
            unlabelled[100:120], labelled[100:120], strict=True
        ):
            row.update(training_row, id=row["id"])
        unlabelled[200]["var240"] = 0.25
        scoring_targets |= {row["id"]: row["target"] for row in unlabelled}
        tables[training_name] = pa.Table.from_pylist(
            labelled, _make_schema(n_features, labelled=True)
        )
        tables[scoring_name] = pa.Table.from_pylist(
            unlabelled, _make_schema(n_features, labelled=False)
        )
    past_targets = {2**40 + 3 * n: int(rng.random() < 0.3) for n in range(300)}
    tables["past_scores"] = _generate_past_scores(rng, past_targets)
    tables["outcomes"] = _generate_outcomes(rng, scoring_targets | past_targets)
    tables["export_lines"] = _generate_export_lines(rng)
    tables["codebook"] = _generate_codebook(rng)
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )


def make_csv_line(customer_id, target=None, **values) -> str:
    fields = [customer_id, *(values.get(name, 0) for name in FEATURES)]
    return ",".join(map(str, fields if target is None else [*fields, target]))


def make_csv_header(*extra_columns: str) -> str:
    return ",".join(["ID", *FEATURES, *extra_columns])


def _make_schema(n_features: int, labelled: bool) -> pa.Schema:
    dtypes = dict.fromkeys(FEATURES, pa.int32())
    dtypes |= dict.fromkeys(
        [*POINT_FEATURES, "var38", *FEATURES[44:48], *FEATURES[100:200]], pa.float64()
    )
    dtypes |= {"var39": pa.int64(), "var40": pa.int64()}
    if not labelled:
        dtypes["var240"] = pa.float64()
    target_fields = [("target", pa.int32())] if labelled else []
    return pa.schema(
        [("id", pa.int64()), *list(dtypes.items())[:n_features], *target_fields]
    )


def _generate_customer(rng) -> dict:
    latent_factor = rng.normal()
    row = {name: int(rng.integers(1, 50)) * (rng.random() < 0.05) for name in FEATURES}
    row |= {
        name: round(latent_factor + rng.normal(scale=0.5), 2) for name in POINT_FEATURES
    }
    row["var3"] = int(rng.choice([2, 2, 2, 0, 8, -999999]))
    row["var6"], row["var9"] = int(rng.integers(12)), int(rng.integers(2))
    row["var38"] = round(rng.lognormal(10), 2)
    row |= {"var19": 0, "var20": 7, "var240": 0}
    row |= {"var10": 1 - row["var9"], "var21": row["var6"] + 1000, "var22": row["var7"]}
    row |= {"var45": -row["var11"], "var46": float(row["var7"]), "var23": row["var8"]}
    return row | {"target": int(rng.random() < (0.6 if latent_factor > 1 else 0.02))}


def _generate_customers(rng, n_rows: int, first_id: int) -> list[dict]:
    """Generate customers, edge cases and duplicates first. A third share one feature tuple."""
    base_row = dict.fromkeys(FEATURES, 0) | {
        "var3": 2,
        "var10": 1,
        "var20": 7,
        "var21": 1000,
    }
    base_row |= {"var38": 100.0, "target": 0}
    overrides = [
        *(
            {"var1": None},
            {"var1": None},
            {"var2": None},
            {"var3": None},
            {"var39": None},
        ),
        *(
            {"var11": None},
            {"var11": nan},
            {"var11": nan},
            {"var12": inf},
            {"var13": -inf},
        ),
        *(
            {"var38": amount}
            for amount in (None, nan, inf, -inf, 0.0, -0.0, -5.0, 1.0, 100.01)
        ),
        {"var5": None, "var9": None, "var14": nan, "var38": -1.0, "target": None},
        *({"target": target} for target in (None, -1, 9, 10, 1)),
        *({"var47": -0.0}, {"var3": -999999}, {"var23": 1}),
        *({"var40": 2**53}, {"var40": 2**53 + 1}, {"var40": 2**53 + 1, "target": 1}),
    ]
    rows = [base_row | override for override in overrides]
    for labels in ((0, 1), (0, 0, 1), (1, 1, 0), (1, 9)):
        original = _generate_customer(rng)
        rows += [original | {"target": label} for label in labels]
    rows += [
        base_row if n % 3 == 0 else _generate_customer(rng)
        for n in range(n_rows - len(rows))
    ]
    return [row | {"id": first_id + 3 * n} for n, row in enumerate(rows)]


def _generate_past_scores(rng, targets: dict[int, int]) -> pa.Table:
    rounds_by_model = {
        "tree": (0, 1, 2, 10),
        "Tree": (-1, 5),
        "": (0,),
        "a/b=é %": (3,),
        "007": (0,),
    }
    invalid_scores = (None, nan, inf, -0.1, 1.5)
    rows = []
    for model, round_numbers in rounds_by_model.items():
        for round_no in round_numbers:
            for customer_id, target in targets.items():
                score = round(
                    0.3 * target + 0.7 * rng.random(),
                    1 if len(round_numbers) > 1 else 17,
                )
                if rng.random() < 0.1:
                    score = (*invalid_scores, 0.0, -0.0, 1.0, 1e-300)[rng.integers(9)]
                rows += [(customer_id, model, round_no, score)] * rng.choice(
                    3, p=[0.1, 0.8, 0.1]
                )
    negative_class_ids = [
        customer_id for customer_id, target in targets.items() if not target
    ]
    rows += [
        (customer_id, "one class", 0, 0.5) for customer_id in negative_class_ids[:21]
    ]
    rows += [(n, "broken", 0, score) for n, score in enumerate(invalid_scores, 2**50)]
    rows += [rows[0]] * (len(rows) // 2)
    dtypes = {
        "id": "int64",
        "model": "string",
        "round_no": "int32",
        "probability2": "float64",
    }
    return _make_arrow_table(rows, dtypes)


def _generate_outcomes(rng, targets: dict[int, int | None]) -> pa.Table:
    delays = [
        timedelta(),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(40),
    ]
    rows = []
    for customer_id, target in targets.items():
        eval_set = str(
            rng.choice(["public", "private", "Public"], p=[0.49, 0.49, 0.02])
        )
        answered_at = START_MONDAY + timedelta(
            int(rng.integers(15)), microseconds=-int(rng.integers(2))
        )
        received_at = answered_at + delays[rng.integers(4)]
        answered_at = None if rng.random() < 0.03 else answered_at
        target = (None, 9)[rng.integers(2)] if rng.random() < 0.03 else target
        row = (customer_id, target, eval_set, answered_at, received_at)
        rows += [row] * rng.choice(3, p=[0.05, 0.8, 0.15])
    rows += [rows[-1]] * (len(rows) // 2)
    dtypes = {"id": "int64", "target": "int32", "eval_set": "string"}
    return _make_arrow_table(
        rows, dtypes | dict.fromkeys(["answered_at", "received_at"], "timestamp[us]")
    )


def _generate_export_lines(rng) -> pa.Table:
    unlabelled_header = make_csv_header()
    labelled_header = make_csv_header("TARGET")
    numeric_cases = [
        "1e999",
        "1e-999",
        "1E+2",
        "-0.0",
        "007",
        "1.",
        ".5",
        "+1",
        " 1",
        "1d",
        "NaN",
    ]
    numeric_cases += [
        "٣",
        "",
        "2147483647",
        "-2147483649",
        "9223372036854775808",
        "0" * 30 + "1",
        "1\n",
    ]
    files = {
        "faults.csv": [
            labelled_header,
            *(
                None,
                "",
                labelled_header,
                labelled_header.lower(),
                "1,2",
                make_csv_line(1, 0) * 30,
            ),
            *(
                make_csv_line(text, 0)
                for text in ("", "-1", "1.0", "9" * 18, "9" * 19, "005")
            ),
            *(make_csv_line(2, target) for target in ("", "2", "01", "1\n", "1")),
            *(
                make_csv_line(3, 0, **{FEATURES[n]: text})
                for n, text in enumerate(numeric_cases)
            ),
        ],
        "large.csv": [
            unlabelled_header.upper(),
            *(make_csv_line(n % 40 * (n % 3), var38=n) for n in range(150)),
        ],
        "reversed.csv": [
            ",".join(reversed(line.split(",")))
            for line in (
                labelled_header,
                make_csv_line(5, 1, var3=2, var38="1.5e3"),
                make_csv_line(6, 0),
            )
        ],
        "Ärger.csv": [
            make_csv_header("desk", "desk", ""),
            make_csv_line(5, "Zürich,,", var38=9),
        ],
        "zebra.csv": [
            unlabelled_header,
            make_csv_line(5, var38=8),
            make_csv_line(5, var38=8),
        ],
        "header only.csv": [labelled_header],
        "null header.csv": [None, make_csv_line(7)],
        "empty header.csv": ["", make_csv_line(7), ""],
        "two targets.csv": [
            make_csv_header("target", "Target"),
            make_csv_line(7, "1,1"),
        ],
        "two ids.csv": [make_csv_header("id"), make_csv_line(7, 7)],
        "dotted capital.csv": [unlabelled_header.replace("ID", "İD"), make_csv_line(7)],
        "lacks one.csv": [
            unlabelled_header.replace("var17,", ""),
            make_csv_line(7)[:-2],
        ],
    }
    rows = [
        (
            name,
            line_no,
            line,
            START_MONDAY + timedelta(days=name.startswith("l") * int(rng.integers(2))),
        )
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows.append(("no header.csv", 2, make_csv_line(7), START_MONDAY))
    dtypes = {"file_name": "string", "line_no": "int64", "line": "string"}
    return _make_arrow_table(rows, dtypes | {"delivered_at": "timestamp[us]"})


def _generate_codebook(rng) -> pa.Table:
    centroids = (
        rng.normal(size=(12, 1)) + rng.normal(scale=0.3, size=(12, 8))
    ).tolist()
    centroids += [centroids[4], [50.0] * 8, [nan] + [0.0] * 7]
    rows = [(5 * n + 2, *centroid) for n, centroid in enumerate(centroids)]
    return _make_arrow_table(
        rows, {"centroid_id": "int64"} | dict.fromkeys(POINT_FEATURES, "float64")
    )


def _make_arrow_table(rows: list[tuple], dtypes: dict[str, str]) -> pa.Table:
    return pa.table(list(zip(*rows, strict=True)), schema=pa.schema(dtypes))
