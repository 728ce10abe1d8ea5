"""Small test ledgers. All content, including the malformed text, is synthetic."""

import random
import shutil
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallytrace.sources.tables import SCHEMAS

INVOICE = "Kreditorische Rechnung"
CREDIT_NOTE = "Kreditorische Gutschrift"
RECEIPT = "Materialzugang"
PAYMENT = "Zahlung"

FIRST_DAY = datetime(2026, 1, 1, tzinfo=UTC)
EDGE_CASE_STRINGS = (
    " padded ",
    " ",
    "007",
    'say "hi", twice',
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "ends\r",
    "#1",
    "a\\",
    '"',
    "Ünï€𝄞",
)


def make_line(
    doc_number,
    seconds,
    amount="100",
    vendor=None,
    kind=INVOICE,
    run="a.csv",
    **overrides,
) -> dict:
    """Build a raw ledger line for document ``doc_number`` with an entry time ``seconds`` after midnight."""
    entry_time = (
        None
        if seconds is None
        else f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    )
    fields = {
        "source_file": run,
        "belegnummer": doc_number,
        "belegposition": "1",
        "erfassungsuhrzeit": entry_time,
    }
    fields |= {
        "betrag_hauswaehr": amount,
        "kreditor": vendor,
        "transaktionsart": kind,
        "received_at": FIRST_DAY,
    }
    return fields | overrides


def as_table(name: str, rows: list[dict], first_id: int = 1) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``, generating ``row_id`` values if it has that column."""
    rows_with_ids = [
        {"row_id": row_id} | row for row_id, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(
        rows_with_ids, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables as Parquet, deriving ``ledger_runs`` from ``ledger_lines`` unless it is provided."""
    if "ledger_lines" in tables:
        tables.setdefault(
            "ledger_runs",
            _register({row["source_file"] for row in tables["ledger_lines"]}),
        )
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(as_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_files(target_dir: Path, files: dict[str, str]) -> str:
    """Write ``files``, a mapping of file name to text, to ``target_dir``."""
    target_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (target_dir / name).write_bytes(text.encode())
    return str(target_dir)


def as_matrix(
    spark: SparkSession, features: np.ndarray, labels: Sequence[int]
) -> DataFrame:
    """Build a model matrix DataFrame, using the row index as the document id."""
    rows = [
        {"doc_id": f"{index:04}", "is_fraud": int(label), "features": values}
        for index, (label, values) in enumerate(zip(labels, features.tolist()))
    ]
    return spark.createDataFrame(as_table("model_matrix", rows))


def make_skewed_lines(n_documents: int = 260, seed: int = 1) -> list[dict]:
    """Generate random lines skewed towards one run, one vendor, one account and one entry time."""
    rng = random.Random(seed)
    lines = []
    for doc_number in range(n_documents):
        run = rng.choice(["a.csv", "a.csv", "b.csv"])
        candidate_seconds = [
            1200,
            rng.randrange(1190, 1230),
            rng.randrange(0, 3000, 50),
            rng.randrange(3000),
            None,
        ]
        seconds = rng.choice(candidate_seconds)
        for position in range(rng.choice([1, 1, 2, 3])):
            lines.append(
                make_line(
                    f"{doc_number}",
                    seconds and seconds + rng.choice([0, 0, 0, 7]),
                    amount=rng.choice(
                        [
                            "90",
                            "100",
                            "110",
                            "0",
                            "-50",
                            None,
                            f"{rng.uniform(80, 130):.2f}",
                        ]
                    ),
                    vendor=rng.choice(
                        ["V1", "V1", "V1", "V2", f"V{rng.randrange(12)}", None]
                    ),
                    kind=rng.choice([INVOICE, INVOICE, RECEIPT, CREDIT_NOTE, PAYMENT]),
                    run=run,
                    belegposition=str(position),
                    sachkonto=rng.choice(["0100", None, f"{rng.randrange(400)}"]),
                    label=rng.choice([None] * 30 + ["Kickback"]),
                    received_at=FIRST_DAY + timedelta(hours=rng.randrange(70)),
                )
            )
    rng.shuffle(lines)
    return lines


def add_edge_case_rows(source_dir: str, target_dir: Path) -> str:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending edge cases that are rare in regular data."""
    extra_rows = {
        "ledger_lines": _edge_case_lines() + make_skewed_lines(120),
        "ledger_runs": _register({"a.csv", "b.csv", "odd.csv", "odd_1.csv"}),
        **_edge_case_deliveries(),
        **_edge_case_headers_and_items(),
        "trial_scores": [
            {
                "doc_id": str(n),
                "model_name": "Plain",
                "fold": n // 2,
                "is_fraud": y,
                "score": score,
                "prediction": 2,
            }
            for n, (y, score) in enumerate(
                [(1, float("nan")), (0, None), (1, 0.0), (7, -0.0)], start=2
            )
        ],
    }
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem in extra_rows:
            extra_table = as_table(path.stem, extra_rows[path.stem], first_id=10**9)
            source_table = pq.read_table(path, columns=extra_table.column_names).cast(
                extra_table.schema
            )
            pq.write_table(
                pa.concat_tables([source_table, extra_table]), target_dir / path.name
            )
        elif path.stem in SCHEMAS:
            shutil.copyfile(path, target_dir / path.name)
    return str(target_dir)


def _register(runs: set[str]) -> list[dict]:
    return [
        {"source_file": run, "dataset_type": "fraud", "run_date": date(2026, 1, 1)}
        for run in sorted(runs)
    ]


def _edge_case_lines() -> list[dict]:
    amounts = (
        "1.005",
        "-1.005",
        " +2. ",
        ".5",
        "1E2",
        "1e17",
        "Infinity",
        "1d",
        "1\n",
        "\t1",
        "١٢",
        "",
    )
    times = (
        "24:00:00",
        "23:59:60",
        "1:00:00",
        " 01:00:00",
        "01:00:00\n",
        "23:59:59",
        "00:00:00",
        "",
    )
    late_received_at = FIRST_DAY + timedelta(days=4)
    return [
        *(
            make_line(f"amount{n}", 10 * n, amount, "V1", run="odd.csv")
            for n, amount in enumerate(amounts)
        ),
        *(
            make_line(f"time{n}", None, run="odd.csv", erfassungsuhrzeit=time)
            for n, time in enumerate(times)
        ),
        *(
            make_line(t, 500, vendor=t, run="odd.csv", sachkonto=t, material=t, label=t)
            for t in EDGE_CASE_STRINGS
        ),
        # These two lines collide on document id odd_1_2 and account id odd_1_9; the first one arrives last.
        make_line(
            "2",
            700,
            vendor="V1",
            run="odd_1.csv",
            sachkonto="9",
            received_at=late_received_at,
        ),
        make_line("1_2", 40, vendor="V2", run="odd.csv", sachkonto="1_9"),
        make_line(None, 900, vendor="V1", run="odd.csv", belegposition=None),
        make_line("nan", 901, vendor="V1", run="odd.csv", received_at=late_received_at),
        make_line("1", 5, vendor="V1", run="unlisted.csv"),
        make_line("1", None, None, run="blank.csv"),
    ]


def _edge_case_deliveries() -> dict[str, list[dict]]:
    def make_node(delivery_no, label, node_id, **overrides):
        return {
            "delivery_no": delivery_no,
            "node_label": label,
            "node_id": node_id,
        } | overrides

    def make_edge(start, label, end, /, **overrides):
        return {
            "delivery_no": 1,
            "start_id": start,
            "end_label": label,
            "end_id": end,
            "edge_type": "ODD",
        } | overrides

    return {
        "import_nodes": [
            make_node(4, "Document", "0", node_name="second", is_fraud="true"),
            make_node(
                3,
                "Document",
                "0",
                node_name="",
                line_count=" +7 ",
                posted_at="2026-02-30T00:00:00",
                is_fraud="TRUE",
            ),
            make_node(
                4,
                "Document",
                "00",
                line_count="1.0",
                posted_at="2024-02-29T23:59:59",
                is_fraud="1",
            ),
            make_node(4, "Document", "000", total_amount="1e3"),
            make_node(4, "Vendor", "0", node_name=None),
            make_node(1, "Vendor", "0", node_name="overwritten"),
            make_node(2, "Plant", "0"),
            make_node(2, "Plant", ""),
            make_node(2, "Document", None),
        ],
        "import_edges": [
            make_edge("0", "Plant", "0", amount="NaN", time_delta_seconds="1e-3"),
            make_edge("00", "Document", "00", time_delta_seconds="NaN", label=""),
            make_edge("0", "Plant", ""),
            make_edge("0", "Account", "0"),
            make_edge(None, "Vendor", "0"),
        ],
    }


def _edge_case_headers_and_items() -> dict[str, list[dict]]:
    entries = [
        ("y1", "2030-12-31", "23:59:58", "A"),
        ("y2", "2030-12-31", "23:59:59", " "),
        ("y3", "2031-01-01", "00:00:01", "A"),
        ("y4", "2031-01-02", "00:00:05", "A"),
        ("y5", "2031-02-29", "00:00:00", "A"),
        ("", None, "00:00:00", "A"),
        *((text, "2031-03-01", "12:00:00", text) for text in EDGE_CASE_STRINGS),
    ]
    shared_keys = {"mandt": "1", "bukrs": "1", "gjahr": "2031"}
    headers = [
        shared_keys | {"belnr": doc_number, "blart": "KR", "cpudt": day, "cputm": time}
        for doc_number, day, time, _ in entries
    ]
    base_item = shared_keys | {"buzei": "001", "hkont": "", "dmbtr": Decimal("10.00")}
    items = [
        base_item | {"belnr": doc_number, "lifnr": vendor}
        for doc_number, _, _, vendor in entries
    ]
    return {"bkpf": headers + headers[:1], "bseg": items + items[:2]}
