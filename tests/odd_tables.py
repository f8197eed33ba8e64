"""Generate small random input tables with many nulls, duplicates, ties and boundary values.

All data is synthetic. It is skewed so that about a third of the rows belong to one case.
"""

import csv
import io
import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagwright.operators.deliveries import DELIVERY_COLUMNS
from tests.support import data_dir

VENDORS = [
    "HUB01",
    "HUB04",
    "HUB05",
    "HUB10",
    "HUB20",
    "HUB22",
    "HUB27",
    "RX01",
    "hub01",
    " HUB01",
    "",
    "é/=%",
]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a ",
    "NULL",
    "größe",
    "🙂",
    "\uffff",
    'x,"y"',
    "a\nb",
    "a\r\nb",
    "\\",
    "\ta",
]
RULES = [-1, 0, 0, 1, 1, 1, 2, 2, 10, 100]
BATCHES = ["20241230", "20250106", "20250210", "20250301", "", "2025$1\\"]
HOURS = [
    datetime(2024, 11, 3, 1),
    datetime(2024, 3, 10, 2),
    datetime(2024, 12, 31, 23),
    datetime(2025, 2, 28, 15),
]
EXTREME_HOURS = [
    datetime(1900, 1, 1),
    datetime(2099, 12, 31, 23),
    datetime(2024, 1, 31, 16),
]


def write_edge_case_tables(output_dir: Path, seed: int, rows: int) -> str:
    """Write all input tables, with row counts scaled by `rows`, and copy the sample settings alongside them."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def make_timestamp():
        offset = timedelta(
            hours=rng.choice([0, 1, 18.5, 72, 73, 168]),
            microseconds=rng.choice([0, 0, 1, -1]),
        )
        return (
            rng.choice(
                [
                    datetime(2024, 12, 30),
                    datetime(2025, 1, 2),
                    datetime(2025, 1, 31, 23),
                ]
            )
            + offset
        )

    def make_case_fields():
        if rng.random() < 1 / 3:
            return {
                "vendor_id": "HUB01",
                "case_id": "C0",
                "patient_id": choice_or_null(["P0", "p0 "]),
            }
        case_no = rng.randrange(rows // 20 + 1)
        case_id = choice_or_null([f"C{case_no}"] * 6 + [f" c{case_no}", ""])
        return {
            "vendor_id": choice_or_null(VENDORS),
            "case_id": case_id,
            "patient_id": choice_or_null([f"P{case_no}", f"Q{case_no}", " "]),
        }

    def make_status_time_text():
        status_time = rng.choice(HOURS * 4 + EXTREME_HOURS) + timedelta(
            minutes=rng.choice([0, 30, 30, 60, 90])
        )
        return choice_or_null(
            [f"{status_time:%m/%d/%Y %I:%M:%S %p}"] * 9
            + [f"{status_time:%m/31/%Y\t%H:%M:%S pm}", "soon", "\u2003"]
        )

    def make_qc_fields():
        return {
            "batch_id": choice_or_null(BATCHES),
            "checked_at": choice_or_null([make_timestamp()]),
            "qc_rule_no": choice_or_null(RULES),
            "qc_rule": choice_or_null(TEXTS),
        }

    def make_qc_result(_):
        text_fields = {
            name: choice_or_null(TEXTS)
            for name in (
                "product",
                "case_status",
                "payer_type",
                "intake_channel",
                "reviewer_note",
            )
        }
        typed_fields = {
            "referral_date": choice_or_null([date(2024, 2, 29)]),
            "copay_amount": choice_or_null([Decimal("0.00"), Decimal("-0.50")]),
        }
        row = {
            **make_case_fields(),
            **make_qc_fields(),
            **text_fields,
            **typed_fields,
            "record_id": rng.randrange(rows // 3 + 1),
        }
        return row | {"vendor_id": row["vendor_id"] or rng.choice(VENDORS)}

    def make_pharmacy_result(_):
        return {
            **make_qc_fields(),
            "dispense_id": rng.randrange(9),
            "case_ref": choice_or_null(["C1", "C2"]),
            "quantity": choice_or_null([0, -1]),
        }

    def make_flag(_):
        return {
            **make_case_fields(),
            "qc_rule_no": choice_or_null(RULES),
            "process_datetime": choice_or_null([make_timestamp()]),
            "loaded_at": choice_or_null([make_timestamp()]),
        }

    def make_case_update(update_id):
        status_fields = {
            "case_status": choice_or_null(["OPEN", " open", "HELD", ""]),
            "status_time_text": make_status_time_text(),
        }
        return {
            **make_case_fields(),
            **status_fields,
            "update_id": update_id,
            "received_at": make_timestamp(),
        }

    def make_csv_file(file_no):
        header = rng.choice(
            [DELIVERY_COLUMNS] * 3
            + [DELIVERY_COLUMNS[::-1], [" NOTE", "note", "case_id"], "abcdef"]
        )
        csv_rows = [header][: rng.choice([0, 1, 1, 1])]
        for _ in range(rng.randrange(6)):
            cells = [
                rng.choice(VENDORS[:2]),
                rng.choice(["C0", "C9", ""]),
                "007",
                rng.choice(TEXTS[:4]),
                make_status_time_text(),
            ]
            csv_rows += [
                [*cells, rng.choice(TEXTS), ""][: rng.choice([1, 3, 6, 6, 6, 7])]
            ] * rng.choice([1, 1, 2])
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"])
        ).writerows(csv_rows)
        path_template = rng.choice(
            ["inbox/{}.csv"] * 5
            + ["inbox/a {} [1]+%41.csv", "inbox/{}.CSV", "inbox/x/{}.csv", "{}.csv"]
        )
        return {
            "file_path": path_template.format(file_no),
            "content": buffer.getvalue(),
            "modified_at": make_timestamp(),
        }

    def make_xml_file(doc_id):
        content = choice_or_null(
            [
                b"",
                b"<",
                b"<a/>",
                b"<a>x\ny<b/></a>",
                b"<caseMessage><case/></caseMessage>",
            ]
        )
        path = rng.choice(
            [
                f"exports/j/rev_{doc_id}.xml",
                "same.xml",
                f"_{doc_id}",
                f"../{doc_id}.xml",
            ]
        )
        return {"doc_id": doc_id, "file_path": path, "content": content}

    def make_report_request(request_id):
        request_fields = {
            "source_name": choice_or_null(VENDORS),
            "env": choice_or_null(["prod", "prod", "uat", "PROD"]),
            "batch_id": choice_or_null(BATCHES),
        }
        return {
            **request_fields,
            "request_id": request_id,
            "requested_at": make_timestamp(),
        }

    def make_count_log_entry(_):
        week_label = choice_or_null(
            [f"{make_timestamp():%B %d, %Y}"] * 5
            + ["May 5, 2024", "February 30, 2024", "may 05, 2024"]
        )
        key_fields = {
            "vendor_name": rng.choice(VENDORS),
            "source_name": rng.choice(VENDORS),
            "batch_id": rng.choice(BATCHES),
        }
        return {
            **make_qc_fields(),
            **key_fields,
            "week_label": week_label,
            "record_count": choice_or_null([0, 1, 7]),
        }

    factories_with_duplicates = {
        "qc_results": make_qc_result,
        "qc_pharmacy_results": make_pharmacy_result,
        "flagged_history": make_flag,
        "case_updates": make_case_update,
        "rule_count_log": make_count_log_entry,
        "weekly_count_log": make_count_log_entry,
    }
    factories_without_duplicates = {
        "csv_files": make_csv_file,
        "xml_files": make_xml_file,
        "report_requests": make_report_request,
    }
    sample_dir = Path(data_dir("sf0.001"))
    for name, make_row in (
        factories_with_duplicates | factories_without_duplicates
    ).items():
        table_rows = [
            make_row(i)
            for i in range(rows if name in factories_with_duplicates else rows // 30)
        ]
        table_rows += table_rows[::5] if name in factories_with_duplicates else []
        table = pa.Table.from_pylist(
            table_rows, pq.read_schema(sample_dir / f"{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    shutil.copyfile(
        sample_dir / "report_settings.parquet", output_dir / "report_settings.parquet"
    )
    return str(output_dir)
