"""Tests for reading and writing CSV deliveries, using Python's csv module as the reference."""

import csv
import io
import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagwright.operators import deliveries
from flagwright.plans.csv_intake import StatusTable, consolidate_csv
from flagwright.sources import csv_chunks
from flagwright.sources.csv_folder import (
    CsvFolder,
    parse_csv_records,
    split_large_files,
    read_written_csv,
    write_csv,
)
from flagwright.sources.stored import StoredTable
from flagwright.sources.tables import local_table
from tests.support import assert_rows_equal, make_table, write_tree

# Synthetic test data: tokens that CSV tools often mishandle.
EDGE_CASE_TOKENS = [
    '"',
    ",",
    "\n",
    "\r\n",
    "\r",
    " ",
    "\\",
    "#",
    "0",
    "NULL",
    "é",
    "🙂",
    "\u2028",
    "\t",
]
CELL_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_TOKENS), max_size=5).map("".join)
HEADER = ",".join(deliveries.DELIVERY_COLUMNS)


def as_csv(rows, line_terminator="\r\n", **dialect):
    lines = []
    for row in rows:
        csv.writer(buffer := io.StringIO(), **dialect).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def generate_edge_case_rows(seed, num_rows, widths):
    rng = random.Random(seed)
    return [
        [
            "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(5)))
            for _ in range(rng.choice(widths))
        ]
        for _ in range(num_rows)
    ]


def select_data_records(records_df):
    return records_df.filter(F.col("cells").isNotNull()).select(
        "file_path", "header", "cells"
    )


@given(
    st.lists(st.lists(CELL_STRATEGY, min_size=1, max_size=4), min_size=20, max_size=60)
)
def test_cells_round_trip_across_quoting_and_line_terminators(spark, rows):
    files = {
        "minimal": as_csv(rows),
        "all quoted": as_csv(rows, "\n", quoting=csv.QUOTE_ALL),
        "mixed ends, last missing": (
            as_csv(rows[:10], "\n") + as_csv(rows[10:])
        ).removesuffix("\r\n"),
        "marked, with empty lines": "\ufeff\r\n" + as_csv(rows, "\n\r\n"),
    }
    files_df = local_table(spark, files.items(), "file_path string, content string")
    for df in (files_df, split_large_files(files_df, max_bytes=0, piece_records=7)):
        assert_rows_equal(
            select_data_records(parse_csv_records(df)),
            [(name, rows[0], row) for name in files for row in rows[1:]],
        )


def test_parses_long_cells_and_embedded_quotes(spark):
    long_cell = 'a "quoted" line\n' * 50_000
    content = (
        as_csv([["h"], [long_cell, "x"]])
        + '5" pipe,6" pipe\n'
        + ",".join(['"x"'] * 20_000)
    )
    records_df = parse_csv_records(
        local_table(spark, [("f", content)], "file_path string, content string")
    )
    assert_rows_equal(
        records_df.select("cells"),
        [([long_cell, "x"],), (['5" pipe', '6" pipe'],), (["x"] * 20_000,)],
    )


@pytest.mark.parametrize("chunk_bytes", [5, 1000])
def test_reads_large_file_in_chunks(spark, tmp_path, chunk_bytes):
    rows = [["two\nlines", "h"], *generate_edge_case_rows(1, 3000, [1, 2, 3])]
    files = {
        "big+ 100%.csv": "\ufeff\n" + as_csv(rows[:900], "\n") + as_csv(rows[900:]),
        "small.csv": "h\nx\n",
    }
    input_dir = write_tree(tmp_path / "in", files)
    actual_df = select_data_records(CsvFolder(spark, input_dir, chunk_bytes).read())
    assert_rows_equal(
        actual_df,
        [("in/big+ 100%.csv", rows[0], row) for row in rows[1:]]
        + [("in/small.csv", ["h"], ["x"])],
    )


@pytest.mark.parametrize("chunk_bytes", [3, 17, 200])
def test_chunked_read_handles_unpaired_quotes(spark, tmp_path, chunk_bytes):
    rng = random.Random(3)
    cells = [
        '5" pipe',
        'x""',
        '"a\nb"',
        '"\n"',
        '",\n,"',
        '"""\n"""',
        '"\n""\n"',
        '""',
        "",
        "plain",
    ]
    text = "".join(
        ",".join(rng.choices(cells, k=rng.randint(2, 3))) + rng.choice(["\n", "\r\n"])
        for _ in range(800)
    )
    header, *rows = csv.reader(io.StringIO(text, newline=""))
    actual_df = select_data_records(
        CsvFolder(
            spark, write_tree(tmp_path / "in", {"a.csv": text}), chunk_bytes
        ).read()
    )
    assert_rows_equal(actual_df, [("in/a.csv", header, row) for row in rows])


@pytest.mark.parametrize("width", [1, 3])
def test_written_bytes_match_csv_module(spark, tmp_path, width):
    rows = generate_edge_case_rows(2, 500, [width])
    header = ["a", 'b, "c"', " d"][:width]
    df = local_table(spark, rows, ", ".join(f"c{n} string" for n in range(width)))
    write_csv(df, str(tmp_path), header)
    parts = [path.read_bytes().decode() for path in sorted(tmp_path.glob("*.csv"))]
    assert all(part.startswith(as_csv([header])) for part in parts)
    assert "".join(part.removeprefix(as_csv([header])) for part in parts) == as_csv(
        rows
    )


def test_overwrite_replaces_rows_and_preserves_unrelated_files(spark, tmp_path):
    write_tree(tmp_path, {"notes.txt": "mine"})
    for num_rows, num_partitions in ((100, 4), (3, 1), (0, 1)):
        write_csv(spark.range(0, num_rows, numPartitions=num_partitions), str(tmp_path))
        assert_rows_equal(
            select_data_records(CsvFolder(spark, str(tmp_path)).read()).select("cells"),
            [([str(n)],) for n in range(num_rows)],
        )
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert (tmp_path / "_STATUS").read_text() == "complete\n"


def test_read_raises_after_failed_overwrite(spark, tmp_path):
    write_csv(spark.range(3, numPartitions=1), str(tmp_path))
    (tmp_path / "part-000001.csv" / "in the way").mkdir(parents=True)
    with pytest.raises(Exception, match="part-000001.csv"):
        write_csv(spark.range(4, numPartitions=2), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No complete"):
        read_written_csv(spark, str(tmp_path))


@pytest.mark.parametrize("chunk_bytes", [16, 1 << 20])
def test_malformed_file_reports_error_and_yields_no_records(
    spark, tmp_path, chunk_bytes
):
    # Synthetic test data: files whose corruption only shows up far from the start.
    files = {
        "latin.csv": ("h\n" + "1\n" * 99 + "größe\n").encode("latin-1"),
        "open.csv": 'h\n1\n"2\n' + "3\n" * 99,
    }
    actual_df = CsvFolder(
        spark, write_tree(tmp_path / "in", files | {"good.csv": "h\n1\n"}), chunk_bytes
    ).read()
    assert_rows_equal(
        actual_df.select("file_path", "cells", "fault"),
        [
            ("in/latin.csv", None, "not_utf8"),
            ("in/open.csv", None, "unclosed_quote"),
            ("in/good.csv", ["1"], None),
        ],
    )


def test_rejects_oversized_record_caused_by_stray_quote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_chunks, "MAX_RECORD_BYTES", 500)
    input_dir = write_tree(tmp_path, {"a.csv": 'h\n"1\n' + "2\n" * 999 + '3"\n4\n'})
    assert_rows_equal(
        CsvFolder(spark, input_dir, 50).read().select("cells", "fault"),
        [(None, "record_too_long")],
    )


def test_each_part_file_has_one_header_with_interleaved_rejects(spark, tmp_path):
    rejection_col = F.when(F.col("id") % 3 == 0, F.struct("id")).alias("rejection")
    rejects = StoredTable(spark, f"{tmp_path}/_rejects")
    write_csv(
        spark.range(0, 90, numPartitions=2).select("id", rejection_col),
        str(tmp_path),
        None,
        7,
        rejects,
    )
    parts = [path.read_text().split() for path in sorted(tmp_path.glob("*.csv"))]
    assert len(parts) == 10 and all(
        part[0] == "id" and len(part) <= 8 for part in parts
    )
    assert [int(line) for part in parts for line in part[1:]] == [
        row_id for row_id in range(90) if row_id % 3
    ]
    assert_rows_equal(rejects.read(), zip(range(0, 90, 3)))


def test_consolidation_maps_columns_by_position(spark, tmp_path):
    input_dir = write_tree(
        tmp_path / "drop [1]",
        {
            "0 empty.csv": "",
            "A.csv": 'id,id\n001,"x\ny"\n3, pad \n',
            "_late.csv": "id,name\n9,\n",
            "drop 10:30.csv": "name,id\nbob,4\n",
            "latin.csv": "id,name\n8,größe\n".encode("latin-1"),
            "c.csv": "id,name\n",
            "d.csv": "id,name\n5,e\n5,e\nid,name\n",
            "f.csv": "id,name\n6\n7,a,extra\n",
            "notes.txt": "id,name\n0,no\n",
            "sub/g.csv": "id,name\n0,no\n",
            "day=1/h.csv": "id,name\n0,no\n",
        },
    )
    expected = [
        ("001", "x\ny"),
        ("3", " pad "),
        ("9", ""),
        ("bob", "4"),
        ("5", "e"),
        ("5", "e"),
        ("id", "name"),
    ]
    for _ in range(2):
        combined, rejects = consolidate_csv(spark, input_dir, f"{input_dir}/combined")
        assert_rows_equal(combined.read(), expected)
        ragged_rows = [
            ("drop [1]/f.csv", len(cells), cells, "ragged")
            for cells in (["6"], ["7", "a", "extra"])
        ]
        assert_rows_equal(
            rejects.read(),
            [*ragged_rows, ("drop [1]/latin.csv", None, None, "not_utf8")],
        )
    assert (
        (tmp_path / "drop [1]/combined/part-000000.csv")
        .read_bytes()
        .startswith(b"id,id\r\n")
    )
    with pytest.raises(ValueError, match="input folder"):
        consolidate_csv(spark, input_dir, f"{input_dir}/")


def test_consolidation_without_records_writes_header_only(spark, tmp_path):
    combined, rejects = consolidate_csv(
        spark, write_tree(tmp_path / "in", {"a.csv": "l,r\n"}), str(tmp_path / "out")
    )
    assert combined.read().isEmpty() and rejects.read().isEmpty()
    assert (tmp_path / "out/part-000000.csv").read_bytes() == b"l,r\r\n"


def test_output_uses_first_header_with_expected_column_count(spark, tmp_path):
    input_dir = write_tree(
        tmp_path / "in",
        {"a.csv": "x\n1,2\n", "b.csv": " Left,Right\n", "c.csv": "l,r\n3,4\n"},
    )
    combined, _ = consolidate_csv(spark, input_dir, str(tmp_path / "out"), ["l", "r"])
    assert_rows_equal(combined.read(), [("1", "2"), ("3", "4")])
    assert (
        (tmp_path / "out/part-000000.csv").read_bytes().startswith(b" Left,Right\r\n")
    )


def test_validates_headers_and_maps_columns_by_name(spark):
    contents = {
        "inbox/ok.csv": "\ufeff A , B\n1,2\n3\n",
        "inbox/reordered.csv": "b,a\n,1\n",
        "inbox/renamed.csv": "a,a\n1,2\n",
        "inbox/other_width.csv": "b\n",
        "inbox/empty.csv": "\r\n",
        "inbox/old/ignored.csv": "a,b\n1,2\n",
    }
    files_df = local_table(spark, contents.items(), "file_path string, content string")
    audit_rows = deliveries.audit_deliveries(files_df, columns=["a", "b"]).collect()
    assert [
        row for row in audit_rows if not row.file_path.endswith(f"/{row.verdict}.csv")
    ] == []
    assert_rows_equal(
        (row[2:] for row in audit_rows if row.verdict in ("ok", "ignored")),
        [(["a", "b"], 2, 1), (None, 0, 0)],
    )
    mapped_df = deliveries.map_columns_by_name(
        deliveries.parse_delivery_records(files_df), ["a", "b"]
    )
    assert_rows_equal(mapped_df.drop("file_path"), [("1", "2"), ("1", ""), ("1", None)])


def test_delivery_upsert_updates_status_only_when_strictly_newer(spark, tmp_path):
    nine_am = "1/6/2025 9:00:00 AM"
    ten_am = "1/6/2025 10:00:00 AM"
    feed_rows = [
        (1, "v", "tie", "FEED", nine_am),
        (2, "v", "later", "FEED", nine_am),
        (3, "v", "earlier", None, ten_am),
    ]
    lines = [
        HEADER,
        f"v,tie,1,Z,{nine_am},",
        f"v,later,1,A,{ten_am},",
        f"v,later,1,B,{ten_am},",
        f"v,earlier,1,A,{nine_am},",
        f"v,new ,1,A,{nine_am},",
        f"v,,1,A,{ten_am},",
        "v,tie,1,A,soon,",
        "v,tie",
    ]
    status_table = StatusTable(spark, str(tmp_path / "statuses"))
    status_table.load_updates(
        make_table(
            spark,
            "case_updates",
            "update_id vendor_id case_id case_status status_time_text",
            feed_rows,
        )
    )
    earlier_ts = datetime(2025, 1, 6, 17)
    later_ts = datetime(2025, 1, 6, 18)
    for _ in range(2):
        status_table.load_deliveries(
            write_tree(tmp_path / "inbox", {"a.csv": "\n".join(lines)})
        )
        assert_rows_equal(
            status_table.read().drop("vendor_id"),
            [
                ("tie", "FEED", earlier_ts, "feed"),
                ("later", "B", later_ts, "file"),
                ("earlier", None, later_ts, "feed"),
                ("new ", "A", earlier_ts, "file"),
            ],
        )
        assert_rows_equal(
            status_table.quarantine.read().select("reason"),
            [("missing_field",), ("bad_time",), ("ragged",)],
        )
