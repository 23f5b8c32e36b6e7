"""Test line-level parsing of CSV returns. All data is synthetic and mostly malformed on purpose."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from ratechart.columns import FEED_COLUMNS
from ratechart.operators.returns import parse_returns
from ratechart.sources import schemas
from tests.building import column, make_df

HEADER = "org_type,org_code,measure,measure_value,snapshot_date"
VALID_LINE = "CCG,A,M,1,2024-04-30"


def parse(spark, *files):
    lines = [
        (file_id, line_no, "returns.csv", text)
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    return parse_returns(make_df(spark, lines, schemas.FILE_LINES))


def test_assigns_first_matching_status_to_each_line(spark):
    expected_statuses = {
        VALID_LINE: "ok",
        "CCG,A,M,*,29/02/2024\r": "ok",
        "CCG,A,M,1": "bad_shape",
        VALID_LINE + ",": "bad_shape",
        'CCG, "A",M,1,2024-04-30': "bad_shape",
        'CCG,"A,M,1,2024-04-30': "bad_shape",
        " ": "bad_shape",
        'CCG," ",M,x,never': "missing_key",
        "CCG,A,M,x,31/04/2024": "bad_date",
        "CCG,A,M,1,2024-4-30": "bad_date",
        VALID_LINE + "\r\r": "bad_date",
        HEADER: "bad_date",
        "CCG,A,M,+1,2024-04-30": "bad_value",
        "CCG,A,M,1.23456,2024-04-30": "bad_value",
        "CCG,A,M,123456789012345,2024-04-30": "bad_value",
    }
    rows = parse(spark, [HEADER, "", "\r", *expected_statuses]).collect()
    assert {row.line_text: row.status for row in rows} == expected_statuses
    assert {
        row[name] for row in rows if row.status != "ok" for name in FEED_COLUMNS
    } == {None}


def test_fields_are_mapped_by_header_unquoted_and_trimmed(spark):
    header = '\ufeffSNAPSHOT_DATE,remark," Measure",org_code,org_type,measure_value\r'
    line = '30/04/2024,"x,y", m ," a ""b"", c ",ccg,"-0.5"\r'
    assert parse(spark, [header, line]).select(*FEED_COLUMNS).collect() == [
        ("ccg", 'a "b", c', "m", Decimal("-0.5"), date(2024, 4, 30))
    ]


def test_header_must_contain_each_column_exactly_once(spark):
    headers = [None, "", VALID_LINE, HEADER + ",MEASURE", HEADER.replace(",", ";")]
    parsed_df = parse(spark, *([header, VALID_LINE] for header in headers))
    assert column(parsed_df, "status", "file_id") == ["bad_header"] * len(headers)


def test_long_lines_are_not_truncated(spark):
    code = 'a,"' * 200_000
    escaped = code.replace('"', '""')
    parsed_df = parse(
        spark, [HEADER, f'CCG,"{escaped}",M,1,2024-04-30', '"a",' * 200_000]
    )
    assert column(parsed_df, "status", "line_no") == ["ok", "bad_shape"]
    assert column(parsed_df, "org_code", "line_no") == [code, None]
