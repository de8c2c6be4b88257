"""Landed CSV lines: the Spark parser agrees with a plain Python parser."""

from __future__ import annotations

import re

import pytest

from ledgerlens.schema import EXPORT_HEADER
from ledgerlens.sources import landing
from ledgerlens.sources.ledger import read_landing_lines
from tests.conftest import data_root

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?$")
DIGITS = re.compile(r"[0-9]+$")


def split_fields(text: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def clean_field(f: str):
    if f.startswith('"'):
        body = f[1:]
        if len(f) >= 2 and f.endswith('"'):
            body = body[:-1]
        f = body.replace('""', '"')
    return f if f != "" else None


def classify(line_no: int, line: str):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    if text == "" or text == EXPORT_HEADER:
        return "skipped", None, None
    fields = [clean_field(f) for f in split_fields(text)]

    def bad(v, pattern):
        v = (v or "").strip()
        return v != "" and not pattern.match(v)

    if len(fields) != 12:
        reason = "field_count"
    elif (fields[0] or "").strip() == "":
        reason = "missing_id"
    elif bad(fields[2], PLAIN) or bad(fields[6], DIGITS) or bad(fields[7], PLAIN):
        reason = "bad_number"
    else:
        reason = None
    return ("rejected" if reason else "accepted"), reason, fields


# Made-up export lines for the test: quoting, an open quote, a byte-order
# mark, carriage returns, a repeated header and malformed numbers.
HANDMADE = [
    (1, "﻿" + EXPORT_HEADER + "\r"),
    (2, 'TX1,AC1,"1,234.50",2023-01-02,Debit,ATM,1,10.00,Doctor,M001,D1,"1.2.3.4"'),
    (3, 'TX2,AC1,12.5,2023-01-02,"De""bit",ATM,1,10,Doctor,M001,D1,ip'),
    (4, 'TX3,AC1,12.5,2023-01-02,Debit,ATM,1,10,Doctor,M001,D1,"open,quote'),
    (5, ""),
    (6, EXPORT_HEADER),
    (7, ' ,AC1,1,2023-01-02,Debit,ATM,1,1,Doctor,M1,D1,ip'),
    (8, 'TX4,AC1,N/A,2023-01-02,Debit,ATM,1,1,Doctor,M1,D1,ip'),
    (9, 'TX5,AC1,1,2023-01-02,Debit,ATM,1.5,1,Doctor,M1,D1,ip'),
    (10, 'TX6,AC1,-3.25,2023-01-02,Debit,ATM,,,Doctor,M1,D1,ip\r'),
    (11, 'TX7,AC1,1,2'),
]


def _check(df):
    got = df.select("line_no", "line", "status", "reason", "fields").collect()
    for r in got:
        status, reason, fields = classify(r.line_no, r.line)
        assert (r.status, r.reason) == (status, reason), r.line
        if fields is not None:
            assert list(r.fields) == fields, r.line


def test_handmade_lines(spark):
    lines = spark.createDataFrame([("f.csv", n, t) for n, t in HANDMADE],
                                  "file_name string, line_no long, line string")
    _check(landing.classify_lines(lines))
    accepted = landing.ingest_landing_lines(lines).collect()
    by_line = {r.line_no: r for r in accepted}
    assert set(by_line) == {3, 4, 10}
    assert by_line[4].ip_address == "open,quote"
    assert by_line[3].transaction_type is None
    assert str(by_line[10].amount) == "-3.25" and by_line[10].login_attempts is None
    summary = landing.landing_file_summary(lines).first()
    assert summary.total_lines == summary.skipped_lines + summary.accepted_lines + summary.rejected_lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_lines_match_plain_python_parser(spark, scale):
    lines = read_landing_lines(spark, f"{data_root()}/{scale}/landing_lines.parquet")
    _check(landing.classify_lines(lines))
    quarantine = landing.landing_quarantine(lines).count()
    accepted = landing.ingest_landing_lines(lines).count()
    s = landing.landing_file_summary(lines).groupBy().sum().first()
    assert s["sum(rejected_lines)"] == quarantine and s["sum(accepted_lines)"] == accepted
    assert s["sum(total_lines)"] == s["sum(skipped_lines)"] + accepted + quarantine
