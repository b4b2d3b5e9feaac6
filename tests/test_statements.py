"""Statement decoding and the scalping verdict on hand-worked statements.

All statements, account numbers and amounts here are made up for the tests.
"""

import io
import os
import zipfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tradesight import schemas
from tradesight.operators import scalping

MT4_HEADER = ["Ticket", "Open Time", "Type", "Volume", "Item", "Price", "S / L", "T / P", "Close Time", "Price",
              "Commission", "Taxes", "Swap", "Profit"]

# (ticket, type, item, hold seconds or None for a bad time, profit text)
MT4_ROWS = [
    ("1", "buy", "eurusd", 30, "250.00"),
    ("2", "sell", "eurusd", 600, "-50.00"),
    ("3", "buy", "gbpusd", 119, "10.00"),
    ("4", "sell", "gbpusd", 120, "90.00"),
    ("5", "buy", "xauusd", 59, "1 000.00"),
    ("6", "buy", "xauusd", 900, "19 000.00"),
    ("7", "buy", "usdjpy", 60, "300.00"),
    ("8", "sell", "usdjpy", 900, "-300.00"),
    ("9", "sell", "btcusd", None, "-40.00"),
    ("10", "buy", "audusd", 300, "5.00"),
    ("11", "balance", "", 0, "500.00"),
    ("12", "buy limit", "audusd", 5, "0.00"),
    ("13", "buy", "audusd", 10, "999.00"),
]

OPEN = datetime(2026, 3, 2, 10, 0, 0)


def _fmt(ts):
    return ts.strftime("%Y.%m.%d %H:%M:%S")


def mt4_html(rows, cent_symbol=None):
    def tr(cells, tag="td"):
        return "<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in cells) + "</tr>"

    out = ["<html><body><table>", "<tr><td colspan=14>Account: 1</td></tr>", "<tr><td colspan=14>Closed</td></tr>",
           tr(MT4_HEADER)]
    for ticket, side, item, hold, profit in rows:
        close = "bad-time" if hold is None else _fmt(OPEN + timedelta(seconds=hold))
        if cent_symbol and item == "audusd":
            item = cent_symbol
        out.append(tr([ticket, _fmt(OPEN), side, "1.00", item, "1.1", "0", "0", close, "1.2", "0", "0", "0", profit]))
    out.append(tr([""] * 10 + ["Closed P/L:", "", "", "1 000.00"]))
    out.append(tr(["14", _fmt(OPEN), "buy", "1.00", "audusd", "1", "0", "0", _fmt(OPEN), "1", "0", "0", "0", "999.00"]))
    out.append("</table><table><tr><td>Later table</td></tr></table></body></html>")
    return "\n".join(out).encode("utf-8")


def files_df(spark, items):
    return spark.createDataFrame(items, schemas.STATEMENT_FILES)


MT5_HEADER = ["Time", "Position", "Symbol", "Type", "Volume", "Price", "S / L", "T / P", "Time", "Price",
              "Commission", "Swap", "Profit"]


def mt5_cells(i, symbol, side, hold, profit):
    close = "bad-time" if hold is None else _fmt(OPEN + timedelta(seconds=hold))
    return [_fmt(OPEN), str(100 + i), symbol, side] + [""] * 8 + ["1.00", "1.1", "", "", close, "1.2", "0.00", "0.00", profit]


MT5_TRADES = [("EURUSD", "buy", 30, "250.00"), ("EURUSD", "sell", 600, "-50.00"), ("XAUUSD.cent", "buy", 10, "5.00"),
              ("BTCUSD", "sell", None, "-40.00"), ("GBPUSD", "buy", 3000, "1 200.00")]
PREAMBLE = ["Trade History Report", "Account: 2", "Company: Example", "Date: 2026.05.03", "", "", "", "Positions"]


def mt5_html():
    out = ["<html><body><table>"] + [f"<tr><th colspan=13>{p}</th></tr>" for p in PREAMBLE]
    out.append("<tr>" + "".join(f"<td>{h}</td>" for h in MT5_HEADER) + "</tr>")
    for i, t in enumerate(MT5_TRADES):
        cells = mt5_cells(i, *t)
        out.append("<tr>" + "".join(f"<td>{c}</td>" for c in cells[:4]) + "<td class=hidden colspan=8></td>"
                   + "".join(f"<td>{c}</td>" for c in cells[12:]) + "</tr>")
    out += ["<tr><td></td></tr>", "<tr><td>Orders</td></tr>", "<tr><td>later</td></tr>", "</table></body></html>"]
    return "".join(out).encode("utf-8")


def mt5_csv():
    lines = PREAMBLE + [",".join(MT5_HEADER)] + [",".join(mt5_cells(i, *t)) for i, t in enumerate(MT5_TRADES)]
    lines += ["", "Orders", "Open Time,Order", ""]
    return "\r\n".join(lines).encode("utf-8")


def _xlsx(rows):
    """A minimal one-sheet workbook with inline strings and numbers."""
    def cell(ref, v):
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'
    body = ""
    for i, row in enumerate(rows, start=1):
        body += f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row) if v != "") + "</row>"
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f"<sheetData>{body}</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


REPORT = [["SID", "Login", "Group", "Volume - Lots", "Net Profit", "Deposit"],
          ["mt4_live1", 5000001, "STD-HD", 12.5, -3.1, 1],
          ["", 5000002, "VIP", 0.1, 40, 2],
          ["mt5_live3", 5000003, "RAW", 812.4, 15321.75, 3]]


def test_date_window_is_half_open(spark):
    from tradesight.functions.columns import in_date_window

    df = spark.createDataFrame([(datetime(2026, 3, 9, 0, 0),), (datetime(2026, 3, 9, 23, 59),), (datetime(2026, 3, 10),)],
                               "t timestamp_ntz")
    got = df.where(in_date_window(F.col("t"), date(2026, 3, 9), date(2026, 3, 10))).count()
    assert got == 2
