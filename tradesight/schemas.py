"""Fixed schemas of the back-office tables the jobs read.

Reading with a fixed schema keeps types stable across days (no inference) and
lets Parquet scans prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(18, 5)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRADE_LEDGER = _struct(
    ("ticket", T.LongType()),
    ("login", T.LongType()),
    ("open_time", TS),
    ("close_time", TS),
    ("ticket_time", T.LongType()),
    ("cmd", T.IntegerType()),
    ("symbol", T.StringType()),
    ("lots", MONEY),
    ("std_lots", MONEY),
    ("open_price", PRICE),
    ("close_price", PRICE),
    ("business_group", T.StringType()),
    ("profit_usd", MONEY),
    ("comment", T.StringType()),
    ("server", T.StringType()),
    ("synced_at", TS),
)

PLATFORM_USERS = _struct(
    ("login", T.LongType()),
    ("group_name", T.StringType()),
    ("enable", T.IntegerType()),
    ("leverage", T.IntegerType()),
    ("balance", MONEY),
    ("country", T.StringType()),
    ("regdate", TS),
)

PLATFORM_ORDERS = _struct(
    ("ticket", T.LongType()),
    ("login", T.LongType()),
    ("symbol", T.StringType()),
    ("cmd", T.IntegerType()),
    ("volume", T.LongType()),
    ("open_time", TS),
    ("close_time", TS),
    ("profit", MONEY),
    ("swaps", MONEY),
    ("commission", MONEY),
    ("comment", T.StringType()),
)


def _cash(id_column: str) -> T.StructType:
    return _struct(
        (id_column, T.LongType()),
        ("login", T.LongType()),
        ("account_type", T.IntegerType()),
        ("usd_amount", MONEY),
        ("currency", T.StringType()),
        ("method", T.StringType()),
        ("status", T.StringType()),
        ("created_time", TS),
        ("completion_time", TS),
    )


CASH_DEPOSITS = _cash("deposit_id")
CASH_WITHDRAWALS = _cash("withdrawal_id")

ATTACHMENT = _struct(("file_name", T.StringType()), ("content", T.BinaryType()))

REPORT_MAIL = _struct(
    ("message_id", T.LongType()),
    ("subject", T.StringType()),
    ("sender", T.StringType()),
    ("received_time", TS),
    ("attachments", T.ArrayType(ATTACHMENT, True)),
)

STATEMENT_FILES = _struct(("path", T.StringType()), ("content", T.BinaryType()))

PRICE_BARS = _struct(
    ("symbol", T.StringType()),
    ("bar_time", TS),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("tick_volume", T.LongType()),
)

SYMBOL_SPECS = _struct(
    ("symbol", T.StringType()),
    ("bar_symbol", T.StringType()),
    ("lot_value", MONEY),
)

TABLES = {
    "trade_ledger": TRADE_LEDGER,
    "platform_users": PLATFORM_USERS,
    "platform_orders": PLATFORM_ORDERS,
    "cash_deposits": CASH_DEPOSITS,
    "cash_withdrawals": CASH_WITHDRAWALS,
    "report_mail": REPORT_MAIL,
    "statement_files": STATEMENT_FILES,
    "price_bars": PRICE_BARS,
    "symbol_specs": SYMBOL_SPECS,
}

# Typed account-report lines, whether the report came as CSV or XLSX.
REPORT_LINES = _struct(
    ("report_date", T.DateType()),
    ("line_no", T.IntegerType()),
    ("sid", T.StringType()),
    ("login", T.LongType()),
    ("group_name", T.StringType()),
    ("lots", MONEY),
    ("net_profit", MONEY),
)
