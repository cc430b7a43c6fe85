"""CSV text as Spark columns, and strict typing of CSV cells.

Deliveries quote every value and leave a null as an empty, unquoted field, so a
null and an empty string stay distinct.  Lines are built with column
expressions (no Python) and cells are typed with a strict pattern check before a
``try_cast``, so a malformed cell becomes a reported failure, never an error and
never a silently different value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_INT = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def _text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, TIMESTAMP_TEXT)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def quoted_cell(col: Column, dtype: T.DataType) -> Column:
    """``"value"`` with inner quotes doubled; a null becomes an empty field."""
    text = _text(col, dtype)
    return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')),
                      F.lit(""))


def csv_line(schema: T.StructType) -> Column:
    """One CSV record (without line end) of the given columns, in schema order."""
    return F.concat_ws(",", *[quoted_cell(F.col(f.name), f.dataType) for f in schema.fields])


def csv_header(schema: T.StructType) -> str:
    return ",".join(f'"{f.name}"' for f in schema.fields)


def strict_cast(raw: Column, dtype: T.DataType) -> Column:
    """Type one CSV cell; null when the text is not exactly of the declared form.

    Integers are plain digits, numbers use ``.`` decimals, dates ``yyyy-MM-dd``,
    timestamps ``yyyy-MM-dd HH:mm:ss[.ffffff]``.  Impossible values (a 30th of
    February, hour 25, an int overflow) are null too.
    """
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return F.when(raw.rlike(_INT), raw.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(raw.rlike(_FLOAT), raw.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(_DATE), raw.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(raw.rlike(_TS), raw.try_cast(dtype))
    return raw.try_cast(dtype)
