"""Scalar column expressions.

All of them are JVM-side built-ins, so they stay inside whole-stage code
generation; the one exception is Unicode normalisation, which Spark lacks and
which runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, exactly as given; null when either part is null."""
    return F.concat(forename, F.lit(" "), surname)


def race_start_timestamp(date: Column, time: Column) -> Column:
    """A race's start as a UTC timestamp from its DATE and its 'HH:mm:ss' text.

    Null when either part is null or the time is not a valid clock time
    (such as the null marker or 'TBC'); a bad time never fails the job and never
    defaults to midnight.
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time, F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xx"))


def position_score(position: Column) -> Column:
    """Score of a top-ten finish: first place scores 10, tenth scores 1."""
    return (F.lit(11) - position).cast("int")


def lineage_columns(data_source: str, file_date: str,
                    loaded_at: datetime | None = None) -> dict[str, Column]:
    """The three audit columns every processed row carries, in order.

    ``loaded_at`` pins the load time (for reproducible runs); by default the
    query's current timestamp is used.
    """
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return {
        "data_source": F.lit(data_source).cast("string"),
        "file_date": F.lit(file_date).cast("string"),
        "ingestion_date": stamp,
    }


@F.pandas_udf(T.StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def name_key(forename: Column, surname: Column) -> Column:
    """Matching key of a person's name, blind to case, blanks and Unicode form.

    NFC-normalised, trimmed, runs of white space collapsed to one space and
    lower-cased; null when either part is null.
    """
    joined = full_name(forename, surname)
    collapsed = F.regexp_replace(_nfc(joined), r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))


def null_field_names(fields: Sequence[tuple[str, Column]], sep: str = ",") -> Column:
    """Names of the given fields that are null, in the given order, joined by ``sep``;
    null when none is."""
    names = F.concat_ws(sep, *[F.when(c.isNull(), F.lit(n)) for n, c in fields])
    return F.when(names == "", F.lit(None).cast("string")).otherwise(names)
