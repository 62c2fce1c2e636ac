"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps column types
stable when an export changes, and lets the Parquet scan prune to the columns
and row groups a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(("member_id", _L), ("handle", _S), ("joined_at", _TS), ("country", _S)),
    "friendships": _schema(("user_id", _L), ("friend_id", _L), ("since", _TS), ("origin", _S)),
    "friend_suggestions": _schema(
        ("shown_id", _L), ("user_id", _L), ("candidate_id", _L), ("position", _I), ("shown_at", _TS)
    ),
    "shows": _schema(
        ("show_id", _L), ("title", _S), ("genre", _S), ("release_year", _I), ("episodes", _I)
    ),
    "viewings": _schema(
        ("view_id", _L), ("member_id", _L), ("show_id", _L), ("started_at", _TS),
        ("seconds", _I), ("device", _S),
    ),
    "watch_truth": _schema(("member_id", _L), ("show_id", _L), ("noted_at", _TS)),
    "key_stream": _schema(("file_name", _S), ("line_no", _L), ("raw", _S), ("arrived_at", _TS)),
    "experiments": _schema(
        ("experiment_id", _L), ("title", _S), ("n_arms", _I), ("threshold", _D), ("started_at", _TS)
    ),
    "arm_pulls": _schema(
        ("experiment_id", _L), ("strategy", _S), ("seq", _L), ("arm", _I), ("reward", _D),
        ("logged_at", _TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
