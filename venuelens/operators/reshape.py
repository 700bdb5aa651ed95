"""Table reshaping operators: flattening structs, filling nulls, expanding dict
columns and exploding delimited lists.

Each is a single projection (or a projection plus ``explode``), so a chain of them
stays one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.functions.dicts import dict_text_to_json, parse_flags
from venuelens.functions.text import split_items


def flatten_struct(struct: str, fields: list[str], prefix: str = "") -> list[Column]:
    """Columns lifting ``struct.field`` to top level as ``prefix + field``.

    A null struct gives null in every lifted column.
    """
    return [F.col(struct).getField(f).alias(prefix + f) for f in fields]


def fill_strings(df: DataFrame, value: str = "0") -> DataFrame:
    """Replace null with ``value`` in every top-level string column; numbers stay null."""
    return df.fillna(value, subset=[f.name for f in df.schema.fields
                                    if isinstance(f.dataType, T.StringType)])


def expand_dict_columns(df: DataFrame, dict_keys: dict[str, list[str]]) -> DataFrame:
    """Replace each dict-text column by one ``<column>_<key>`` string column per key.

    The text is rewritten to JSON and parsed once per column; the new columns are
    appended at the end in the order of ``dict_keys``.  Keys that the text lacks,
    and text that does not parse, give null.
    """
    parsed = {c: parse_flags(dict_text_to_json(c), keys) for c, keys in dict_keys.items()}
    keep = [F.col(c) for c in df.columns if c not in dict_keys]
    staged = df.select(*keep, *[parsed[c].alias(c) for c in dict_keys])
    expanded = [F.col(c).getField(k).alias(f"{c}_{k}")
                for c, keys in dict_keys.items() for k in keys]
    return staged.select(*[F.col(c.name) for c in df.schema.fields if c.name not in dict_keys],
                         *expanded)


def explode_delimited(df: DataFrame, column: str, separator: str = ",",
                      keep: list[str] | None = None, alias: str | None = None) -> DataFrame:
    """One row per item of a delimited string column, each item trimmed of spaces.

    ``keep`` columns are carried along.  A null value gives no row; ``''`` gives
    one empty item; empty items from doubled or trailing separators are kept.
    """
    keep = keep or []
    return df.select(*keep, F.explode(split_items(column, separator)).alias(alias or column))
