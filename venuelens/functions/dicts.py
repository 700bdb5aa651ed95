"""Column functions for the Python-style dict text found in business attributes.

Values such as ``{'garage': False, 'lot': None}`` are rewritten into JSON text and
parsed with ``from_json`` against a declared struct, all as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.functions.text import ColumnOrName, _col


def dict_text_to_json(c: ColumnOrName) -> Column:
    """Rewrite dict text as JSON the way ingest does.

    Single quotes become double quotes, ``True``/``False`` become quoted strings and
    ``None`` becomes ``"False"``.  A ``u'`` key prefix is left in place, which makes
    that text invalid JSON, so its flags parse as null.
    """
    quoted = F.translate(_col(c), "'", '"')
    booleans = F.regexp_replace(quoted, "True|False", '"$0"')
    return F.replace(booleans, F.lit("None"), F.lit('"False"'))


def parse_flags(json_text: ColumnOrName, keys: list[str]) -> Column:
    """Struct of string flags for the declared keys; unknown keys are ignored,
    missing keys and malformed text give nulls."""
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in keys])
    return F.from_json(_col(json_text), schema)


# A Python-style dict with quoted (optionally u-prefixed) keys and True/False/None values.
_DICT_SHAPE = r"^\{\s*(u?'[^']*'\s*:\s*(True|False|None)\s*(,\s*u?'[^']*'\s*:\s*(True|False|None)\s*)*)?\}\z"


def dict_entries(c: ColumnOrName) -> Column:
    """Array of (key, flag) structs of a Python-style dict text.

    Keys keep their case and lose a ``u`` prefix; values become 'True', 'False' or
    null for None.  ``{}``, ``None``, null and text that is not such a dict give an
    empty array.
    """
    text = F.trim(_col(c))
    pairs = F.regexp_extract_all(text, F.lit(r"u?'([^']*)'\s*:\s*(True|False|None)"), F.lit(0))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.regexp_extract(p, r"^u?'([^']*)'", 1).alias("key"),
            F.nullif(F.regexp_extract(p, r"(True|False|None)\z", 1), F.lit("None")).alias("flag"),
        ),
    )
    return F.when(text.rlike(_DICT_SHAPE), entries).otherwise(
        F.array().cast("array<struct<key:string,flag:string>>"))
