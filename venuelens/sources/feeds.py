"""Reading the five raw feeds with declared schemas.

A feed folder holds ``businesses``, ``reviews``, ``checkins``, ``members`` and
``tip_lines``, each a Parquet file or folder of files (``<name>.parquet``), or
line-delimited JSON (``<name>.json``).  Schemas are always declared, so the
reader never spends a pass on inference and absent fields read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.schemas import FEED_SCHEMAS, TIP_RECORD

FEEDS = ("businesses", "reviews", "checkins", "members", "tip_lines")


def feed_path(folder: str, feed: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{feed}.{fmt}"


def read_feed(spark: SparkSession, folder: str, feed: str, fmt: str = "parquet",
              mode: str = "PERMISSIVE", infer_schema: bool = False,
              renames: dict[str, str] | None = None) -> DataFrame:
    """Read one raw feed with its declared schema.

    ``renames`` maps names of top-level fields in the delivery to the declared names.
    ``fmt='json'`` reads line-delimited JSON (``mode`` is the JSON reader's
    PERMISSIVE, DROPMALFORMED or FAILFAST; ``infer_schema`` infers the schema with
    an extra pass instead of declaring it); for ``tip_lines`` the JSON file's raw
    lines are kept as text with their line numbers, so that the tip parser applies
    the same rules to both formats.
    """
    renames = renames or {}
    delivered = {declared: name for name, declared in renames.items()}
    unknown = delivered.keys() - set(FEED_SCHEMAS[feed].names)
    if unknown:
        raise ValueError(f"{feed} has no field {', '.join(sorted(unknown))}")
    schema = T.StructType([T.StructField(delivered.get(f.name, f.name), f.dataType)
                           for f in FEED_SCHEMAS[feed]])
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(
            feed_path(folder, feed, fmt)).withColumnsRenamed(renames)
    if fmt == "json":
        path = feed_path(folder, feed, fmt)
        if feed == "tip_lines":
            return (spark.read.text(path, lineSep="\n")
                    .select((F.monotonically_increasing_id()).alias("line_no"),
                            F.col("value").alias("line")))
        reader = spark.read.option("mode", mode)
        if not infer_schema:
            reader = reader.schema(schema)
        return reader.json(path).withColumnsRenamed(renames)
    raise ValueError(f"unknown feed format {fmt!r}")


# Follows a line when the line is checked; a reader that stops early never sees it.
END_OF_LINE = "end of line"


def is_one_object(line: Column) -> Column:
    """Whether a line is one complete JSON object and nothing else.

    The JSON reader stops after the first complete value.  So the line is read as the first
    item of an array whose second and last item marks its end: text, a bracket or a second
    object after the first one hides the marker, moves it or makes the array invalid.
    """
    items = F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{END_OF_LINE}":"here"}}]')),
                        T.ArrayType(T.MapType(T.StringType(), T.StringType())),
                        {"allowSingleQuotes": "true"})
    ended = F.try_element_at(F.get(items, 1), F.lit(END_OF_LINE)) == "here"
    return F.coalesce((F.size(items) == 2) & F.get(items, 0).isNotNull() & ended, F.lit(False))


def parse_tip_lines(tip_lines: DataFrame) -> DataFrame:
    """Parse JSON tip lines against the declared tip record.

    Returns ``line_no``, ``line`` and the struct ``tip`` of every line.
    ``tip`` is null unless the line is one complete JSON object; a field of the wrong
    type (``"compliment_count": "1"``) is null while the rest of the line is still read.
    Single-quoted strings and keys are accepted.
    """
    tip = F.from_json("line", TIP_RECORD, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return tip_lines.select(
        "line_no", "line", F.when(is_one_object(F.col("line")), tip).alias("tip"))


def absent_fields(feed: DataFrame) -> list[str]:
    """Fields, nested ones as ``struct.field``, that no record of ``feed`` holds."""
    names = [f"{f.name}.{g.name}" if g else f.name for f in feed.schema.fields
             for g in (f.dataType.fields if isinstance(f.dataType, T.StructType) else [None])]
    held = feed.agg(*[F.count(F.col(n)).alias(str(i)) for i, n in enumerate(names)]).first()
    return [n for n, count in zip(names, held) if count == 0]


class FeedSet:
    """The five feeds of one delivery, read lazily with declared schemas.

    ``renames`` maps, by feed, field names of the delivery to the declared names:
    ``{"members": {"joined_at": "member_since"}}``.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 renames: dict[str, dict[str, str]] | None = None):
        self.spark, self.folder, self.fmt, self.renames = spark, folder, fmt, renames or {}
        self._cache: dict[str, DataFrame] = {}

    def feed(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.folder, name, self.fmt,
                                          renames=self.renames.get(name))
        return self._cache[name]

    @property
    def businesses(self) -> DataFrame:
        return self.feed("businesses")

    @property
    def reviews(self) -> DataFrame:
        return self.feed("reviews")

    @property
    def checkins(self) -> DataFrame:
        return self.feed("checkins")

    @property
    def members(self) -> DataFrame:
        return self.feed("members")

    @property
    def tip_lines(self) -> DataFrame:
        return self.feed("tip_lines")
