"""Writers for reports and audience lists, and the matching readers.

Reports are stored as headerless tab-separated text, the layout downstream
tools read. Lines are built natively, since a CSV writer would quote or change
some values. As in warehouse text tables, a null is ``\\N``, and a backslash, tab,
line feed or carriage return inside a value is written as ``\\\\``, ``\\t``, ``\\n``
or ``\\r``, so every value comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

NULL_TEXT = "\\N"

EMPTY_FOLDER = "\\e"  # an empty value in a folder name, which can't be empty
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def escaped(value: Column) -> Column:
    """A value as text without backslashes, tabs or line breaks of its own."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    """The value that :func:`escaped` wrote: escapes are undone between the doubled backslashes."""

    def plain(part: Column) -> Column:
        for value, written in ESCAPES:
            part = F.replace(part, F.lit(written), F.lit(value))
        return part

    parts = F.transform(F.split(text, r"\\\\", -1), plain)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def _lines(df: DataFrame, columns: list[str]) -> Column:
    return F.concat_ws("\t", *[F.coalesce(escaped(F.col(c)), F.lit(NULL_TEXT)) for c in columns]).alias("value")


def sink_tsv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Headerless TSV, replacing earlier output at ``path`` by default."""
    df.select(_lines(df, df.columns)).write.mode(mode).text(path, compression=compression)


def sink_sorted_bzip2(df: DataFrame, path: str, keys: list, parts: int | None = None) -> None:
    """Globally ordered, bzip2-compressed TSV.

    A range shuffle puts each key range in one part and a per-part sort orders
    it, so reading the parts in name order gives the total order without a
    single-task sort. Without ``parts`` the number of parts follows the data
    (adaptive execution coalesces the range partitions), so a large report is
    compressed by many tasks and a small one lands in a few files.
    """
    ranged = df.repartitionByRange(parts, *keys) if parts else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    sink_tsv(ordered, path, compression="bzip2")


def scan_tsv(spark: SparkSession, path: str, schema: StructType | str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Read TSV written by :func:`sink_tsv` (plain or compressed part files).

    Only ``\\N`` is null; an empty field stays an empty string. ``partition_cols`` names schema columns that
    come from ``name=value`` folders rather than from the lines.
    """
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    parts = [f for f in st.fields if f.name in partition_cols]
    text_schema = StructType([StructField("value", StringType())] + [StructField(f.name, StringType()) for f in parts])
    lines = spark.read.schema(text_schema).text(path)
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(f for f in st.fields if f.name not in partition_cols):
        raw = F.get(fields, i)
        cols.append(F.when(raw != F.lit(NULL_TEXT), unescaped(raw)).cast(f.dataType).alias(f.name))
    for f in parts:
        value = F.when(F.col(f.name) == EMPTY_FOLDER, F.lit("")).otherwise(unescaped(F.col(f.name)))
        cols.append(value.cast(f.dataType).alias(f.name))
    return lines.select(*cols).select(*[f.name for f in st.fields])


def sink_partitioned_tsv(df: DataFrame, path: str, by: str, mode: str = "overwrite") -> None:
    """One folder per value of ``by`` (for example one user list per keyword)."""
    folder = F.when(F.col(by).cast("string") == "", F.lit(EMPTY_FOLDER)).otherwise(escaped(F.col(by)))
    df.select(_lines(df, [c for c in df.columns if c != by]), folder.alias(by)).write.mode(mode).partitionBy(by).text(path)


def sink_append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a running log table."""
    df.write.mode("append").parquet(path)
