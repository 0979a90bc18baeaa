"""Loading CSV feeds into typed tables, setting aside rows that cannot be read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vantage.session import new_work_dir

CORRUPT = "_corrupt_record"

# How the feeds write dates, timestamps and flags.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
TRUE_TOKENS = ("1", "true", "True", "TRUE")
# A quoted empty field is read as this private-use character and turned back
# into the empty string, because the reader would otherwise treat it like an
# unquoted empty field, which means NULL.
EMPTY_MARK = "\ue000"
FALSE_TOKENS = ("0", "false", "False", "FALSE")


@dataclass
class LoadResult:
    """The readable rows with their declared types, and the quarantined ones."""

    rows: DataFrame
    quarantine: DataFrame


_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def _parsed_lines(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The fields of every line below the header, with the line as delivered and its file."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("_file"))
    lines = lines.filter(F.trim("value") != "")
    header = lines.first()
    if header:
        lines = lines.filter(F.col("value") != header["value"])
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    fields = F.from_csv("value", ddl, _OPTIONS).alias("fields")
    return lines.select(F.col("value").alias("_line"), "_file", fields).select("fields.*", "_line", "_file")


def _parsed_records(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The same for records that may span lines; the text is kept only of those that do not parse."""
    records = spark.read.schema(schema).options(**_OPTIONS, header=True, multiLine=True).csv(paths)
    return records.select("*", F.col(CORRUPT).alias("_line"), F.col("_metadata.file_path").alias("_file"))


def read_csv_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    required: Sequence[str] = (),
    flag_columns: Sequence[str] = (),
    unique: Sequence[str] = (),
    multiline: bool = False,
    parsed_path: str | None = None,
) -> LoadResult:
    """Reads CSV files with a header into ``schema``, quarantining bad rows.

    An unquoted empty field is NULL, a quoted one is the empty string, and
    doubled quotes inside quoted text are one quote; text is kept exactly.
    ``flag_columns`` are boolean columns written as ``1``/``0`` (or
    ``true``/``false``).  A row goes to the quarantine, with its file, its line
    and a reason, when it has the wrong number of fields or a value that does
    not parse, when a ``required`` column is NULL, or when its ``unique`` key
    is shared with another row, readable or not; ``parsed`` keeps whatever
    fields of it did parse.  All files start with the same header line.

    ``multiline`` allows line breaks inside quoted text, at the cost of one
    task per file; the line is then kept only for rows that do not parse.

    With ``parsed_path`` the files are parsed once, and the parsed rows stored there (repeated keys
    beside them); else they are parsed again for each use of the result.
    """
    flags = set(flag_columns)
    raw_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in flags else f.dataType) for f in schema.fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    paths = [path] if isinstance(path, str) else list(path)
    raw = (_parsed_records if multiline else _parsed_lines)(spark, paths, raw_schema)

    # Spark refuses queries over raw CSV that keep only the corrupt-record
    # column (a count of the quarantine would), so the test also reads the
    # first parsed field; the extra term is always true.
    keeps_a_field = F.length(F.concat_ws("", F.col(schema.fields[0].name).cast("string"))) >= 0
    reasons: list[Column] = [
        F.when(F.col(CORRUPT).isNotNull() & keeps_a_field, F.lit("malformed: wrong field count or unparseable value"))
    ]
    typed_cols = []
    for field in schema.fields:
        if field.name in flags:
            text = F.col(field.name)
            parsed = F.when(text.isin(*TRUE_TOKENS), F.lit(True)).when(text.isin(*FALSE_TOKENS), F.lit(False))
            reasons.append(
                F.when(text.isNotNull() & parsed.isNull(), F.lit(f"unparseable flag in {field.name}"))
            )
            typed_cols.append(parsed.alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            text = F.col(field.name)
            typed_cols.append(F.when(text == EMPTY_MARK, F.lit("")).otherwise(text).alias(field.name))
        else:
            typed_cols.append(F.col(field.name))
    for name in required:
        reasons.append(F.when(F.col(name).isNull(), F.lit(f"missing {name}")))
    checked = raw.select(*typed_cols, "_line", "_file", F.coalesce(*reasons).alias("_reason"))
    if parsed_path:
        checked.write.parquet(parsed_path)
        checked = spark.read.schema(checked.schema).parquet(parsed_path)

    if unique:
        keys = list(unique)
        repeated = (
            checked.dropna(subset=keys)
            .groupBy(*keys)
            .count()
            .filter(F.col("count") > 1)
            .select(*keys, F.lit(True).alias("_repeated"))
        )
        if parsed_path:
            # Spark then knows how few these are before it plans the join, and needn't shuffle all rows for it.
            repeated.write.parquet(f"{parsed_path}-repeated")
            repeated = spark.read.schema(repeated.schema).parquet(f"{parsed_path}-repeated")
        checked = checked.join(repeated, on=keys, how="left").withColumn(
            "_reason",
            F.coalesce(
                F.col("_reason"),
                F.when(F.col("_repeated"), F.lit(f"{', '.join(keys)} appears more than once")),
            ),
        )

    rows = checked.filter(F.col("_reason").isNull()).select(*[f.name for f in schema.fields])
    quarantine = checked.filter(F.col("_reason").isNotNull()).select(
        F.col("_file").alias("file"),
        F.col("_line").alias("line"),
        F.col("_reason").alias("reason"),
        F.struct(*[f.name for f in schema.fields]).alias("parsed"),
    )
    return LoadResult(rows=rows, quarantine=quarantine)


def load_csv_table(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    table_path: str,
    quarantine_path: str,
    required: Sequence[str] = (),
    flag_columns: Sequence[str] = (),
    unique: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Reads a CSV feed, writes the typed rows and the quarantine as Parquet, returns the typed table."""
    parsed = new_work_dir(spark, "csv-rows")
    result = read_csv_typed(spark, path, schema, required, flag_columns, unique, multiline, parsed)
    result.rows.write.mode("errorifexists").parquet(table_path)
    result.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.schema(schema).parquet(table_path)
