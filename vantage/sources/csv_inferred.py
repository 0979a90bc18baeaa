"""Loading CSV files that come without a schema: all rows decide a column's type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.session import new_work_dir

#: Fields that stand for a missing value, besides the empty one. Case matters.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def load_csv_inferred(
    spark: SparkSession,
    path: str | Sequence[str],
    table_path: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Writes CSV files with a header as a typed Parquet table; returns a profile of its columns.

    The profile has a row per column: ``column_name``, ``position`` (from 1), ``data_type`` and
    ``missing_fraction``. A field is missing if it is empty or one of ``missing_tokens``, quoted or
    not. A column is bigint if all its other fields are 64-bit integers, else double if all are
    numbers, else string; without other fields it is double. Each task sums up what its rows
    allow, so a single late row can change a type, and no sample decides. Every record is
    kept, and text stays exactly as delivered.

    ``multiline`` allows line breaks inside quoted text, at the cost of one task per file.
    """
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": multiline, "inferSchema": False}
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    delivered = spark.read.options(**options, **spaces).csv(path if isinstance(path, str) else list(path))
    names = delivered.columns
    # Numbered names keep headers with dots or backquotes from being read as expressions.
    plain = [f"c{i}" for i in range(len(names))]
    texts = delivered.toDF(*plain)
    texts = texts.select(*[F.when((F.col(c) != "") & ~F.col(c).isin(*missing_tokens), F.col(c)).alias(c) for c in plain])
    parsed = new_work_dir(spark, "csv-texts")  # the files are parsed once
    texts.write.parquet(parsed)
    texts = spark.read.schema(texts.schema).parquet(parsed)

    fits = lambda c: F.rlike(c, F.lit(_INTEGER)) & F.col(c).try_cast("bigint").isNotNull()
    is_integer = lambda c: F.when(F.col(c).isNotNull(), fits(c))
    facts = texts.agg(
        F.count("*").alias("records"),
        *[F.count(c).alias(f"n_{c}") for c in plain],
        *[F.bool_and(is_integer(c)).alias(f"integer_{c}") for c in plain],
        *[F.bool_and(F.rlike(c, F.lit(_NUMBER))).alias(f"number_{c}") for c in plain],
    ).first()
    types = [
        "bigint" if facts[f"integer_{c}"] else "double" if facts[f"number_{c}"] or not facts[f"n_{c}"] else "string"
        for c in plain
    ]
    typed = texts.select(*[F.col(c).cast(t).alias(name) for c, t, name in zip(plain, types, names, strict=True)])
    typed.write.mode("errorifexists").parquet(table_path)

    records = facts["records"]
    missing = [(records - facts[f"n_{c}"]) / records if records else None for c in plain]
    profile = list(zip(names, range(1, len(names) + 1), types, missing, strict=True))
    return spark.createDataFrame(profile, "column_name string, position int, data_type string, missing_fraction double")
