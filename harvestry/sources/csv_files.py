"""CSV reader and writer for data interchange, with lossless round-tripping of text."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from harvestry.functions.parsing import parse_field
from harvestry.functions.text import decode_latin_1_as_utf8
from harvestry.operators.checks import DataQualityError
from harvestry.schemas import STRING, string_schema
from harvestry.sources.delimited import (
    QUOTING_OPTIONS,
    STANDARD_CSV,
    Layout,
    ends_in_quotes,
    spark_separator,
)


def write_csv(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write CSV part files, each with a header. Fails if ``path`` exists, unless ``replace`` is set."""
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).options(header=True, quoteAll=True, **QUOTING_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    layout: Layout = STANDARD_CSV,
    *,
    lenient: Collection[str] = (),
    trusted: bool = False,
) -> DataFrame:
    """Read CSV files that may contain multiline quoted fields, mapping columns by position.

    A malformed record fails the read, except that unparseable values in the ``lenient`` columns
    become null. Each invalid UTF-8 sequence is replaced with ``?``. Quoting and encoding are
    validated in a separate pass; set ``trusted`` to skip it for files written by ``write_csv``.

    Each file is read by one task, so large sources should be split into many files or, if no record
    spans lines, read with ``parse_lines``.
    """
    if layout.header_lines > 1:
        raise ValueError(
            "files whose records may span lines can have one header line at most"
        )
    is_utf8 = trusted or _check_quoting_and_encoding(spark, path, layout.delimiter)
    # Latin-1 preserves every byte, so invalid bytes can be distinguished from a literal U+FFFD.
    encoding = "utf-8" if is_utf8 else "iso-8859-1"
    reader = spark.read.schema(string_schema(schema.names)).options(
        sep=spark_separator(layout.delimiter).encode().decode(encoding),
        header=layout.header_lines == 1,
        encoding=encoding,
        multiLine=True,
        mode="FAILFAST",
        **QUOTING_OPTIONS,
    )

    def parse_column(field: StructField) -> Column:
        text = F.coalesce(F.col(field.name), F.lit(""))
        if not is_utf8:
            text = decode_latin_1_as_utf8(text)
        value = parse_field(
            text, field.dataType, layout.date_format, layout.time_format
        )
        if field.name in lenient or field.dataType == STRING:
            return value
        parse_error = F.raise_error(
            F.concat(F.lit(f"column {field.name} can't hold "), text)
        )
        return F.coalesce(value, F.when(text != "", parse_error))

    return reader.csv(path).select(
        *(parse_column(field).alias(field.name) for field in schema)
    )


def _check_quoting_and_encoding(spark: SparkSession, path: str, delimiter: str) -> bool:
    """Raise if a quoted field is not closed properly; return whether the input is valid UTF-8.

    Each line is evaluated for both start states: outside and inside quotes. A line preserves, toggles
    or resets the state, so its end state follows from the last reset and the parity of later toggles.
    """
    line = F.col("value")
    outside = F.col("outside")
    inside = F.col("inside")
    candidates = spark.read.text(path).filter(
        line.contains('"') | ~F.is_valid_utf8(line)
    )
    transitions = candidates.select(
        "_metadata.file_path",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.is_valid_utf8(line).alias("is_utf8"),
        ends_in_quotes(line, delimiter).alias("outside"),
        ends_in_quotes(F.concat(F.lit('"'), line), delimiter).alias("inside"),
    )
    file_window = Window.partitionBy("file_path").orderBy("place")
    reset_state = F.when(
        F.coalesce(outside == inside, F.lit(True)), F.coalesce(outside, inside)
    )
    toggle_parity = F.count_if(outside & ~inside).over(file_window) % 2 == 1
    last_reset = F.last(reset_state != F.col("flipped"), ignorenulls=True).over(
        file_window
    )
    was_open = F.lag("is_open", default=False).over(file_window)
    has_misplaced_quote = F.when(was_open, inside).otherwise(outside).isNull()
    has_unclosed_quote = F.col("is_open") & F.lead("place").over(file_window).isNull()
    bad_file, is_utf8 = (
        transitions.withColumn("flipped", toggle_parity)
        .withColumn("is_open", F.coalesce(last_reset, F.lit(False)) != F.col("flipped"))
        .withColumn(
            "bad_file",
            F.when(has_misplaced_quote | has_unclosed_quote, F.col("file_path")),
        )
        .agg(F.min("bad_file"), F.every("is_utf8"))
        .first()
    )
    if bad_file:
        raise DataQualityError(f"a quoted field doesn't close at its end in {bad_file}")
    return is_utf8 is not False
