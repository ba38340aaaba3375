"""Delivered CSV feeds of readings.

Gateways deliver files of readings as CSV text with a header line.  The
files are dirty: bad times, numbers with units, decimal commas that add a
field, truncated lines.  The reader keeps every line and turns a field
that does not parse into null instead of failing.

Parsing rules (all JVM-side expressions, no Python):

* line 1 of each file is a header and is skipped whatever it says; empty
  lines are skipped;
* fields split at commas, except inside double quotes; enclosing quotes are
  removed and a doubled quote inside them stands for one quote;
* fields map by position to the ten reading columns; missing fields are
  null, extra fields ignored, empty fields null, text verbatim;
* integer columns take an optional sign and digits only (``72.0``, ``98%``
  and ``--`` give null); temperature takes a plain decimal number;
* the time must be ``YYYY-MM-DD hh:mm:ss``, or with ``T`` for the space,
  optionally with a fraction of a second, read as UTC.

The same line parser serves the ``feed_lines`` table (one row per line)
and folders of real files, which are read whole (a file is never split)
and cut into numbered lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.schemas import INTEGER_COLUMNS, READING_COLUMNS, READING_SCHEMA
from vitalwatch.session import configure

# One field: a quoted field that ends at a comma or the end of the line (where
# a line cut off inside quotes ends too), or
# any run of non-commas.  The lookbehind anchors every field just after a
# comma (or at the start), so empty fields are kept in place.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+(?:"(?=,|$)|$)|[^,]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"

EXPECTED_FIELDS = len(READING_COLUMNS)
NUMERIC_COLUMNS = ["timestamp", *INTEGER_COLUMNS[:2], "temperature", *INTEGER_COLUMNS[2:]]
PARSED_COLUMNS = ["source_file", "line_no", *READING_COLUMNS]


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        cut_off = f.rlike('^"(?:[^"]|"")*+$')
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        size = F.length(f) - F.when(cut_off, 1).otherwise(2)
        inner = F.regexp_replace(f.substr(F.lit(2), size), '""', '"')
        return F.when(quoted | cut_off, inner).otherwise(f)

    return F.transform(raw, unquote)


def _field(fields: Column, i: int) -> Column:
    return F.nullif(F.get(fields, i), F.lit(""))


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """A UTC time in the accepted shapes, else null (including impossible dates)."""
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(F.regexp_replace(text, "T", " ")))


_PARSERS = {
    "timestamp": parse_time,
    "heart_rate": parse_integer,
    "spo2": parse_integer,
    "temperature": parse_decimal,
    "bp_systolic": parse_integer,
    "bp_diastolic": parse_integer,
}


def typed_columns(fields: Column) -> list[Column]:
    """The ten reading columns from an array of fields."""
    out = []
    for i, name in enumerate(READING_COLUMNS):
        text = _field(fields, i)
        parser = _PARSERS.get(name)
        out.append((parser(text) if parser else text).alias(name))
    return out


def data_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Drop each file's header line and empty lines."""
    return lines.where((F.col(line_no) != 1) & (F.col(line) != ""))


def parse_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings from numbered lines: ``source_file``, ``line_no``, the ten columns, and those in ``keep``."""
    configure(lines.sparkSession)
    body = data_lines(lines, line).withColumn("_fields", split_fields(F.col(line)))
    return body.select("source_file", F.col("line_no").cast("int").alias("line_no"), *typed_columns(F.col("_fields")), *keep)


def problems(fields: Column) -> Column:
    """Why a line is bad, in a fixed order; empty when it is valid.

    ``field_count`` when it does not hold exactly ten fields, then each
    non-empty field that does not parse for its column, then
    ``timestamp_missing`` and ``patient_id_missing`` for empty or absent
    keys.  Text fields are never bad.
    """
    checks = [F.when(F.size(fields) != EXPECTED_FIELDS, F.lit("field_count"))]
    for name in NUMERIC_COLUMNS:
        i = READING_COLUMNS.index(name)
        text = _field(fields, i)
        checks.append(F.when(text.isNotNull() & _PARSERS[name](text).isNull(), F.lit(name)))
    checks.append(F.when(_field(fields, 0).isNull(), F.lit("timestamp_missing")))
    checks.append(F.when(_field(fields, 1).isNull(), F.lit("patient_id_missing")))
    return F.array_compact(F.array(*checks))


def validate_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per data line: ``source_file``, ``line_no``, ``valid``, ``problems``, ``line``."""
    configure(lines.sparkSession)
    body = data_lines(lines, line).withColumn("_problems", problems(split_fields(F.col(line))))
    return body.select(
        "source_file",
        F.col("line_no").cast("int").alias("line_no"),
        (F.size("_problems") == 0).alias("valid"),
        F.col("_problems").alias("problems"),
        F.col(line).alias("line"),
    )


def valid_readings(checked: DataFrame) -> DataFrame:
    """Typed rows of the lines that passed validation."""
    ok = checked.where("valid").withColumn("_fields", split_fields(F.col("line")))
    return ok.select("source_file", "line_no", *typed_columns(F.col("_fields")))


# --- folders of delivered files ------------------------------------------


def file_lines(files: DataFrame, base: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbered lines from whole-file text rows (``value``, ``source_file`` and the columns in ``keep``).

    A trailing line break does not make an extra line; ``\\r\\n`` breaks are
    accepted.
    """
    exploded = files.select(
        "source_file",
        *keep,
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)).alias("_pos", "line"),
    )
    return exploded.select("source_file", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", *keep)


def relative_name(path: Column, base: str) -> Column:
    """A file's name relative to the watched folder, e.g. ``gw00/batch_000000.csv``."""
    folder = base.rstrip("/").split("://")[-1]
    return F.regexp_replace(F.regexp_replace(path, "^[a-z]+:", ""), "^/*" + _escape(folder.lstrip("/")) + "/", "")


def source_name(path: Column, base: str) -> Column:
    """The delivered file's name: its ``source_file=`` folder, or its path under ``base``."""
    relative = relative_name(path, base)
    folder = F.regexp_extract(relative, "(?:^|/)source_file=([^/]+)/", 1)
    # The path of a file is encoded once more than the folder's name.
    named = F.url_decode(F.replace(F.replace(folder, F.lit("%25"), F.lit("%")), F.lit("+"), F.lit("%2B")))
    return F.when(folder != "", named).otherwise(relative)


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != "/" else c for c in text)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every CSV file under ``folder`` (batch)."""
    configure(spark)
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .withColumn("source_file", relative_name(F.col("_metadata.file_path"), folder))
    )
    return parse_lines(file_lines(files))


# --- exact CSV export and import of typed readings -----------------------

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Text may hold line breaks, so a file cannot be split and one task reads it whole.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_readings_csv(df: DataFrame, path: str, timestamp_format: str = CSV_TIME_FORMAT) -> None:
    """Write readings as CSV part files with a header, replacing ``path``.

    Spaces, commas, quotes and Unicode in text survive; a null is written
    as an empty field and an empty string as ``""``; times keep their
    fraction of a second with the default format.
    """
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("timestampFormat", timestamp_format)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_readings_csv(
    spark: SparkSession, path: str, timestamp_format: str = CSV_TIME_FORMAT, schema=READING_SCHEMA
) -> DataFrame:
    """Read CSV readings written by ``write_readings_csv`` with the fixed schema."""
    configure(spark)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
