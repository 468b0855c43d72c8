"""Scanning raw export files (CSV and JSON bodies) into typed alert records.

Export files arrive as one row per file with the whole body as text.  Files are
independent, so the scan is a ``mapInPandas`` over the file table: Spark spreads
files over tasks and each task parses its bodies with the standard-library CSV
(RFC 4180) and JSON parsers.  Records come out with the raw-log columns, file
lineage (file_path, record_no) and the list of columns the file names, which the
ingestion job needs for its header check and the optional-column defaults.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagewatch import schema as S

RECORD_COLUMNS = [name for name, _ in S.EXPORT_RECORD_COLUMNS]
SCAN_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in S.EXPORT_RECORD_COLUMNS]
    + [T.StructField("file_columns", T.ArrayType(T.StringType()))]
)
SCAN_COLUMNS = [f.name for f in SCAN_SCHEMA.fields]
OUTPUT_COLUMNS = ["file_path", "record_no"] + RECORD_COLUMNS


#: Records that a task hands on at once, however many a file holds.
BATCH_RECORDS = 10_000


def _make_parser():
    """Self-contained per-partition parser (shipped to Python workers by value)."""
    import csv
    import io
    import json
    import re
    from decimal import Decimal

    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,9})?\Z")
    int_text = re.compile(r"[+-]?[0-9]+\Z")
    long_cols = {"enrichment_actions"}
    int_cols = {"ai_accepted", "context_switch_count"}
    bool_cols = {"escalation_flag"}
    columns = RECORD_COLUMNS

    def fits(text, bits):
        """The whole part of a number, or null if it is none or has no room in its column."""
        if not number.match(text):
            return None
        value = Decimal(text)
        if value.adjusted() < 0:
            return 0
        if value.adjusted() > 19:
            return None
        value = int(value)
        return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None

    def csv_value(name, text):
        if text is None or text == "":
            return None
        if name in long_cols:
            return fits(text.strip(), 64)
        if name in int_cols:
            return fits(text.strip(), 32) if int_text.match(text.strip()) else None
        if name in bool_cols:
            low = text.strip().lower()
            return True if low == "true" else False if low == "false" else None
        return text

    class Number(str):
        """A JSON number as it is written."""

    def plain(value):
        """A value with its numbers as Python's own, to write it as JSON again."""
        if isinstance(value, Number):
            return float(value) if set(value) & set(".eE") else int(value[:4000])
        if isinstance(value, list):
            return [plain(x) for x in value]
        return {k: plain(x) for k, x in value.items()} if isinstance(value, dict) else value

    def whole(text):
        """Text as it can be stored: half of a surrogate pair stands for no character."""
        return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    def json_value(name, value):
        if name in long_cols or name in int_cols:
            return fits(value, 64 if name in long_cols else 32) if isinstance(value, Number) else None
        if name in bool_cols:
            return value if isinstance(value, bool) else None
        if value is None:
            return None
        return whole(str(value) if isinstance(value, str) else json.dumps(plain(value), ensure_ascii=False))

    def no_number(text):
        raise ValueError(f"{text} is no JSON")

    def read_csv(body):
        reader = csv.reader(io.StringIO(body, newline=""))
        header = next(reader, [])
        return header, ([csv_value(c, rec.get(c)) for c in columns] for rec in (dict(zip(header, fields)) for fields in reader))

    def read_json(body):
        """Columns are null if the body isn't an array of objects."""
        try:
            data = json.loads(body, parse_int=Number, parse_float=Number, parse_constant=no_number)
        except (ValueError, RecursionError):
            return None, []
        if not isinstance(data, list) or not all(isinstance(rec, dict) for rec in data):
            return None, []
        named = list(dict.fromkeys(whole(k) for rec in data for k in rec))
        return named, ([json_value(c, rec.get(c)) for c in columns] for rec in data)

    def frame(rows):
        out = pd.DataFrame(rows, columns=SCAN_COLUMNS, dtype=object)  # as floats, long integers would lose digits
        kinds = {"enrichment_actions": "Int64", "escalation_flag": "boolean"}
        return out.astype(kinds | dict.fromkeys(("ai_accepted", "context_switch_count", "record_no"), "Int32"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)  # notes may be longer than the reader's default limit
        for pdf in batches:
            out = []
            for path, ext, body in zip(pdf["file_path"], pdf["file_extension"], pdf["body"]):
                kind = (ext or "").lower()
                named, records = read_csv(body or "") if kind == "csv" else read_json(body or "[]")
                out.append([path, kind, 0, *[None] * len(columns), named])
                for no, values in enumerate(records, start=1):
                    out.append([path, kind, no, *values, named])
                    if len(out) >= BATCH_RECORDS:
                        yield frame(out)
                        out = []
            yield frame(out)

    return run


def scan_files(files: DataFrame) -> DataFrame:
    """All CSV and JSON records with lineage and the columns each file names.

    Record 0 stands for the file itself, so files without records show up too; its
    ``file_columns`` is null if the body couldn't be read.
    """
    supported = files.where(F.lower("file_extension").isin("csv", "json")).select(
        "file_path", "file_extension", "body"
    )
    return supported.mapInPandas(_make_parser(), SCAN_SCHEMA)


def scan_exports(files: DataFrame) -> DataFrame:
    """The records alone."""
    return scan_files(files).where(F.col("record_no") > 0)


def scan_csv_exports(files: DataFrame) -> DataFrame:
    return scan_exports(files).where(F.col("file_format") == "csv").select(*OUTPUT_COLUMNS)


def scan_json_exports(files: DataFrame) -> DataFrame:
    return scan_exports(files).where(F.col("file_format") == "json").select(*OUTPUT_COLUMNS)


def union_exports(files: DataFrame) -> DataFrame:
    """Records of every supported file, columns aligned by name whatever the file's order."""
    return scan_exports(files).select(*OUTPUT_COLUMNS)


def optional_defaults(files: DataFrame) -> DataFrame:
    """Optional columns with their defaults where a file lacks the column entirely."""
    recs = scan_exports(files)
    cols = []
    for name, default in S.OPTIONAL_DEFAULTS.items():
        present = F.array_contains("file_columns", name)
        dtype = dict(S.EXPORT_RECORD_COLUMNS)[name]
        cols.append(F.when(present, F.col(name)).otherwise(F.lit(default).cast(dtype)).alias(name))
    return recs.select("file_path", "record_no", *cols)


def _unreadable():
    """Whether a file's body can't be read as its format (shipped to Python workers by value)."""
    import csv
    import io
    import json

    def no_number(text):
        raise ValueError(f"{text} isn't JSON")

    def broken_json(body):
        try:
            data = json.loads(body, parse_int=str, parse_float=str, parse_constant=no_number)
        except (ValueError, RecursionError):
            return True
        return not isinstance(data, list) or not all(isinstance(x, dict) for x in data)

    def broken_csv(body):
        if not body.strip():
            return True
        # a line of its own after the body is read as such unless a quoted field is still open
        records = csv.reader(io.StringIO(body + "\nend", newline=""))
        record = header = next(records)
        for record in records:
            if len(record) > max(len(header), 1):
                return True
        return record is header or record != ["end"]

    @F.pandas_udf(T.BooleanType())
    def unreadable(kinds: pd.Series, bodies: pd.Series) -> pd.Series:
        csv.field_size_limit(2**31 - 1)
        check = {"csv": broken_csv, "json": broken_json}
        return pd.Series([kind in check and check[kind](body or "") for kind, body in zip(kinds, bodies)], dtype="bool")

    return unreadable


def parse_failures(files: DataFrame) -> DataFrame:
    """Files that can't be read at all: of an unsupported format, or with a broken body.

    A CSV body is broken if it is blank, ends inside a quoted field or has a record longer
    than its header; a JSON body if it isn't one array of objects.
    """
    kind = F.lower("file_extension")
    reason = F.when(~kind.isin("csv", "json"), "unsupported").when(_unreadable()(kind, F.col("body")), "unparseable")
    return files.select("file_path", "exported_at", reason.alias("reason")).where("reason IS NOT NULL")


def file_name(path_col):
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def latest_export(files: DataFrame) -> DataFrame:
    """Records of the newest CSV export: the greatest matching file name (then path)."""
    name = file_name(F.col("file_path"))
    candidates = files.where(name.rlike(r"^analyst_logs_.*\.csv$")).select(
        F.struct(name.alias("n"), F.col("file_path").alias("p")).alias("k")
    )
    chosen = candidates.agg(F.max("k").alias("k")).select(F.col("k.p").alias("file_path"))
    pick = files.join(F.broadcast(chosen), "file_path", "left_semi")  # one-row side
    return scan_csv_exports(pick)
