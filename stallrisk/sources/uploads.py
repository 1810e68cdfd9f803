"""Uploaded registry CSV files, stored one physical line per row.

The files arrive as ``survey_uploads(file_id, file_name, ..., line_no, line)``
with raw bytes per line. Parsing stays distributed over lines:

1. per file, the encoding (UTF-8 when every line is valid UTF-8, else Latin-1)
   and, from the header line, the separator;
2. per line, the parity of its double quotes; a running parity (bucketed by
   line number, so no file is ordered in a single task) marks the lines that
   start a record, since a quoted field may hold a line break;
3. lines are grouped into records by their start line, split into fields
   outside quotes with a regular expression, and unquoted;
4. header names map to registry columns; records whose field count differs
   from the header's go to quarantine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import recipe
from ..functions.ranking import row_number_by_bucket, running_total_by_bucket
from ..functions.text import strip_ws
from ..session import cut_lineage
from .sinks import read_or_none

LINE_BLOCK = 4096  # lines per bucket of the running quote parity
INGESTED_COLUMNS = ["file_id", "line_no", "municipality_code", *recipe.UPLOAD_COLUMNS]


def is_csv(name: Column) -> Column:
    """CSV files are named ``*.csv`` in exactly that case."""
    return name.endswith(".csv")


def list_survey_files(uploads: DataFrame) -> DataFrame:
    """One row per file: name, municipality, upload time, CSV or not, lines, bytes and
    its position in (file_name, file_id) order."""
    per_file = uploads.groupBy("file_id").agg(
        F.any_value("file_name").alias("file_name"),
        F.any_value("municipality_code").alias("municipality_code"),
        F.any_value("uploaded_at").alias("uploaded_at"),
        F.count("*").alias("n_lines"),
        (F.sum(F.length("line")) + F.count("*") - 1).cast("long").alias("n_bytes"))
    order = ["file_name", "file_id"]
    # Ranges of names, numbered by their partition, so that no task orders all files.
    ranges = cut_lineage(per_file.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    return row_number_by_bucket(ranges, [], "_range", order, "position").select(
        "file_id", "file_name", "municipality_code", "uploaded_at",
        is_csv(F.col("file_name")).alias("is_csv"), "n_lines", "n_bytes", "position")


def _without_bom(line: Column, line_no: Column) -> Column:
    has_bom = (line_no == 1) & (F.hex(F.substring(line, 1, 3)) == "EFBBBF")
    return F.when(has_bom, F.expr("substring(line, 4)")).otherwise(line)


def _count_outside_quotes(text: Column, sep: str) -> Column:
    bare = F.regexp_replace(text, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit("")))


def detect_csv_dialect(uploads: DataFrame) -> DataFrame:
    """(file_id, encoding, has_bom, separator, header_fields) for every file."""
    per_file = uploads.groupBy("file_id").agg(
        F.bool_and(F.is_valid_utf8("line")).alias("_utf8"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"))
    header = F.expr("CASE WHEN hex(substring(_header, 1, 3)) = 'EFBBBF' "
                    "THEN substring(_header, 4) ELSE _header END")
    text = F.when(F.col("_utf8"), F.decode(header, "UTF-8")).otherwise(
        F.decode(header, "ISO-8859-1"))
    counts = [_count_outside_quotes(F.col("_text"), s) for s in recipe.SEPARATORS]
    best = F.greatest(*counts)
    sep = F.lit(recipe.SEPARATORS[-1])
    for s, c in reversed(list(zip(recipe.SEPARATORS, counts))):
        sep = F.when(c == best, F.lit(s)).otherwise(sep)
    return per_file.withColumn("_text", text).select(
        "file_id",
        F.when(F.col("_utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.coalesce(F.hex(F.substring("_header", 1, 3)) == "EFBBBF", F.lit(False)).alias("has_bom"),
        F.when(best > 0, sep).otherwise(F.lit(",")).alias("separator"),
        (best + 1).cast("int").alias("header_fields"))


def decoded_lines(uploads: DataFrame, dialect: DataFrame) -> DataFrame:
    """Lines as text in their file's encoding (BOM dropped), with the file's dialect."""
    lines = uploads.select("file_id", "line_no", "line")
    joined = lines.join(dialect.select("file_id", "encoding", "separator", "header_fields"),
                        "file_id")
    raw = _without_bom(F.col("line"), F.col("line_no"))
    text = F.when(F.col("encoding") == "UTF-8", F.decode(raw, "UTF-8")).otherwise(
        F.decode(raw, "ISO-8859-1"))
    return joined.select("file_id", "line_no", "separator", "header_fields", text.alias("text"))


def _ends_quoted(text: Column, separator: Column) -> Column:
    """Does a line that begins outside quotes end inside a quoted field? Only a quote at a
    field's start opens one."""
    found = None
    for sep in recipe.SEPARATORS:
        s = r"\t" if sep == "\t" else sep
        whole = f'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^{s}]*+|[^"{s}][^{s}]*+)?{s})*+'
        open_end = text.rlike(f'^{whole}"[^"]*+(?:""[^"]*+)*+$')
        found = F.when(separator == sep, open_end) if found is None else found.when(separator == sep, open_end)
    return F.coalesce(found, F.lit(False))


def _records(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records (file_id, line_no of the first line,
    separator, header_fields, text).

    A line keeps the state it begins in (outside or inside quotes), flips it, or fixes it
    whatever it was. The flips since the last fixing line give the state at each line's end,
    and a line that ends outside quotes ends its record.
    """
    outside = _ends_quoted(F.col("text"), F.col("separator"))
    inside = _ends_quoted(F.concat(F.lit('"'), F.col("text")), F.col("separator"))
    rows = lines.withColumn("_block", F.floor(F.col("line_no") / LINE_BLOCK)).withColumn(
        "_out", outside).withColumn("_in", inside)

    def running(df: DataFrame, value: Column, out: str, how: str = "sum") -> DataFrame:
        return running_total_by_bucket(df, ["file_id"], "_block", ["line_no"], value, out, how=how,
                                       bounded_buckets=False)

    rows = running(rows, (F.col("_out") & ~F.col("_in")).cast("long"), "_flips")
    fixed = F.when(F.col("_out") == F.col("_in"), F.struct("line_no", "_out", "_flips"))
    rows = running(rows, fixed, "_fix", "max")
    turned = (F.col("_flips") - F.coalesce("_fix._flips", F.lit(0))) % 2 == 1
    rows = rows.withColumn("_ends", (F.coalesce("_fix._out", F.lit(False)) == turned).cast("long"))
    rows = running(rows, F.col("_ends"), "_ended")
    grouped = rows.groupBy("file_id", (F.col("_ended") - F.col("_ends")).alias("_record")).agg(
        F.min("line_no").alias("line_no"), F.any_value("separator").alias("separator"),
        F.any_value("header_fields").alias("header_fields"),
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
    return grouped.select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), "separator", "header_fields",
        F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"))


def _field_pattern(sep: str) -> str:
    s = r"\t" if sep == "\t" else sep
    # Unrolled, possessive form: no backtracking and no recursion per character. A quoted
    # part that is not followed by the separator is read as plain text.
    return s + '("[^"]*+(?:""[^"]*+)*+"(?=' + s + '|$)|[^' + s + ']*+)'


def split_fields(text: Column, separator: Column) -> Column:
    """Fields of a record, split outside double quotes and unquoted."""
    raw = None
    for sep in recipe.SEPARATORS:
        # With a separator in front, every field is one match and none is empty.
        part = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(_field_pattern(sep)), 1)
        raw = F.when(separator == sep, part) if raw is None else raw.when(separator == sep, part)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = f.substr(F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(raw, unquote)


def parsed_records(uploads: DataFrame, csv_only: bool = True) -> DataFrame:
    """Every record of the (CSV) files with its fields: file_id, line_no, fields,
    n_fields, header_fields, text. Line 1 starts the header record."""
    if csv_only:
        uploads = uploads.where(is_csv(F.col("file_name")))
    dialect = detect_csv_dialect(uploads)
    recs = _records(decoded_lines(uploads, dialect))
    fields = split_fields(F.col("text"), F.col("separator"))
    return recs.select("file_id", "line_no", "header_fields", "text", fields.alias("fields"),
                       F.size(fields).alias("n_fields"))


def normalized_header_key(raw: Column) -> Column:
    return F.upper(strip_ws(raw))


def normalize_headers(uploads: DataFrame) -> DataFrame:
    """(file_id, ordinal, raw, normalized, column) for each header field of every file."""
    header = uploads.where(F.col("line_no") == 1)
    dialect = detect_csv_dialect(uploads)
    lines = decoded_lines(header, dialect)
    fields = split_fields(F.col("text"), F.col("separator"))
    exploded = lines.select("file_id", F.posexplode(fields).alias("_pos", "raw"))
    mapping = F.create_map(*[F.lit(x) for kv in recipe.HEADER_COLUMNS.items() for x in kv])
    return exploded.select(
        "file_id", (F.col("_pos") + 1).cast("int").alias("ordinal"), "raw",
        F.regexp_replace(normalized_header_key(F.col("raw")), " ", "_").alias("normalized"),
        F.element_at(mapping, normalized_header_key(F.col("raw"))).alias("column"))


def _header_positions(uploads: DataFrame) -> DataFrame:
    """Per file, a map registry column -> 1-based field position (first occurrence)."""
    heads = normalize_headers(uploads).where(F.col("column").isNotNull())
    first = heads.groupBy("file_id", "column").agg(F.min("ordinal").alias("ordinal"))
    return first.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "ordinal"))).alias("positions"))


def require_columns(uploads: DataFrame, required=recipe.TRAINING_COLUMNS) -> DataFrame:
    """Files whose header lacks required registry columns, with the missing names."""
    files = uploads.groupBy("file_id").agg(F.any_value("file_name").alias("file_name"))
    pos = _header_positions(uploads)
    want = F.array(*[F.lit(c) for c in required])
    missing = F.filter(want, lambda c: ~F.coalesce(F.map_contains_key(F.col("positions"), c),
                                                   F.lit(False)))
    return (files.join(pos, "file_id", "left")
            .select("file_id", "file_name", missing.alias("missing"))
            .where(F.size("missing") > 0))


def data_records(uploads: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Records with any text, without the header's."""
    recs = parsed_records(uploads) if records is None else records
    return recs.where((F.col("line_no") > 1) & (F.col("text") != ""))


def malformed_upload_records(uploads: DataFrame, records: DataFrame | None = None
                             ) -> DataFrame:
    """Records of CSV files whose field count differs from the header's.
    ``records`` may pass ``parsed_records(uploads)`` computed once elsewhere."""
    recs = data_records(uploads, records)
    return recs.where(F.col("n_fields") != F.col("header_fields")).select(
        "file_id", "line_no", "n_fields", F.col("header_fields").alias("expected"),
        F.col("text").alias("raw"))


def ingest_survey_files(uploads: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Registry rows (text as in the file, empty as null) from the CSV files'
    well-formed records. ``records`` may pass ``parsed_records(uploads)``."""
    csv = uploads.where(is_csv(F.col("file_name")))
    recs = data_records(csv, records).where(F.col("n_fields") == F.col("header_fields"))
    files = csv.groupBy("file_id").agg(F.any_value("municipality_code").alias("municipality_code"))
    pos = _header_positions(csv)
    joined = recs.join(pos, "file_id", "left").join(files, "file_id")

    def value(column: str) -> Column:
        idx = F.element_at(F.col("positions"), F.lit(column))
        return F.nullif(F.when(idx.isNotNull(), F.element_at(F.col("fields"), idx)), F.lit(""))

    return joined.select("file_id", "line_no", "municipality_code",
                         *[value(c).alias(c) for c in recipe.UPLOAD_COLUMNS])


def csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder's ``*.csv`` files (that case only) as uploads: file_id and
    file_name (both the file's name), municipality_code (null), line_no and line.

    Large files are read in parts by several tasks; lines are numbered by part and place.
    """
    # A lone carriage return belongs to its field, so only a line feed ends a line.
    files = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    if not files.inputFiles():
        raise FileNotFoundError(f"no .csv file in {folder}")
    lines = cut_lineage(files.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_place"), F.col("value").cast("binary").alias("line")))
    return row_number_by_bucket(lines, ["file_name"], "_part", ["_place"], "line_no", bounded_buckets=False).select(
        F.col("file_name").alias("file_id"), "file_name", F.lit(None).cast("long").alias("municipality_code"),
        F.col("line_no").cast("int").alias("line_no"), "line")


class UploadLoader:
    """Loads uploaded files into a registry-rows table and a quarantine table.

    Each load writes its own folder in both tables. A marker table, written last, lists the
    files loaded and their load; readers take only the loads named there, and files in it
    are skipped later. So each file is loaded at most once, also after a crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def loaded_files(self) -> DataFrame | None:
        return read_or_none(self.spark, f"{self.path}/loaded_files")

    def load(self, uploads: DataFrame) -> None:
        done = self.loaded_files()
        new = uploads if done is None else uploads.join(done, "file_id", "left_anti")
        files = cut_lineage(new.select("file_id").distinct())
        if done is not None and files.isEmpty():
            return
        # Parsed once into the shared checkpoint folder; rows and quarantine read it.
        records = cut_lineage(parsed_records(new))
        load = uuid.uuid4().hex[:12]
        ingest_survey_files(new, records).write.parquet(f"{self.path}/rows/{load}")
        malformed_upload_records(new, records).write.parquet(f"{self.path}/quarantine/{load}")
        files.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{self.path}/loaded_files")

    def _read(self, table: str) -> DataFrame:
        # An empty first load names no file, but its folder has the columns.
        loads = [r.load for r in self.loaded_files().select("load").distinct().collect()]
        return self.spark.read.parquet(*[f"{self.path}/{table}/{load}" for load in loads or ["*"]])

    def rows(self) -> DataFrame:
        return self._read("rows")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")
