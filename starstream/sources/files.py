"""File sources: JSON and CSV trees, staged loads, period slices and rejects.

Every reader takes a declared schema where the layout is known, so no read needs
an inference pass, and keeps the source file name where downstream logic
depends on file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starstream.functions.values import is_json_object


def scan_json(spark: SparkSession, path: str, schema: T.StructType,
              source_col: str | None = "source_file", multi_line: bool = False) -> DataFrame:
    """JSON under a (multi-level) glob with a declared schema, plus the file path."""
    df = spark.read.schema(schema).option("multiLine", multi_line).json(path)
    return df.withColumn(source_col, F.col("_metadata.file_path")) if source_col else df


def scan_json_inferred(spark: SparkSession, path: str, keep: list[str] | None = None) -> DataFrame:
    """JSON with inferred types (exploration only); optionally keep some fields."""
    df = spark.read.json(path)
    return df.select(*keep) if keep else df


def scan_json_tree(spark: SparkSession, root: str, schema: T.StructType,
                   multi_line: bool = False, source_col: str = "source_file") -> DataFrame:
    """Every ``*.json`` file at any depth below ``root``, one object per file or per line."""
    return (spark.read.schema(schema)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
            .option("multiLine", multi_line).json(root)
            .withColumn(source_col, F.col("_metadata.file_path")))


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, header: bool = True,
             check_header: bool = False) -> DataFrame:
    """CSV folder or glob bound by position to a declared schema; headers skipped.

    ``check_header`` makes the read fail when header names differ from the schema.
    """
    return (spark.read.schema(schema).option("header", header)
            .option("enforceSchema", not check_header)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .csv(path))


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header; every column is text."""
    return spark.read.option("header", True).csv(path)


def scan_csv_daily(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Daily CSV files of a folder as one table, with the file name kept so the
    daily order can be recovered (the name sorts by day)."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(folder).withColumn("file_name", F.col("_metadata.file_name"))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A written table read back from its root; partition columns are recovered.
    Give ``schema`` to keep text partition values such as ``001042`` as text."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def text_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Lines of all files below ``root``, or of some of them: ``source_file``, relative to ``root``, and ``raw_line``."""
    reader = spark.read.option("recursiveFileLookup", True)
    # This column holds addresses, in which other characters than letters and digits may be encoded.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return reader.text(root if paths is None else paths).select(
        relative_path(path, root).alias("source_file"), F.col("value").alias("raw_line"))


def relative_path(path: Column, root: str) -> Column:
    """The part of a file's path below ``root``, which may be given with or without a scheme."""
    folder = root.rstrip("/").split(":")[-1].lstrip("/") + "/"
    return F.substring(path, F.locate(folder, path) + len(folder), F.lit(1 << 30))


def stage_json_auto(lines: DataFrame, spec: T.StructType, strict: bool = False) -> DataFrame:
    """Stage JSON lines by matching their keys to the columns of ``spec``, in any case.

    ``lines`` has a column ``raw_line``; its other columns are kept.  Every line
    gives one row with the typed columns and ``reason``, ``column_name`` and
    ``value``.  A line that is not one complete JSON object gets the reason
    ``not_json``.  A value that doesn't fit its column becomes null, or with
    ``strict`` gives the line the reason ``bad_value`` with the first such column.
    ``raw_line`` is kept for rejected lines only.
    """
    fields = F.when(is_json_object("raw_line"), F.from_json("raw_line", "map<string,string>"))
    parsed = lines.withColumn("_fields", fields)

    def text_of(name: str) -> Column:
        same_name = F.filter(F.map_entries("_fields"), lambda entry: F.lower(entry["key"]) == name.lower())
        return F.coalesce(F.try_element_at("_fields", F.lit(name)), F.get(same_name, 0)["value"])

    parsed = parsed.select("*", F.struct(*[text_of(f.name).alias(f.name) for f in spec.fields]).alias("_texts"))
    texts = {f.name: F.col("_texts")[f.name] for f in spec.fields}
    typed = {f.name: texts[f.name].try_cast(f.dataType) for f in spec.fields}
    problem = F.when(F.col("_fields").isNull(), F.struct(
        F.lit("not_json").alias("reason"), F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value")))
    for name in typed if strict else []:
        problem = problem.when(texts[name].isNotNull() & typed[name].isNull(), F.struct(
            F.lit("bad_value").alias("reason"), F.lit(name).alias("column_name"), texts[name].alias("value")))
    kept = [c for c in lines.columns if c != "raw_line" and c not in typed]
    return parsed.select(*kept, *[value.alias(name) for name, value in typed.items()], "raw_line", problem.alias("_problem")).select(
        *kept, *typed, F.when(F.col("_problem").isNotNull(), F.col("raw_line")).alias("raw_line"), "_problem.*")


def stage_json_paths(spark: SparkSession, path: str, mapping: dict[str, str],
                     types: dict[str, str], epoch_millis: list[str] = ()) -> DataFrame:
    """Stage JSON lines through explicit JSON paths into differently named columns.

    ``mapping`` is output column -> JSON path (``$.userId``); columns listed in
    ``epoch_millis`` are parsed from epoch milliseconds into timestamps.
    """
    lines = spark.read.text(path)
    cols = []
    for out, jpath in mapping.items():
        raw = F.get_json_object("value", jpath)
        if out in epoch_millis:
            cols.append(F.timestamp_millis(raw.try_cast("bigint")).alias(out))
        else:
            cols.append(raw.try_cast(types.get(out, "string")).alias(out))
    return lines.select(*cols)


def load_period(spark: SparkSession, template: str, year: int, month: int,
                schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read only the ``year/month`` slice named by ``template`` (``{year}``, ``{month}``,
    ``{month:02d}`` placeholders) and tag rows with the slice."""
    path = template.format(year=year, month=month)
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.withColumns({"year": F.lit(year).cast("int"), "month": F.lit(month).cast("int")})


def load_rejects(spark: SparkSession, path: str, spec: T.StructType,
                 max_length: dict[str, int] | None = None) -> DataFrame:
    """What a typed CSV load would reject: file, raw line, column, value and reason, one row per problem.

    Each line is one record, and lines that repeat the column names are headers.
    Reasons are ``malformed`` (another number of values), ``bad_type`` and ``too_long``.
    """
    names = [f.name for f in spec.fields]
    texts = ", ".join(f"`{name}` string" for name in [*names, "_surplus"])
    lines = text_lines(spark, path).where((F.trim("raw_line") != "") & (F.lower("raw_line") != ",".join(names).lower()))
    # A marker behind the line is the last value if, and only if, the line has as many values as columns.
    record = F.from_csv(F.concat("raw_line", F.lit(",end")), texts, {"quote": '"', "escape": '"'})
    whole = F.col("_record._surplus") == "end"
    problem = lambda name, value, reason: F.struct(F.lit(name).cast("string").alias("column_name"), value.alias("value"),
                                                   F.lit(reason).alias("reason"))
    problems = [F.when(F.coalesce(~whole, F.lit(True)), problem(None, F.lit(None).cast("string"), "malformed"))]
    for field in spec.fields:
        value = F.col("_record")[field.name]
        problems.append(F.when(whole & value.isNotNull() & value.try_cast(field.dataType).isNull(),
                               problem(field.name, value, "bad_type")))
        if max_length and field.name in max_length:
            problems.append(F.when(whole & (F.length(value) > max_length[field.name]), problem(field.name, value, "too_long")))
    return (lines.withColumn("_record", record)
            .select("source_file", "raw_line", F.explode(F.array_compact(F.array(*problems))).alias("_problem"))
            .select("source_file", "raw_line", "_problem.*"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: full ``path``, ``source_file`` relative to it, ``length`` and ``modified`` time.

    The binary-file reader is asked for names and sizes only, so no content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select("path", relative_path(F.col("path"), root).alias("source_file"), "length",
                        F.col("modificationTime").alias("modified"))


def file_inventory(spark: SparkSession, root: str, depth: int = 1) -> DataFrame:
    """Files below ``root``: count, first and last name per top-level folder.

    The binary-file reader is asked for paths and sizes only, so file contents
    are never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", "length"))
    rel = F.regexp_replace("path", "^.*?\\Q" + root.rstrip("/").split(":")[-1] + "/\\E", "")
    folder = F.substring_index(rel, "/", depth)
    return (files.select(folder.alias("folder"), rel.alias("file"), "length")
            .groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.min("file").alias("first_file"),
                                   F.max("file").alias("last_file"), F.sum("length").alias("bytes")))
