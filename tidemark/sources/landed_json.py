"""Parse landed JSON: event lines (JSON Lines) and customer files (JSON arrays).

Both parsers apply a declared schema (never inference) with Spark's JSON
functions, one row or one file at a time, so they scale with the number of
executors.  Events are parsed permissively: a broken line stays visible as
an all-null, ``malformed`` row that curation later drops.  A customer file is
either valid as a whole or rejected as a whole, because one syntax error in
an array would otherwise blank every customer in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.events import event_instant, valid_amount
from tidemark.schemas import CUSTOMER_SCHEMA, EVENT_FIELDS

# The amount keeps its JSON type, so that a number is told from a number in quotes.
_EVENT_DDL = ", ".join(f"{f} {'variant' if f == 'total_amount' else 'string'}" for f in EVENT_FIELDS)
_CUSTOMER_DDL = ", ".join(f"{f} string" for f in CUSTOMER_SCHEMA.fieldNames())
_STRICT = {"allowSingleQuotes": "false"}


def _one_json_value(text: Column, kind: str) -> Column:
    """``text`` as a value of type ``kind``, or null unless it is exactly one JSON value.

    Spark's parser stops after the first complete value and ignores what follows.  So the text
    is set before an object that bears its hash, inside an array: more than one value makes the
    array longer, and text that closes the array early leaves the hash out.  ``kind`` is a
    struct, a map to variants or an array of structs; structs need a string field ``_end``.
    """
    end = F.sha2(text, 256)
    mark = F.concat(F.lit('{"_end":"'), end, F.lit('"}'))
    if kind.startswith("array"):
        mark = F.concat(F.lit("["), mark, F.lit("]"))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), f"array<{kind}>", _STRICT)
    last = F.get(F.get(parsed, F.lit(1)), F.lit(0)) if kind.startswith("array") else F.get(parsed, F.lit(1))
    found = F.try_variant_get(last["_end"], "$", "string") if kind.startswith("map") else last["_end"]
    return F.when((F.size(parsed) == 2) & (found == end), F.get(parsed, F.lit(0)))


def parse_event_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per non-blank line: the five event fields and ``malformed``.

    Keys match exactly (case-sensitive); absent keys and JSON nulls give
    null; extra keys are ignored, nested ones too.  ``NaN`` and ``Infinity``
    tokens are numbers.  A line that is not one complete JSON object gives
    five nulls and is malformed; an amount that is not a number, such as one
    in quotes, reads as null and marks the row malformed.  Other columns of
    ``lines`` (file, line number) are carried through.
    """
    carried = [c for c in lines.columns if c != line_col]
    parsed = lines.where(F.col(line_col).rlike(r"\S")).select(
        *carried, _one_json_value(F.col(line_col), f"struct<{_EVENT_DDL}, _end string>").alias("_event")
    )
    amount = F.col("_event.total_amount")
    amount_type = F.coalesce(F.schema_of_variant(amount), F.lit("VOID"))
    is_number = _is_number(amount)
    return parsed.select(
        *carried,
        *[F.col(f"_event.{f}").alias(f) for f in EVENT_FIELDS if f != "total_amount"],
        F.when(is_number, F.try_variant_get(amount, "$", "double")).alias("total_amount"),
        (F.col("_event").isNull() | ~(is_number | (amount_type == "VOID"))).alias("malformed"),
    )


def _is_number(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")


def _value_type(value: Column) -> Column:
    """The JSON type of a variant; numbers of every width are one type."""
    name = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    known = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    return F.coalesce(known[F.regexp_extract(name, "^[A-Z]+", 0)], F.lit("number"))


def event_line_fields(lines: DataFrame) -> DataFrame:
    """Which fields and value types the landed lines carry, against the declared ones.

    Counts the lines that are one complete JSON object by field and type of its
    value; a declared field that an object lacks counts as ``missing``.  A key
    that one object repeats counts once, by its last value.  ``expected`` marks
    the declared pairs; ``first_source_file`` is the least file with such a line.
    """
    entries = F.map_entries(_one_json_value(F.col("line"), "map<string, variant>"))
    objects = lines.select("source_file", entries.alias("entries")).where("entries is not null")
    names = F.transform("entries", lambda e: e["key"])
    last = F.filter("entries", lambda e, i: ~F.array_contains(F.slice("names", i + 2, F.size("names")), e["key"]))
    found = F.transform(last, lambda e: F.struct(e["key"].alias("field"), _value_type(e["value"]).alias("value_type")))
    declared = F.array(*map(F.lit, EVENT_FIELDS))
    lacking = F.transform(F.array_except(declared, "names"), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("value_type")))
    fields = objects.withColumn("names", names).select("source_file", F.explode(F.concat(found, lacking)).alias("f"))
    types = F.when(F.col("field") == "total_amount", "number").when(F.col("field").isin(*EVENT_FIELDS), "string")
    return (
        fields.select("source_file", "f.*")
        .groupBy("field", "value_type")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("source_file").alias("first_source_file"))
        .select("field", "value_type", "lines", F.coalesce(F.col("value_type") == types, F.lit(False)).alias("expected"), "first_source_file")
    )


def read_event_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines files under ``path`` as ``(source_file, line)`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` with the place of each line in its file, from 1, blank lines included.

    A large file is read in several blocks.  Lines of a block are read in order, so a line's
    number is its place in the block plus the lines of all blocks before it; only the counts by
    block are shuffled, never the text.  Returns ``file``, ``line_number`` and ``line``, and the
    columns that the folders' names hold.
    """
    lines = spark.read.text(path).select(
        "*", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place")
    )
    file = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file_path", "file_block_start")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(file), F.lit(0)))
        .drop("lines")
    )
    carried = [c for c in lines.columns if c not in ("value", "file_path", "file_block_start", "place")]
    number = F.col("before") + F.col("place") - F.col("first") + 1
    numbered = lines.join(blocks, ["file_path", "file_block_start"])
    return numbered.select(*carried, F.col("file_path").alias("file"), number.alias("line_number"), F.col("value").alias("line"))


def line_errors(lines: DataFrame) -> DataFrame:
    """Lines that are no valid event, with the first reason that applies.

    ``not_json``: not one complete JSON object.  ``missing_order_id``: no string of that name.
    ``bad_timestamp``: no string that names an instant.  ``bad_amount``: no positive finite
    number.  Blank lines are no errors.  Other columns are carried through.
    """
    checked = ("order_id", "event_timestamp", "total_amount")
    kind = f"struct<{', '.join(f'{c} variant' for c in checked)}, _end string>"
    event = _one_json_value(F.col("line"), kind)
    parsed = lines.where(F.col("line").rlike(r"\S")).withColumn("_event", event)
    text = lambda c: F.when(F.schema_of_variant(F.col(f"_event.{c}")) == "STRING", F.try_variant_get(F.col(f"_event.{c}"), "$", "string"))
    amount = F.when(_is_number(F.col("_event.total_amount")), F.try_variant_get(F.col("_event.total_amount"), "$", "double"))
    reason = (
        F.when(F.col("_event").isNull(), "not_json")
        .when(text("order_id").isNull(), "missing_order_id")
        .when(event_instant(text("event_timestamp")).isNull(), "bad_timestamp")
        .when(~valid_amount(amount), "bad_amount")
    )
    return parsed.withColumn("reason", reason).where("reason is not null").drop("_event")


def read_order_events(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines event files parsed with the five-field schema."""
    return parse_event_lines(read_event_line_files(spark, path))


def _customers_in(content: Column) -> Column:
    """The customers of a file that is one JSON array of objects, else null."""
    customers = _one_json_value(content, f"array<struct<{_CUSTOMER_DDL}, _end string>>")
    return F.when(~F.exists(customers, lambda c: c.isNull()), customers)


def rejected_customer_files(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Files whose whole content is not one valid JSON array of objects."""
    return files.where(_customers_in(F.col(content_col)).isNull()).drop(content_col)


def parse_customer_files(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per customer object of every valid file, with ``file_name``.

    Escapes are decoded, nothing is trimmed, absent keys give null.  A file
    that is not valid JSON as a whole contributes no rows.
    """
    carried = [c for c in files.columns if c != content_col]
    customers = F.explode(_customers_in(F.col(content_col))).alias("c")
    return files.select(*carried, customers).select(*carried, *[f"c.{f}" for f in CUSTOMER_SCHEMA.fieldNames()])


def read_customer_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed customer JSON array files under ``path``, one row per file.

    ``wholetext`` keeps each file in one row so validity is judged per file.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers from landed JSON array files, rejecting invalid files whole."""
    return parse_customer_files(read_customer_files(spark, path)).drop("file_name")
