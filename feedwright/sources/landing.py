"""Landing of raw feed lines into all-text landing tables with file lineage.

Member files are pipe-delimited and positional; every line but the first of each file lands,
so headers, trailers and repeated lines land as data and are judged later by the rules.
Redemption files hold one JSON document per line; a line lands when it is one valid JSON
object, otherwise it becomes a dead-letter row of landing.

Both landings join the lines to the file listing on file_path to take the file's load run
time. At scale the listing is large, so the join is a regular shuffle join on file_path that
Spark may turn into a broadcast only when its own size estimate allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import clean_token, field, split_fields
from feedwright.functions.values import let

# Member file layout: 1-based field positions of the business columns.
# Field 1 is empty (leading pipe) and field 2 is the record type.
MEMBER_LAYOUT = {
    "member_name": 3,
    "member_id": 4,
    "enrollment_date": 5,
    "last_flight_date": 6,
    "tier_code": 7,
    "agent_name": 8,
    "state": 9,
    "country": 10,
    "dob": 11,
    "is_active": 12,
}

MEMBER_LANDING_COLUMNS = [
    "member_name", "member_id", "enrollment_date", "last_flight_date", "tier_code",
    "agent_name", "state", "country", "post_code", "dob", "is_active",
    "ingestion_timestamp", "source_file_name", "source_file_row_number",
]

REDEMPTION_LANDING_COLUMNS = [
    "member_id", "raw_payload", "ingestion_timestamp", "source_file_name", "source_file_row_number",
]

REJECTED_LINE_COLUMNS = ["source_file_name", "source_file_row_number", "raw_line", "feed"]


def _with_load_run(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(files.select("file_path", "load_run_at"), "file_path", "inner")


def land_member_lines(
    lines: DataFrame,
    files: DataFrame,
    layout: dict[str, int] | None = None,
    post_code_position: int | None = None,
) -> DataFrame:
    """Positional text fields of every member line except line 1 of its file.

    Each field is trimmed of spaces and the null tokens become NULL. post_code is not part
    of the delivered layout and stays NULL unless a position is given.
    """
    layout = layout or MEMBER_LAYOUT
    fields = split_fields(F.col("line"))
    post_code = (
        clean_token(field(fields, post_code_position))
        if post_code_position
        else F.lit(None).cast("string")
    )
    landed = _with_load_run(lines.where(F.col("line_number") > 1), files)
    projections = {name: clean_token(field(fields, pos)) for name, pos in layout.items()}
    projections["post_code"] = post_code
    return landed.select(
        *[projections[c].alias(c) for c in MEMBER_LANDING_COLUMNS[:11]],
        F.col("load_run_at").alias("ingestion_timestamp"),
        F.col("file_path").alias("source_file_name"),
        F.col("line_number").alias("source_file_row_number"),
    )


# A JSON string, or a number that stands as a value: after white space, ',', '[' or ':' and before
# ',', ']' or '}', white space between them aside. A number before ':' is no key and stays as it is.
_STRING_OR_NUMBER = (
    r'("(?:[^"\\]++|\\.)*+")|'
    r"((?<=[ \t\r\n,\[:])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=[ \t\r\n]*[,\]}]))"
)
# What a number may hold that a parser would write differently: a fraction, an exponent, a negative
# zero or more digits than a long. It may match inside a string, which costs time only.
_MAY_CHANGE = r"[ \t\r\n,\[:](?:-0|-?[0-9]++(?:[.eE]|(?<=[0-9]{18})))"
# Control characters are no valid part of a JSON text, so they can mark places in one.
_OPEN, _CLOSE, _END = "\x01", "\x02", "end of line"


def _numbers_as_strings(text: Column) -> Column:
    """The JSON text with its numbers put in quotes where a parser might not keep them as written.

    NULL for such a text with one of the marking characters in it, which is no valid JSON.
    """
    marked = F.regexp_replace(text, F.lit(_STRING_OR_NUMBER), F.lit(f"$1{_OPEN}$2{_CLOSE}"))
    after_strings_gone = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    quoted = F.when(~text.rlike(f"[{_OPEN}{_CLOSE}]"), F.translate(after_strings_gone, _OPEN + _CLOSE, '""'))
    return F.when(text.rlike(_MAY_CHANGE), quoted).otherwise(text)


def json_object(text: Column) -> Column:
    """The parsed document when the text is exactly one JSON object, else NULL; its numbers read as written.

    Spark's JSON-to-variant parser rejects malformed text and duplicate keys but stops after the
    first value. So the text is read as the first of two elements of an array, which more text
    after the object breaks or lengthens.
    """
    shaped = text.rlike(r"\A[ \t\r\n]*\{")
    pair = F.try_parse_json(F.concat(F.lit("["), _numbers_as_strings(text), F.lit(f',"{_END}"]')))

    def first(parsed: Column) -> Column:
        alone = (F.try_variant_get(parsed, "$[1]", "string") == _END) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.when(shaped, let(pair, first))


def classify_redemption_lines(lines: DataFrame) -> DataFrame:
    """Redemption lines with `doc`, the parsed JSON object or NULL for an unreadable line."""
    return lines.withColumn("doc", json_object(F.col("line")))


def parsed_redemption_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Listed redemption lines that are one JSON object: parsed `doc`, raw text and lineage.

    The document is parsed once per line: exploding a zero-or-one element array keeps the
    valid documents without a filter, which the optimizer would evaluate as a second parse.
    """
    parsed = _with_load_run(lines, files).select(
        "*", F.explode(F.array_compact(F.array(json_object(F.col("line"))))).alias("doc")
    )
    return parsed.select(
        "doc",
        F.col("line").alias("raw_payload"),
        F.col("load_run_at").alias("ingestion_timestamp"),
        F.col("file_path").alias("source_file_name"),
        F.col("line_number").alias("source_file_row_number"),
    )


def landed_redemptions(documents: DataFrame) -> DataFrame:
    """Landing rows from parsed documents, with the top-level member_id promoted as text."""
    return documents.select(
        F.try_variant_get("doc", "$.member_id", "string").alias("member_id"),
        *REDEMPTION_LANDING_COLUMNS[1:],
    )


def land_redemption_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One landing row per redemption line that is a JSON object, with member_id promoted."""
    return landed_redemptions(parsed_redemption_lines(lines, files))


def rejected_redemption_lines(lines: DataFrame) -> DataFrame:
    """Dead letters of landing: redemption lines that are not one JSON object."""
    return rejected_from_parsed(classify_redemption_lines(lines))


def rejected_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected rows from lines already parsed into `doc`."""
    return parsed.where(F.col("doc").isNull()).select(
        F.col("file_path").alias("source_file_name"),
        F.col("line_number").alias("source_file_row_number"),
        F.col("line").alias("raw_line"),
        F.lit("redemption").alias("feed"),
    )
