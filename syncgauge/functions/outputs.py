"""Parsing of the record and byte counts in an attempt's JSON output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName, as_column, built_once, chain_transforms
from syncgauge.functions.documents import extract_json_field
from syncgauge.functions.numbers import parse_decimal, coalesce_zero

# JSON paths to an attempt's statistics, and the source field for each volume column.
TOTALS_PATH = ("sync", "standardSyncOutput", "totalStats")
STREAMS_PATH = ("sync", "standardSyncOutput", "streamStats")
VOLUME_JSON_FIELDS = {
    "records_committed": "recordsCommitted",
    "records_emitted": "recordsEmitted",
    "bytes_committed": "bytesCommitted",
    "bytes_emitted": "bytesEmitted",
}
VOLUME_COLUMNS = tuple(VOLUME_JSON_FIELDS)

MALFORMED_JSON = "malformed_json"


@built_once
def read_output(output: ColumnOrName) -> Column:
    """Parse an attempt output once into a struct of volumes and validation results.

    - The four volumes, each null unless its JSON field is a number or a numeric string.
    - `malformed`: the output is present but is not valid JSON.
    - `bad_leaves`: the names of the fields that are present but neither numeric nor JSON null.
    - `incomplete`: the output is valid JSON, but a field is missing or JSON null.
    """
    fields = VOLUME_JSON_FIELDS.values()
    fields_ddl = ", ".join(f"{field}: variant" for field in fields)

    def parse_numbers(extracted: Column) -> Column:
        numbers = [
            _parse_json_number(extracted["part"][field]).alias(field)
            for field in fields
        ]
        return F.struct(
            extracted["valid"].alias("valid"), extracted["part"].alias("part"), *numbers
        )

    def build_result(parsed: Column) -> Column:
        missing_flags = [
            parsed["part"][field].try_cast("string").isNull() for field in fields
        ]
        invalid_fields = [
            F.when(parsed[field].isNull() & ~is_missing, field)
            for field, is_missing in zip(fields, missing_flags)
        ]
        return F.struct(
            *(parsed[field].alias(name) for name, field in VOLUME_JSON_FIELDS.items()),
            (as_column(output).isNotNull() & ~parsed["valid"]).alias("malformed"),
            F.array_compact(F.array(*invalid_fields)).alias("bad_leaves"),
            (parsed["valid"] & F.greatest(*missing_flags)).alias("incomplete"),
        )

    return chain_transforms(
        extract_json_field(output, TOTALS_PATH, f"struct<{fields_ddl}>"),
        parse_numbers,
        build_result,
    )


def extract_stream_stats(output: ColumnOrName) -> Column:
    """Extract (stream_name, records_emitted, records_committed) for each stream in an output.

    Elements whose stream name is missing or not a string are dropped. Non-numeric counts are null.
    """

    def get_field(element: Column, path: str) -> Column:
        return F.try_variant_get(element, f"$.{path}", "variant")

    def parse_stream(element: Column) -> Column:
        counts = [
            _parse_json_number(
                get_field(element, f"stats.{VOLUME_JSON_FIELDS[name]}")
            ).alias(name)
            for name in ("records_emitted", "records_committed")
        ]
        return F.struct(
            get_field(element, "stream").cast("string").alias("stream_name"), *counts
        )

    elements = extract_json_field(output, STREAMS_PATH, "array<variant>")["part"]
    named_streams = F.filter(
        elements, lambda x: F.schema_of_variant(get_field(x, "stream")) == "STRING"
    )
    return F.transform(named_streams, parse_stream)


def get_output_errors(parsed_output: Column) -> Column:
    """Return the errors in a `read_output` result: 'malformed_json' or the invalid field names."""
    malformed = F.array(F.lit(MALFORMED_JSON))
    return F.when(parsed_output["malformed"], malformed).otherwise(
        parsed_output["bad_leaves"]
    )


@built_once
def sync_totals(output: ColumnOrName, strict: bool = True) -> Column:
    """Return a struct of the four volumes, defaulting missing ones to 0.

    Malformed JSON or a non-numeric field fails the job if `strict`, and counts as 0 otherwise.
    The error message names the problem but omits the output, which may contain customer data.
    """

    def build_totals(parsed_output: Column) -> Column:
        volumes = F.struct(
            *(coalesce_zero(parsed_output[name]).alias(name) for name in VOLUME_COLUMNS)
        )
        if not strict:
            return volumes
        errors = get_output_errors(parsed_output)
        message = F.concat(
            F.lit("unreadable attempt output: "), F.array_join(errors, ", ")
        )
        return F.when(F.size(errors) > 0, F.raise_error(message)).otherwise(volumes)

    return chain_transforms(read_output(output), build_totals)


def _parse_json_number(value: Column) -> Column:
    """Parse a JSON number or numeric string as a double. Both overflow to infinity."""
    overflowed = F.when(
        F.schema_of_variant(value) == "DOUBLE", value.try_cast("double")
    )
    return F.coalesce(parse_decimal(value.try_cast("string")), overflowed)
