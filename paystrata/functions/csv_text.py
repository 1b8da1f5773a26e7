"""Line-by-line CSV parsing of landing files, shared by ingestion and validation.

Fields are comma-delimited. A double quote at the start of a field quotes the text up to the closing
quote. Within quotes, a backslash escapes the next character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that make Spark's CSV parser and writer use this dialect.
CSV_DIALECT = {
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The parser fails on lines with more fields than this, e.g. in a file without line breaks.
    "maxColumns": str(2**20),
}

# `from_csv` treats this character as a line terminator.
_LINE_END_SENTINEL = "\uffff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def is_data_file(path: Column) -> Column:
    """Check whether a landing-relative path is a CSV file, excluding hidden and marker paths."""
    return path.endswith(".csv") & ~path.rlike(r"(?:\A|/)[_.]")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. An unclosed quote consumes the rest of the line."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f"(?s),({_CLOSED_FIELD_PATTERN}|.*)"), 1
    )


def parse_field_values(line: Column, num_fields: int) -> Column:
    """Parse at least the first `num_fields` fields of a line into unquoted values."""
    field_names = [f"field_{i}" for i in range(num_fields)]
    # The sentinel would truncate the line, so swap it for a line feed, which no line contains.
    sentinel = F.lit(_LINE_END_SENTINEL)
    placeholder = F.lit("\n")
    schema = ", ".join(f"{name} string" for name in field_names)
    parsed = F.from_csv(F.replace(line, sentinel, placeholder), schema, CSV_DIALECT)

    def struct_to_array(row: Column) -> Column:
        return F.array(
            *(F.replace(row[name], placeholder, sentinel) for name in field_names)
        )

    # Passing the struct through a lambda makes Spark parse once per line, not once per field.
    unquoted = F.transform(F.array(parsed), struct_to_array)[0]
    return F.when(line.contains('"'), unquoted).otherwise(
        F.split(line, ",", num_fields + 1)
    )


def header_names(line: Column) -> Column:
    """Extract the column names from a header line, stripping enclosing quotes."""
    return F.transform(
        split_fields(line), lambda name: F.regexp_replace(name, r'(?s)\A"(.*)"\z', "$1")
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, or return null if a quoted field is unclosed."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    quotes_closed = line.rlike(
        rf"(?s)\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )
    return F.when(~line.contains('"'), comma_count + 1).when(
        quotes_closed, F.size(split_fields(line))
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""
