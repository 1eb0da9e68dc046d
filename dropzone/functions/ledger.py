"""The trace ledger's record layout, outcome texts and text formats.

A ledger row records one decision about one landed file. Its eight columns are
all strings and are always written in the order below; table inserts bind by
position, so every writer selects :data:`LEDGER_COLUMNS` explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropzone.functions.columns import as_column

# Ledger column names, in stored order (the misspelling of Cheksum is part of the format).
LEDGER_COLUMNS = (
    "File",
    "Source",
    "Destination",
    "State",
    "Cheksum",
    "Message",
    "Size",
    "LastModifiedDate",
)

LEDGER_DDL = ", ".join(f"`{c}` STRING" for c in LEDGER_COLUMNS)

# Header line of a semicolon-separated ledger file.
LEDGER_CSV_HEADER = "File;Source;Destination;State;Cheksum;Message;Size;LastModifiedDate"

# Outcome texts stored in State and Message. They are data that other systems
# read, so they are kept byte for byte, including the spelling and the two
# spaces after "Name" in the success state.
STATE_MOVED = "MOVE SUCCESS: File's Name  dosen't exist yet !"
STATE_NAME_TAKEN = "MOVE FAILED: File's Name Already Exists"
STATE_REJECTED = "MOVE FAILED"
MESSAGE_NEW = "Cheksum dosen't exist yet !"
MESSAGE_NAME_TAKEN = ""
MESSAGE_CHECKSUM_SEEN = "Cheksum Exists Already !"
MESSAGE_BOTH_SEEN = "Cheksum AND Name Exists Already !"

# Pattern of LastModifiedDate.
LEDGER_DATE_PATTERN = "dd/MM/yyyy HH:mm:ss"


def outcome_state(name_taken: Column | str, checksum_seen: Column | str) -> Column:
    """State text for the two admission flags."""
    taken, seen = as_column(name_taken), as_column(checksum_seen)
    return (
        F.when(~taken & ~seen, F.lit(STATE_MOVED))
        .when(taken & ~seen, F.lit(STATE_NAME_TAKEN))
        .otherwise(F.lit(STATE_REJECTED))
    )


def outcome_message(name_taken: Column | str, checksum_seen: Column | str) -> Column:
    """Message text for the two admission flags."""
    taken, seen = as_column(name_taken), as_column(checksum_seen)
    return (
        F.when(~taken & ~seen, F.lit(MESSAGE_NEW))
        .when(taken & ~seen, F.lit(MESSAGE_NAME_TAKEN))
        .when(~taken & seen, F.lit(MESSAGE_CHECKSUM_SEEN))
        .otherwise(F.lit(MESSAGE_BOTH_SEEN))
    )


def ledger_date_text(ts: Column | str) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm:ss`` in UTC, dropping the fraction.

    Works from epoch arithmetic so the text never depends on the session or
    machine time zone.
    """
    micros = F.unix_micros(as_column(ts))
    secs = F.floor(micros / F.lit(1_000_000))
    day = F.floor(secs / F.lit(86_400))
    sod = secs - day * F.lit(86_400)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "dd/MM/yyyy")
    time_text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(sod / 3600).cast("int"),
        F.floor((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    return F.when(micros.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", date_text, time_text)
    )


def parse_ledger_date(text: Column | str) -> Column:
    """Read ``dd/MM/yyyy HH:mm:ss`` text as a UTC instant; null when unreadable."""
    return F.try_to_timestamp(
        F.concat(as_column(text), F.lit(" +00:00")), F.lit(LEDGER_DATE_PATTERN + " XXX")
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(as_column(ts)) / F.lit(86_400_000_000)).cast("int")
    )


def digits_only_size(size: Column | str) -> Column:
    """Size text as a number when it is made of digits only, else null."""
    col = as_column(size)
    return F.when(col.rlike(r"^[0-9]+$"), F.try_to_number(col, F.lit("9" * 38))).cast("bigint")


# One field per match, each match starting at the ';' before its field (the
# record is prefixed with ';'), so no match is empty and none is skipped. The
# possessive repeats keep the matcher from recursing over a long field.
_FIELD_PATTERN = r'\G;("[^"]*+(?:""[^"]*+)*+"(?=;|$)|[^;]*+)'


def ledger_record_text(line: Column | str) -> Column:
    """A ledger file line without the carriage return that may end it."""
    return F.regexp_replace(as_column(line), "\r\\z", "")


def is_ledger_record(record_text: Column | str) -> Column:
    """True for lines that hold a record: not empty and not a header line."""
    col = as_column(record_text)
    return (col != F.lit("")) & (col != F.lit(LEDGER_CSV_HEADER))


def split_ledger_fields(record_text: Column | str) -> Column:
    """Split a semicolon-separated record into its field values.

    A field wrapped in double quotes may contain ';', and '""' inside it
    stands for one quote; the wrapping quotes are removed. Values are not
    trimmed and an empty unquoted field is ''.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(";"), as_column(record_text)), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def ledger_columns_from_fields(fields: Column | str) -> list[Column]:
    """The eight ledger columns bound to split fields by position.

    Missing trailing fields are null and fields past the eighth are ignored.
    """
    arr = as_column(fields)
    return [F.get(arr, i).alias(name) for i, name in enumerate(LEDGER_COLUMNS)]


def normalise_message(message: Column | str) -> Column:
    """A blank (empty, white-space only or null) Message becomes ''."""
    col = as_column(message)
    return F.when(col.isNull() | (F.trim(col, F.lit(" \t\r\n")) == ""), F.lit("")).otherwise(col)
