"""String expressions for log lines, metadata URIs and snapshot names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ANSI colour/control sequences: ESC '[' then digits or ';' then one letter.
ANSI_ESCAPE = "\u001b\\[[0-9;]*[A-Za-z]"
# ASCII white space at either end of a line.
EDGE_SPACE = "^[ \\t\\n\\r\\f\\u000B]+|[ \\t\\n\\r\\f\\u000B]+$"


def log_template(line: Column) -> Column:
    """Message shape of a log line: colour codes removed, digit runs masked as ``<n>``, edges trimmed."""
    plain = F.regexp_replace(line, ANSI_ESCAPE, "")
    masked = F.regexp_replace(plain, "[0-9]+", "<n>")
    return F.regexp_replace(masked, EDGE_SPACE, "")


def uri_scheme(uri: Column) -> Column:
    """Lower-cased scheme of a URI (text before the first ':'), or 'none' when there is none."""
    return F.when(uri.isNull() | (F.instr(uri, ":") == 0), F.lit("none")).otherwise(
        F.lower(F.substring_index(uri, ":", 1))
    )


def normalise_level(level: Column) -> Column:
    """Log level with surrounding spaces removed and upper-cased: 'info', ' Info' -> 'INFO'."""
    return F.upper(F.trim(level))


def require_pattern(value: str | None, what: str) -> str:
    """Reject an empty job name or pattern, which would otherwise select everything."""
    if value is None or not str(value).strip():
        raise ValueError(f"{what} must be a non-empty string")
    return value
