"""Storage paths for input files whose original names are not supported by the file system.

Most paths are stored unchanged. The rest are percent-encoded, and a percent sign that looks like
an escape sequence is itself escaped, so stored paths never collide. Code that stores a file under
a different name must pass on both the stored and original names; neither is inferred later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_NAME_BYTES = 255
_TRUNCATED_NAME_LENGTH = 40

# Reserved markers that escaping never produces.
_LATER_PIECE = "%FD"
_ALSO_A_FOLDER = "%FE"
_SHORTENED = "%FF"

# Escape names that are invalid in Hadoop paths, allow path traversal, or look like checksum files.
_ESCAPES = {
    "%(?=[0-9A-F]{2})": "%25",
    ":": "%3A",
    r"\x00": "%00",
    r"\A\z": "%2F",
    r"(?s)\A\.(?=\.?\z|.*\.crc\z)": "%2E",
}


def with_folder_conflicts(files_df: DataFrame) -> DataFrame:
    """Add ``clashes``, which is true if a file's ``path`` is also an ancestor of another file."""
    folders_df = (
        files_df.selectExpr("path", "posexplode(split(path, '/')) as (depth, name)")
        .selectExpr("substring_index(path, '/', depth) as path", "true as clashes")
        .distinct()
    )
    return files_df.join(folders_df, "path", "left").fillna({"clashes": False})


def build_stored_path(
    path: Column, has_conflict: Column, part_number: Column | None = None
) -> Column:
    """Build the relative storage path for a file, or for a numbered part after its first."""
    segments = F.transform(F.split(path, "/"), _escape_name)
    part_suffix = (
        F.lit(None)
        if part_number is None
        else F.concat(F.lit(_LATER_PIECE), part_number)
    )
    suffixed_path = F.concat_ws(
        "",
        F.array_join(segments, "/"),
        F.when(has_conflict, _ALSO_A_FOLDER),
        part_suffix,
    )
    return F.array_join(F.transform(F.split(suffixed_path, "/"), _truncate_name), "/")


def build_stored_name_pattern(pattern: str) -> str:
    """Expand a file name glob to cover every name under which a matching file may be stored."""
    return f"{{{pattern}{{,{_ALSO_A_FOLDER}*,{_LATER_PIECE}*}},*{_SHORTENED}*}}"


def _escape_name(name: Column) -> Column:
    for pattern, replacement in _ESCAPES.items():
        name = F.regexp_replace(name, pattern, replacement)
    return name


def _truncate_name(name: Column) -> Column:
    truncated = F.concat(
        F.substring(name, 1, _TRUNCATED_NAME_LENGTH),
        F.lit(_SHORTENED),
        F.sha2(name, 256),
    )
    return F.when(F.octet_length(name) > _MAX_NAME_BYTES, truncated).otherwise(name)
