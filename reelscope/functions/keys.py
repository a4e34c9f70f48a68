"""Names and keys derived from file names, paths and clock strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separator controls (0x1C-0x1F),
# the set that Python's str.strip() removes.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, _EDGE_WS, "")


def drop_suffix(name: Column) -> Column:
    """Everything from the last '.' on removed; names without '.' unchanged."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def video_stem(video_name: Column) -> Column:
    """Media key of an annotation's file name: trimmed, final suffix dropped."""
    return drop_suffix(strip_ws(video_name))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def dashed(clock: Column) -> Column:
    """A clock string with every ':' replaced by '-' (file-name safe)."""
    return F.translate(clock, ":", "-")


def segment_key(media_id: Column, start_clock: Column) -> Column:
    """``<media>_<H-MM-SS>``: a segment named by its video and start."""
    return F.concat(media_id, F.lit("_"), dashed(start_clock))


def range_key(media_id: Column, start_clock: Column, end_clock: Column) -> Column:
    """``<media>_<start>-<end>``: a range named by both bounds."""
    return F.concat(media_id, F.lit("_"), dashed(start_clock), F.lit("-"), dashed(end_clock))


def seg_name(seg_idx: Column) -> Column:
    """``seg_0000``; more digits when the index needs them."""
    return F.concat(F.lit("seg_"), F.format_string("%04d", seg_idx))
