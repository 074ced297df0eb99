"""File masks: per-segment file name templates with a placeholder for the segment ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder that COPY ... ON SEGMENT expects.
SEGMENT_PLACEHOLDER = "<SEGID>"


def split_mask(mask: str) -> list[str]:
    """Split a file mask into the prefix and suffix around its placeholder."""
    if mask.count(SEGMENT_PLACEHOLDER) != 1 or "/" in mask:
        raise ValueError(
            f"a file mask is a file name with one {SEGMENT_PLACEHOLDER} in it"
        )
    return mask.split(SEGMENT_PLACEHOLDER)


def extract_segment_id(
    file_name: Column, mask: str, id_pattern: str = r"\d+"
) -> Column:
    """Extract the segment ID from a file name.

    Returns null unless the end of the name matches ``mask`` and the ID matches ``id_pattern``.
    """
    prefix, suffix = split_mask(mask)
    return F.regexp_extract(
        file_name, rf"\Q{prefix}\E({id_pattern})\Q{suffix}\E\z", 1
    ).try_cast("int")
