"""Readers and writers: review tables, run settings and saved stages."""

from recprep.sources.reviews import (
    REQUIRED_REVIEW_COLUMNS,
    domain_reviews,
    read_table,
    require_columns,
)
from recprep.sources.stages import (
    read_stage,
    stage_complete,
    stage_roundtrip,
    work_dir,
    write_stage,
)

__all__ = [
    "REQUIRED_REVIEW_COLUMNS",
    "domain_reviews",
    "read_table",
    "require_columns",
    "read_stage",
    "stage_complete",
    "stage_roundtrip",
    "work_dir",
    "write_stage",
]
