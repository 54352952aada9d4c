"""Column expressions shared by the jobs; all are built-in Spark functions."""

from pitwall.functions.columns import (
    full_name, lineage_columns, name_key, position_score, race_start_timestamp,
    null_field_names,
)
