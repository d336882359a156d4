"""Column expressions built from Spark's own functions, so they stay in codegen."""

from starmill.functions.columns import (
    model_category,
    prefix_before,
    ratio,
    to_text,
    whole_number_text,
)

__all__ = ["model_category", "prefix_before", "ratio", "to_text", "whole_number_text"]
