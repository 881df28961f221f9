"""Helpers for embedding small Python collections in a query plan as literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, converting dictionary elements to structs.

    ``F.lit`` would make a separate JVM call for each element. JSON takes one call, preserves full double precision,
    and is constant-folded before any row is read.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(
    key: Column | str, mapping: Mapping, key_type: str, value_type: str
) -> Column:
    """Look up each row's key in ``mapping``, returning null for missing keys."""
    return F.try_element_at(
        F.map_from_arrays(
            array_literal(mapping, key_type),
            array_literal(mapping.values(), value_type),
        ),
        key,
    )
