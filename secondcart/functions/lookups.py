"""Small constant lookup tables inlined in column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping[str, float], value_type: str) -> Column:
    """Look up a string key in ``mapping``, returning null if there is no exact match.

    The mapping is passed as a single JSON literal, which Spark constant-folds during planning.
    """
    map_col = F.from_json(F.lit(json.dumps(mapping)), f"map<string,{value_type}>")
    return F.try_element_at(map_col, key)
