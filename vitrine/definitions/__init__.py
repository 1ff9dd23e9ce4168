"""Declarative data product definitions, including the two built-in products.

A definition is a JSON document that references files in the same directory: ``transformation``, a Spark SQL query with
placeholders for ``snapshot_date`` and each source and parameter, and ``contract``, a JSON Schema for the output rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from copy import deepcopy
from dataclasses import dataclass, field, replace
from datetime import date
from importlib import resources
from importlib.resources.abc import Traversable
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from vitrine.defaults import PUBLISH_TIME, WINDOW_DAYS
from vitrine.errors import ContractViolationError

# Default catalog properties, which a product definition or an individual run can override.
DEFAULT_PROPERTIES = {
    "domain": "customers",
    "version": "v1",
    "owner_team": "customer data",
    "frequency": "daily",
    "sla": f"{PUBLISH_TIME:%H:%M} UTC",
}
