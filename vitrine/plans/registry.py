"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vitrine.plans import (
    api,
    governance,
    loading,
    marketing,
    portfolio,
    quality,
    reading,
)
