"""Entry points that backfill each streaming job from a data folder and return its table.

When rerun with the same ``output``, a job resumes from its checkpoint. If ``output`` is omitted,
it writes to a scratch directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointcount.runtime import storage
from pointcount.runtime.scratch import create_scratch_dir
from pointcount.runtime.session import run_concurrently
from pointcount.schema import SHEET_DELIVERY_SCHEMA, SHEET_SCHEMAS
from pointcount.sources.data_folder import DataFolder
from pointcount.sources.tables import read_units
from pointcount.streaming import deliveries, figures
