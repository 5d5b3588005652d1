"""Versions of the volume model, and which of them is in service.

Each version is saved in a folder of its own and never changed. A log lists
what was put into service, and its last entry counts: a run that fails before
it promotes leaves the model in service as it was, and an earlier version
returns to service by promoting it again.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricecraft.operators.model import load_model, save_model


@dataclass(frozen=True)
class Version:
    name: str
    trained_before: datetime.date | None
