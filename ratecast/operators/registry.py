"""Model registry: a directory of saved model versions and a record of the active version."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from ratecast import filesystem
from ratecast.sources.tables import CommitLog
