"""Queries for the end-to-end weekly job: single run, restart recovery and historical replay."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from fundgauge.queries.workspace import AS_OF, RUN_TIME, create_scratch_store
from fundgauge.sources.inputs import read_inputs
from fundgauge.store.tables import CORE_TABLES

REPLAY_TRAINING_ROWS = 10_000
