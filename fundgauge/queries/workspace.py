"""Default query parameters and scratch locations for query output."""

import hashlib
from datetime import date, datetime

from pyspark.sql import SparkSession

from fundgauge.model.saved import SavedModel
from fundgauge.session import new_scratch_path, get_shared_dir
from fundgauge.sources.inputs import get_input_path
from fundgauge.store.files import Folder
from fundgauge.store.store import Store, estimate_bucket_count
from fundgauge.store.table import TableSpec

# Default as-of date, run time and fund symbol for the queries.
AS_OF = date(2025, 6, 28)
RUN_TIME = datetime(2025, 6, 28, 6)
BENCHMARK_FUND = "ZQH000"


def create_scratch_store(
    spark: SparkSession,
    folder: str,
    *seed_tables: TableSpec,
    run_time: datetime = RUN_TIME,
) -> Store:
    """Create a store with ``seed_tables`` initialized from the matching inputs in ``folder``."""
    buckets = estimate_bucket_count(spark, get_input_path(folder, "price_bars"))
    store = Store(spark, new_scratch_path(spark, "store"), run_time, buckets=buckets)
    for spec in seed_tables:
        store.table(spec).attach(get_input_path(folder, spec.name))
    return store


def get_saved_model(spark: SparkSession, folder: str) -> SavedModel:
    """Return a handle to this application's saved model for the metrics in ``folder``.

    Queries use it to reuse a model trained by an earlier query. The model path is derived from a
    fingerprint of the metrics input, so it changes whenever the metrics do.
    """
    metrics_dir = Folder(spark, get_input_path(folder, "fund_metrics"))
    fingerprint = f"{metrics_dir.path} {metrics_dir.size()} {metrics_dir.modified()}"
    digest = hashlib.sha256(fingerprint.encode()).hexdigest()
    return SavedModel(spark, f"{get_shared_dir(spark)}/model-{digest}")
