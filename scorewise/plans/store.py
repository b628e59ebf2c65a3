"""Where jobs keep models and derived tables for one input table.

Everything built from a transaction table lives under
``<workspace>/models/<input fingerprint>/``, so jobs that need the proxy
labels or the trained models reuse what an earlier job wrote instead of
refitting, and a different input never picks up a stale model.
"""

from __future__ import annotations

import threading
from collections import OrderedDict

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from scorewise.session import fingerprint, workspace_path

# Bump when model definitions change so that older artefacts are not reused.
MODEL_GENERATION = "risk-models-5"
# Bump when the layout or meaning of written job outputs changes.
OUTPUT_GENERATION = "outputs-1"


def model_store(spark: SparkSession, tx: DataFrame) -> str:
    return workspace_path(spark, "models", fingerprint(tx, MODEL_GENERATION))


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table at ``path``; if it is missing, write ``build()`` there first."""
    if not table_exists(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_LOADED: OrderedDict = OrderedDict()
_LOADED_LOCK = threading.Lock()
_LOADED_MAX = 16


def load_pipeline(path: str, version: str) -> PipelineModel:
    """Load a saved pipeline once per process; ``version`` changes whenever the model is re-saved.

    Loading a 100-tree forest reads its node tables with Spark jobs, so jobs that
    score with the same saved model share one loaded copy.
    """
    key = (path, version)
    with _LOADED_LOCK:
        if key in _LOADED:
            _LOADED.move_to_end(key)
            return _LOADED[key]
    model = PipelineModel.load(path)
    with _LOADED_LOCK:
        _LOADED[key] = model
        while len(_LOADED) > _LOADED_MAX:
            _LOADED.popitem(last=False)
    return model
