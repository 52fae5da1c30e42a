"""Customer segmentation job: build features, train and save a model, assign and profile segments."""

from datetime import date

from pyspark.sql import DataFrame

from tillwise.models.segment_model import (
    SegmentModel,
    assign_segments,
    load_model,
    save_model,
)
from tillwise.models.segment_reports import segment_profile
from tillwise.models.segment_training import SEGMENT_COUNT, fit_segments
from tillwise.plans.reports import RFM_FEATURES, replace_rfm_features
from tillwise.sources.warehouse import Warehouse

RFM_SEGMENTS = "rfm_segments"
DEFAULT_MODEL = "customer_segments"


def publish_model(
    model: SegmentModel, warehouse: Warehouse, name: str = DEFAULT_MODEL
) -> None:
    """Save a model and its scaling parameters under ``name``, replacing any existing one."""
    save_model(warehouse.spark, model, warehouse.folder("models", name))


def load_published_model(
    warehouse: Warehouse, name: str = DEFAULT_MODEL
) -> SegmentModel:
    """Load the model saved under ``name``."""
    return load_model(warehouse.spark, warehouse.folder("models", name))


def train_model(
    warehouse: Warehouse, k: int = SEGMENT_COUNT, log_scale: bool = False
) -> None:
    """Fit a segmentation model on the stored feature table, and publish it."""
    publish_model(
        fit_segments(warehouse.read(RFM_FEATURES), k, log_scale=log_scale), warehouse
    )


def replace_segments(warehouse: Warehouse) -> DataFrame:
    """Score the stored features with the published model; replace and return the segment table."""
    segments = assign_segments(
        load_published_model(warehouse), warehouse.read(RFM_FEATURES)
    )
    return warehouse.replace(RFM_SEGMENTS, segments)


def segment_customers(
    tx: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    k: int = SEGMENT_COUNT,
    log_scale: bool = False,
) -> DataFrame:
    """Rebuild the features, the model and the segment table, and return the segment profile."""
    replace_rfm_features(tx, warehouse, as_of)
    train_model(warehouse, k, log_scale)
    return segment_profile(replace_segments(warehouse))
