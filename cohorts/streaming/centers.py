"""Streaming updates of cluster centers from user features, with one mini-batch step per micro-batch."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohorts.functions.frames import create_local_df
from cohorts.operators.minibatch import RunningCenters
from cohorts.operators.scaling import ClusterModel
from cohorts.sources.store import Store, Transaction
from cohorts.streaming.batches import build_exactly_once_writer

CENTERS = "live_centers"


def follow_centers(
    features_df: DataFrame, model: ClusterModel, store: Store
) -> DataStreamWriter:
    """Build a writer that updates the stored centers, using ``model`` for the initial centers and feature scaling."""
    feature_names = model.scaler.features
    if CENTERS not in store.snapshot():
        store.put(
            CENTERS,
            _centers_to_dataframe(
                store.spark, RunningCenters.starting_at(model.centers), feature_names
            ),
        )

    def update_centers(batch_df: DataFrame, txn: Transaction) -> None:
        state = _centers_from_dataframe(txn.read(CENTERS), feature_names).learn(
            model.scaler.points(batch_df)
        )
        txn.replace(CENTERS, _centers_to_dataframe(store.spark, state, feature_names))

    return build_exactly_once_writer(
        features_df, store, "follow_centers", update_centers
    )


def read_current_centers(store: Store) -> DataFrame:
    """Read the ``center`` coordinate for each ``cluster`` and ``feature``, along with the cluster's ``weight``."""
    return store.read(CENTERS)


def _centers_to_dataframe(
    spark: SparkSession, state: RunningCenters, feature_names: tuple[str, ...]
) -> DataFrame:
    rows = [
        (
            cluster,
            feature_names[feature_index],
            float(coordinate),
            int(state.weights[cluster]),
        )
        for (cluster, feature_index), coordinate in np.ndenumerate(state.centers)
    ]
    return create_local_df(
        spark, rows, "cluster int, feature string, center double, weight bigint"
    )


def _centers_from_dataframe(
    centers_df: DataFrame, feature_names: tuple[str, ...]
) -> RunningCenters:
    rows = sorted(
        centers_df.collect(),
        key=lambda row: (row.cluster, feature_names.index(row.feature)),
    )
    centers = np.array([row.center for row in rows]).reshape(-1, len(feature_names))
    return RunningCenters(
        centers,
        np.array([row.weight for row in rows[:: len(feature_names)]], dtype=float),
    )
