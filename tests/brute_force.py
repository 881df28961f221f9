"""Brute-force reference implementations on dense vectors, for results that have no reference SQL query."""

import numpy as np
import pandas as pd

from shelfcast.plans import common_sql, features_sql
from tests.support import sql_to_pandas


def load_training_rows(data_dir: str) -> pd.DataFrame:
    """Load encodable history rows, indexed by ``row_id``, with ``subset``, label, ``outlet_type`` and ``vector``."""
    sql = f"SELECT v.*, outlet_type FROM ({features_sql.TRAINING_VECTORS}) v JOIN sales_history USING (row_id)"
    pdf = sql_to_pandas(sql, data_dir)
    vectors = []
    for row in pdf.itertuples():
        vector = np.zeros(row.width)
        vector[0] = row.outlet_size
        vector[row.hot_slots] = 1
        vector[-4:] = row.weight_z, row.visibility_z, row.mrp_z, row.age_z
        vectors.append(vector)
    return pdf.assign(vector=vectors).set_index("row_id")


def load_train_vectors(data_dir: str) -> np.ndarray:
    pdf = load_training_rows(data_dir)
    return np.stack(pdf[pdf.subset == "train"].vector.tolist())


def encode_with_saved_model(source: str, data_dir: str) -> np.ndarray:
    """Encode a SQL relation's records as feature vectors using the saved model."""
    return np.stack(
        sql_to_pandas(
            f"SELECT features FROM {common_sql.vectors(source)}", data_dir
        ).features.tolist()
    )


def saved_centres(data_dir: str) -> tuple[list[int], np.ndarray]:
    centroids_pdf = sql_to_pandas("FROM saved_centres ORDER BY segment_id", data_dir)
    return centroids_pdf.segment_id.tolist(), np.stack(centroids_pdf.centre.tolist())


def squared_distances(vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.square(vectors - other).sum(axis=1) for other in other_vectors], axis=1
    )


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(vectors, centroids).argmin(axis=1)


def update_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = find_nearest_centroids(vectors, centroids)
    return np.stack(
        [
            vectors[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def silhouette_scores(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each vector's silhouette score from pairwise squared distances."""
    scores = []
    for distances, label in zip(squared_distances(vectors, vectors), labels):
        peer_count = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(peer_count, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if peer_count else 0.0)
    return np.array(scores)


def squared_error(actual: pd.Series, predicted: pd.Series) -> float:
    return float(np.square(actual.to_numpy() - np.asarray(predicted)).sum())


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - squared_error(actual, predicted) / squared_error(actual, actual.mean())


def outlet_type_baseline_error(pdf: pd.DataFrame) -> float:
    """Return the squared error on labelled test rows when predicting the mean training label per outlet type."""
    labelled_pdf = pdf.dropna(subset="actual_sales")
    train_pdf = labelled_pdf[labelled_pdf.subset == "train"]
    test_pdf = labelled_pdf[labelled_pdf.subset == "test"]
    return squared_error(
        test_pdf.actual_sales,
        test_pdf.outlet_type.map(train_pdf.groupby("outlet_type").actual_sales.mean()),
    )
