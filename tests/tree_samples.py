"""Labelled sample data for tree ensemble tests."""

import numpy as np
import pyarrow as pa

from riskloom.ml.models import TrainingSet
from riskloom.ml.preprocessing import Preprocessor
from tests.helpers import as_pandas

PREPROCESSOR = Preprocessor(["debts", "age", "noise"], ["zone"], ["first_time"])


def applicants(spark, num_rows, seed):
    """Generate synthetic applicants. Numeric cardinality is at most the bin count, so all learners share split candidates."""
    rng = np.random.default_rng(seed)
    debts, age, noise = rng.integers(0, 30, (3, num_rows)).astype(float)
    zone = rng.choice(list("abcd"), num_rows)
    first_time = rng.integers(0, 2, num_rows)
    risk = (
        debts / 5
        - age / 12
        + 2 * (zone == "c")
        + first_time
        - 4
        + rng.logistic(size=num_rows)
    )
    feature_columns = {
        "debts": debts,
        "age": age,
        "noise": noise,
        "zone": zone,
        "first_time": first_time,
    }
    id_and_label_columns = {
        "applicant_id": np.arange(num_rows).astype(str),
        "defaut_paiement": (risk > 0).astype(np.int32),
    }
    return spark.createDataFrame(
        pa.table(id_and_label_columns | feature_columns)
    ).coalesce(2)


def make_vector_and_entry_datasets(df):
    """Return the same training set as materialized vectors for MLlib and as entries for block-based training."""
    vector_dataset = TrainingSet.prepare(df, PREPROCESSOR)
    return vector_dataset, TrainingSet.unstored(
        df, vector_dataset.preprocessing, vector_dataset.sizes
    )


def scores(model, df):
    return as_pandas(model.score(df)).set_index("applicant_id").sort_index()
