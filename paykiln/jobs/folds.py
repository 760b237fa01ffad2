"""Store the training and validation sets of a time-based holdout."""

from pyspark.sql import DataFrame

from paykiln.operators.timeline import HoldoutConfig
from paykiln.session import map_concurrently
from paykiln.storage.store import Store


def store_folds(
    store: Store, transactions_df: DataFrame, holdout: HoldoutConfig
) -> None:
    """Publish the ``fit`` and ``validation`` tables together, each with all input columns."""
    fold_filters = {"fit": holdout.is_fit(), "validation": holdout.is_validation()}
    with store.draft() as draft:
        map_concurrently(
            store.spark,
            lambda fold: draft.replace(fold, transactions_df.where(fold_filters[fold])),
            fold_filters,
        )
        draft.publish()
