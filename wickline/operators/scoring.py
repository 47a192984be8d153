"""Score rows with per-symbol models.

The total size of the bundles grows with the number of symbols, so they don't fit in a single task. Instead, each
symbol's rows are split into shards of bounded size, and each shard is cogrouped with one copy of the symbol's trees.
The trees are much larger than the rows, so they are shuffled only once, with the manifest unioned in as a separate row.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.kernels.arrow import append_columns, to_floats, to_matrix
from wickline.kernels.trees import TreeEnsemble
from wickline.operators.blocks import block_number, broadcast_keys_if_small
from wickline.operators.bundles import Bundles
from wickline.operators.datasets import Features
from wickline.schemas import (
    FEATURE_VALUES,
    MODELS,
    SCALER_FIELDS,
    SCORE_COLUMNS,
    VOTE_COLUMNS,
    to_ddl,
    fields_of_type,
)
from wickline.session import materialize, repartition_for_compute

SHARD_COLUMN = "_shard"
HAS_VOTES = f"coalesce({', '.join(VOTE_COLUMNS)}) IS NOT NULL"


def score(
    rows: DataFrame,
    bundles: Bundles,
    columns: Features,
    keep_scores: bool = False,
    carry: Sequence[str] = (),
    shards: DataFrame | None = None,
) -> DataFrame:
    """Add each model's predicted class as ``vote_<model>``, or null if the model or a usable bundle is missing.

    Manifest features listed in ``columns`` are read from the row; all others default to 0 before scaling. If a symbol
    may have many rows, ``rows`` must include ``SHARD_COLUMN``. It is then scanned twice, unless ``shards`` supplies a
    cheaper DataFrame with all its shard keys. ``keep_scores`` also adds the raw class scores as
    ``<model>_score_<class>``, and ``carry`` lists additional manifest columns to include in the output.
    """
    keys = list(bundles.keys)
    manifests = bundles.sound_manifests().select(
        *dict.fromkeys([*keys, *SCALER_FIELDS, *carry])
    )
    trees = bundles.known_trees().select(*keys, "model", "tree_id", "nodes")
    # Use empty arrays because Spark is very slow to convert a mostly null array column to Arrow.
    empty_arrays = {
        name: F.array().cast(sql_type)
        for name, sql_type in manifests.dtypes
        if sql_type.startswith("array")
    }
    models = trees.withColumns(empty_arrays).unionByName(
        manifests.dropna(subset=keys), allowMissingColumns=True
    )
    group_keys = keys
    if SHARD_COLUMN in rows.columns:
        group_keys = [*keys, SHARD_COLUMN]
        shards = materialize(
            (rows if shards is None else shards).select(*group_keys).distinct()
        )
        models = models.join(broadcast_keys_if_small(shards, shards.count()), keys)
    # Alias the keys: the two sides of a cogroup can't share a column, and the shard keys here derive from ``rows``.
    key_aliases = {key: f"tree_{key}" for key in group_keys}
    models = (
        repartition_for_compute(models, *group_keys)
        .withColumnsRenamed(key_aliases)
        .groupBy(*key_aliases.values())
    )
    score_names = (
        [f"{model}_{name}" for model in MODELS for name in SCORE_COLUMNS]
        if keep_scores
        else []
    )

    def score_shard(shard: pa.Table, bundle: pa.Table) -> pa.Table:
        new_columns = dict.fromkeys(VOTE_COLUMNS, pa.nulls(len(shard), pa.int32()))
        new_columns |= dict.fromkeys(score_names, pa.nulls(len(shard), pa.float64()))
        manifest = bundle.drop_columns("nodes").filter(bundle["model"].is_null())
        available_models = (
            bundle["model"].unique().drop_null().to_pylist() if len(manifest) else []
        )
        manifest_indices = pa.repeat(
            pa.scalar(0 if available_models else None, pa.int32()), len(shard)
        )
        new_columns |= {name: manifest[name].take(manifest_indices) for name in carry}
        if len(shard) and available_models:
            scaled_features = _scale_features(
                shard, columns, *(manifest[name][0].as_py() for name in SCALER_FIELDS)
            )
            for model in available_models:
                model_trees = (
                    bundle.select(["tree_id", "nodes"])
                    .filter(pc.equal(bundle["model"], model))
                    .sort_by("tree_id")
                )
                scores = TreeEnsemble(
                    model_trees["nodes"].combine_chunks()
                ).class_scores(scaled_features)
                new_columns[f"vote_{model}"] = pa.array(
                    scores.argmax(axis=1), pa.int32()
                )
                if keep_scores:
                    new_columns |= {
                        f"{model}_{name}": pa.array(values)
                        for name, values in zip(SCORE_COLUMNS, scores.T)
                    }
        return append_columns(shard, new_columns)

    fields = (
        dict(rows.dtypes)
        | fields_of_type(VOTE_COLUMNS, "int")
        | fields_of_type(score_names, "double")
    )
    fields |= {name: sql_type for name, sql_type in manifests.dtypes if name in carry}
    return (
        repartition_for_compute(rows, *group_keys)
        .groupBy(*group_keys)
        .cogroup(models)
        .applyInArrow(score_shard, to_ddl(fields))
        .drop(SHARD_COLUMN)
    )


def score_candles(
    rows: DataFrame, bundles: Bundles, columns: Features, **options
) -> DataFrame:
    """Score stored or materialized candle rows, sharded by time block, and drop rows without votes."""
    return score(
        rows.withColumn(SHARD_COLUMN, block_number(rows)), bundles, columns, **options
    ).filter(HAS_VOTES)


def unpivot_model_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per scored row and model, with the class scores and the resulting ``prediction``."""
    stack_args = ", ".join(
        f"'{model}', {', '.join(f'{model}_{name}' for name in SCORE_COLUMNS)}, {vote}"
        for model, vote in zip(MODELS, VOTE_COLUMNS)
    )
    stacked = F.expr(
        f"stack({len(MODELS)}, {stack_args}) AS (model, {', '.join(SCORE_COLUMNS)}, prediction)"
    )
    return scored.select(*keys, stacked).filter("prediction IS NOT NULL")


def _scale_features(
    shard: pa.Table,
    columns: Features,
    features: list[str],
    means: list[float],
    scales: list[float],
) -> np.ndarray:
    if columns is None:
        return (to_matrix(shard[FEATURE_VALUES]) - means) / scales
    values = [
        to_floats(shard[name]) if name in columns else np.zeros(len(shard))
        for name in features
    ]
    return (np.column_stack(values) - means) / scales
