"""Explain predictions with per-feature Shapley values relative to a baseline game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from panelcast.models.boosted_model import BoostedModel
from panelcast.operators.joins import LookupTable
from panelcast.operators.layout import unpivot_cases
from panelcast.operators.medians import compute_lower_medians
from panelcast.session import get_shuffle_partitions
from panelcast.sources.schemas import EXPLANATIONS
from panelcast.sources.storage import materialize
from panelcast.sources.tables import create_local_dataframe


def explain_requests(
    requests: DataFrame, train_df: DataFrame, model: BoostedModel | None
) -> DataFrame:
    """Return one row per request and feature. ``requests`` must include the model inputs.

    The baseline is each feature's lower median over ``train_df``. ``effect`` is the feature's
    exact Shapley value for the log of the expected shots, so a request's effects sum to
    ``ln(expected_shots / base_shots)``. The result is empty without a model or training rows.

    Requests often repeat, so feature vectors are deduplicated and each is explained once.
    """
    spark = requests.sparkSession
    baseline = compute_lower_medians(train_df, model.inputs) if model else {}
    if not baseline or None in baseline.values():
        return create_local_dataframe(spark, [], EXPLANATIONS)

    input_struct = struct(*(col(name).cast("double").alias(name) for name in baseline))
    request_inputs = materialize(
        requests.select("request_id", input_struct.alias("inputs")), "explained-inputs"
    )
    distinct_inputs = (
        request_inputs.select("inputs")
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    output_columns = model.effects(baseline).alias("effects"), model.prediction().alias(
        "expected_shots"
    )
    explanations = distinct_inputs.select("inputs", "inputs.*").select(
        "inputs", *output_columns
    )
    columns_by_feature = {
        name: {
            "input_value": col("inputs")[name],
            "baseline_value": lit(baseline_value),
            "effect": col("effects")[index],
        }
        for index, (name, baseline_value) in enumerate(baseline.items())
    }
    base_shots = lit(model.expected_at(baseline)).alias("base_shots")
    joined_df = LookupTable(explanations, "inputs").join_to(
        request_inputs, "request_id", keys_of=request_inputs
    )
    unpivoted_features = unpivot_cases("feature", columns_by_feature)
    return joined_df.select(
        "request_id", unpivoted_features, base_shots, "expected_shots"
    )
