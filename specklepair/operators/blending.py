"""The mix of forest and boosted probabilities that fits labeled validation rows best.

The losses of all weights of the grid are averaged in one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specklepair.functions.ids import format_pair_id, threshold
from specklepair.operators.scores import bce, latest_run

STEPS = 20
#: Decimals to which losses and probabilities are compared, so that rounding decides nothing.
LOSS_DECIMALS, PROBABILITY_DECIMALS = 12, 9


def mix(weight: float) -> Column:
    return F.lit(weight) * F.col("p_forest") + F.lit(1 - weight) * F.col("p_boosted")


def both_scores(manifest: DataFrame, scores: DataFrame) -> DataFrame:
    """Manifest rows with p_forest and p_boosted: the newest score of each run, null where it is
    absent, NaN or outside 0 to 1."""
    rows = manifest
    for run, name in (("forest_v3", "p_forest"), ("boosted_v3", "p_boosted")):
        p = F.col("prob_original")
        found = latest_run(scores, run).where(~F.isnan(p) & p.between(0, 1)).select("row_id", p.alias(name))
        rows = rows.join(found, "row_id", "left")
    return rows


def weight_losses(rows: DataFrame) -> DataFrame:
    """Mean log loss of every weight over labeled validation rows with both scores."""
    usable = rows.where((F.col("split") == "validation") & F.col("label").isin(0, 1) &
                        F.col("p_forest").isNotNull() & F.col("p_boosted").isNotNull())
    weights = [k / STEPS for k in range(STEPS + 1)]
    y = F.col("label").cast("double")
    losses = usable.agg(*[F.avg(bce(mix(w), y)).alias(f"w{k}") for k, w in enumerate(weights)])
    return losses.select(F.explode(F.array(*[
        F.struct(F.lit(w).alias("weight"), F.col(f"w{k}").alias("loss")) for k, w in enumerate(weights)])).alias("l")
    ).select("l.*")


def best_weight(losses: DataFrame) -> float:
    """The weight of least loss; of equal ones the nearest to a half, then the smaller."""
    found = losses.where("loss is not null").orderBy(
        F.round("loss", LOSS_DECIMALS), F.round(F.abs(F.col("weight") - 0.5), 6), "weight").first()
    return found["weight"] if found else 0.5


def blend(rows: DataFrame, weight: float) -> DataFrame:
    """Test rows with the mixed probability, or the one score there is, and its label."""
    p = F.coalesce(mix(weight), F.col("p_forest"), F.col("p_boosted"))
    return rows.where(F.col("split") == "test").select(
        "row_id", format_pair_id(F.col("id_noise_1"), F.col("id_noise_2")).alias("id_pair"),
        F.lit(weight).alias("weight"), p.alias("probability"),
        threshold(F.round(p, PROBABILITY_DECIMALS)).alias("label"))
