"""Car park recommendations for each subscriber."""

import math
from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    sequence,
)

from tollmark.models.evaluation import publish_predictions
from tollmark.operators.cooccurrence import count_cooccurrences
from tollmark.operators.joins import skew_join, union_by_name
from tollmark.operators.ranking import top_n_per_key
from tollmark.operators.running import with_row_number
from tollmark.plans.ledger.charges import is_attributable, read_charges
from tollmark.plans.parking.stays import read_registered_stays, with_stay_locations
from tollmark.sources import Source
from tollmark.workspace import materialize, output_folder, working_data

_VISIT_KEY = ["subscription_id", "merchant_id"]
# Pseudo-count added to each merchant's visitor count to down-weight merchants with few visitors.
_PRIOR_VISITORS = 10
# Scale weights and shares to integers so sums are order-independent and near-ties rank deterministically.
_WEIGHT_SCALE = 100
_SHARE_SCALE = 100_000
_VISITS_PER_SHARD = 250_000
_SUBSCRIPTIONS_PER_MATMUL = 1024


def merchant_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2024, 6, 1),
    places: int = 5,
    shares_per_task: int = 4_000_000,
    folder: str | None = None,
) -> DataFrame:
    """Recommend the top ``places`` merchants that each subscription has not visited before the cutoff.

    Uses item-based collaborative filtering. A candidate's score sums, over the visited merchants, the share of their
    visitors who also visited the candidate, weighted by log visit count. Popularity breaks ties.
    The baseline recommends by popularity alone. Both are evaluated by the number of subscriptions that later visit
    a recommended merchant. ``shares_per_task`` limits the size of each broadcast and does not affect the result.
    """
    parking_charges = with_stay_locations(
        read_charges(spark, source, is_attributable()),
        read_registered_stays(spark, source),
        "merchant_id",
    )
    with working_data():
        visits = materialize(
            parking_charges.groupBy(*_VISIT_KEY).agg(
                count_if(col("posted_at") < cutoff).alias("visits")
            )
        )
        training_visits = visits.filter(col("visits") > 0)
        holdout_visits = visits.filter(col("visits") == 0)
        visitor_counts = training_visits.groupBy("merchant_id").agg(
            count("*").alias("audience")
        )
        merchants = materialize(
            with_row_number(visitor_counts, [desc("audience"), "merchant_id"], "rank")
        )
        interactions = skew_join(training_visits, merchants, ["merchant_id"])

        candidates = _top_unvisited_merchants(
            interactions,
            _compute_covisit_shares(interactions, merchants),
            merchants.count(),
            places,
            shares_per_task,
        )
        sort_keys = [desc("score"), asc("merchant_id")]
        recommendations = top_n_per_key(
            skew_join(candidates, merchants, ["rank"]),
            ["subscription_id"],
            sort_keys,
            places,
            "position",
        )
        popularity_baseline = skew_join(
            _most_popular_unvisited(interactions, places), merchants, ["rank"]
        )
        return publish_predictions(
            output_folder(spark, folder, "recommendations"),
            recommendations.select(
                "subscription_id", "position", "merchant_id", "score"
            ),
            lambda predictions: union_by_name(
                _count_hits(predictions, holdout_visits, "model"),
                _count_hits(popularity_baseline, holdout_visits, "baseline"),
            ),
        )


def _compute_covisit_shares(interactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the smoothed ``share`` of visitors to merchant ``rank`` who also visited merchant ``other``."""
    pairs = count_cooccurrences(interactions, "subscription_id", "rank").withColumn(
        "rank", explode(array("item_a", "item_b"))
    )
    return skew_join(pairs, merchants, ["rank"]).select(
        "rank",
        (col("item_a") + col("item_b") - col("rank")).alias("other"),
        floor(col("shared") * _SHARE_SCALE / (col("audience") + _PRIOR_VISITORS)).alias(
            "share"
        ),
    )


def _top_unvisited_merchants(
    interactions: DataFrame,
    shares: DataFrame,
    num_merchants: int,
    places: int,
    shares_per_task: int,
) -> DataFrame:
    """Return the ``rank`` and ``score`` of each subscription's top unvisited merchants per block of merchants.

    Scores are the product of the visit and share matrices. Each column block holds at most ``shares_per_task`` shares
    and is broadcast, so every candidate is scored but only the top ones are emitted as rows.
    """
    block_size = max(1, shares_per_task // max(1, num_merchants))
    num_shards = max(1, math.ceil(interactions.count() / _VISITS_PER_SHARD))
    sharded = interactions.select(
        pmod(F.hash("subscription_id"), lit(num_shards)).alias("shard"),
        "subscription_id",
        "rank",
        ceil(log1p("visits") * _WEIGHT_SCALE).alias("weight"),
    ).groupBy("shard")
    shares, block_candidates = materialize(shares), []
    for block_start in range(1, max(1, num_merchants) + 1, block_size):
        block_ranks = np.arange(
            block_start, min(block_start + block_size, num_merchants + 1)
        )
        entries = shares.filter(
            col("other").between(block_start, block_start + block_size - 1)
        ).toArrow()
        matrix = np.zeros((num_merchants + 1, len(block_ranks)))
        matrix[
            entries["rank"].to_numpy(), entries["other"].to_numpy() - block_start
        ] = entries["share"]
        score_shard = _make_shard_scorer(
            interactions.sparkSession.sparkContext.broadcast(matrix),
            block_ranks,
            places,
        )
        block_candidates.append(
            sharded.applyInArrow(
                score_shard, "subscription_id long, rank long, score double"
            )
        )
    return union_by_name(*block_candidates).withColumn(
        "score", col("score") / (_WEIGHT_SCALE * _SHARE_SCALE)
    )


def _make_shard_scorer(
    shares: Broadcast[np.ndarray], block_ranks: np.ndarray, places: int
) -> Callable[[pa.Table], pa.Table]:
    def score_shard(visits: pa.Table) -> pa.Table:
        visits = visits.sort_by("subscription_id")
        subscription_ids, subscription_indices = np.unique(
            visits["subscription_id"], return_inverse=True
        )
        visited_ranks = visits["rank"].to_numpy()
        visit_weights = visits["weight"].to_numpy()

        results = [
            pa.table(
                {
                    "subscription_id": subscription_ids[:0],
                    "rank": block_ranks[:0],
                    "score": np.zeros(0),
                }
            )
        ]
        for offset in range(0, len(subscription_ids), _SUBSCRIPTIONS_PER_MATMUL):
            batch_ids = subscription_ids[offset : offset + _SUBSCRIPTIONS_PER_MATMUL]
            row_slice = slice(
                *np.searchsorted(
                    subscription_indices, [offset, offset + len(batch_ids)]
                )
            )
            weight_matrix = np.zeros((len(batch_ids), len(shares.value)))
            weight_matrix[
                subscription_indices[row_slice] - offset, visited_ranks[row_slice]
            ] = visit_weights[row_slice]
            scores = np.where(
                weight_matrix[:, block_ranks] > 0,
                0,
                weight_matrix @ shares.value + 1 / (block_ranks + 1),
            )
            threshold_index = max(0, len(block_ranks) - places)
            thresholds = np.partition(scores, threshold_index, axis=1)[
                :, [threshold_index]
            ]
            row, column = np.nonzero((scores >= thresholds) & (scores > 0))
            results.append(
                pa.table(
                    {
                        "subscription_id": batch_ids[row],
                        "rank": block_ranks[column],
                        "score": scores[row, column],
                    }
                )
            )
        return pa.concat_tables(results)

    return score_shard


def _most_popular_unvisited(interactions: DataFrame, places: int) -> DataFrame:
    """Return each subscription's most popular unvisited merchants. The merchant count bounds ``collect_list``."""
    unvisited = array_except(
        sequence(lit(1), count("*") + places), collect_list("rank")
    )
    return (
        interactions.groupBy("subscription_id")
        .agg(F.slice(unvisited, 1, places).alias("ranks"))
        .select("subscription_id", explode("ranks").alias("rank"))
    )


def _count_hits(
    recommendations: DataFrame, holdout_visits: DataFrame, scorer: str
) -> DataFrame:
    return recommendations.join(holdout_visits, _VISIT_KEY).agg(
        lit(scorer).alias("scorer"),
        lit("hits").alias("metric"),
        count_distinct("subscription_id").cast("double").alias("value"),
    )
