"""Product recommendations using collaborative filtering on purchase history."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence

from tillstream.functions.calendar import parse_date_prefix
from tillstream.operators.inner_products import get_top_inner_products
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import with_global_row_number, top_k_per_key
from tillstream.session import run_concurrently, materialize

# Purchases per buyer are sparse, so use a high confidence weight and strong regularisation.
_ALS_PARAMS = {
    "rank": 32,
    "alpha": 20.0,
    "regParam": 1.0,
    "maxIter": 6,
    "implicitPrefs": True,
    "seed": 0,
}
_PURCHASE_KEY = ["user_id", "sku_id"]


@dataclass(frozen=True)
class HitRateReport:
    """Number of known buyers with held-out purchases, and how many of them bought a recommended SKU."""

    test_users: int
    hits: int
    best_seller_hits: int


def get_first_purchases(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the first purchase ``day`` for each user and SKU."""
    day = parse_date_prefix(col("create_time")).alias("day")
    orders = (
        headers.select(col("id").alias("order_id"), "user_id", day).dropna().distinct()
    )
    purchases = lookup(
        lines.select("order_id", "sku_id").dropna(), orders, "order_id", "inner"
    )
    return purchases.groupBy(*_PURCHASE_KEY).agg(F.min("day").alias("day"))


class Recommender:
    """Matrix factorisation model trained on all :func:`get_first_purchases` rows before ``cutoff``.

    Uses implicit-feedback ALS (Hu, Koren and Volinsky, 2008), which never enumerates item pairs,
    so training cost is linear in the number of purchases, however many a single buyer has.
    """

    def __init__(self, purchases: DataFrame, cutoff: date):
        purchases = materialize(purchases)
        self._history = purchases.where(col("day") < lit(cutoff))
        self._held_out = purchases.where(col("day") >= lit(cutoff))

        def build_index(key_col: str, index_col: str) -> DataFrame:
            counts = materialize(self._history.groupBy(key_col).count())
            return materialize(
                with_global_row_number(
                    counts, [-col("count"), col(key_col)], index_col
                ).withColumn(index_col, -col(index_col))
            )

        # Use negated ranks as ids: ALS needs small integer ids, and ties go to the highest id.
        self._buyers, self._charts = run_concurrently(
            purchases.sparkSession,
            lambda: build_index("user_id", "user"),
            lambda: build_index("sku_id", "item").drop("count"),
        )

    def recommend(self, count: int = 10) -> DataFrame:
        """Return the top ``count`` unpurchased SKUs for each known buyer, or all of them if fewer exist."""
        if self._buyers.isEmpty():
            return self.best_sellers(count)
        interactions = lookup(
            lookup(self._history, self._buyers, "user_id"), self._charts, "sku_id"
        )
        num_blocks = interactions.sparkSession.sparkContext.defaultParallelism
        model = ALS(
            **_ALS_PARAMS, numUserBlocks=num_blocks, numItemBlocks=num_blocks
        ).fit(interactions.withColumn("rating", lit(1.0)))

        exclusions = interactions.select(
            col("user").cast("int").alias("seeker"),
            col("item").cast("int").alias("offer"),
        )
        top_items = get_top_inner_products(
            model.userFactors, model.itemFactors, exclusions, count
        )
        candidates = top_items.withColumnsRenamed(
            {"seeker": "user", "offer": "item"}
        ).join(self._buyers, "user")
        return _rank_recommendations(
            self._articles(candidates.withColumn("score", col("score").cast("double"))),
            count,
        )

    def best_sellers(self, count: int = 10) -> DataFrame:
        """Return the popularity baseline: the best-selling SKUs that each known buyer has not yet purchased."""
        candidates = self._buyers.select(
            "user_id", explode(sequence(lit(1), col("count") + count)).alias("rank")
        )
        candidates = self._articles(
            candidates.withColumns({"item": -col("rank"), "score": 1 / col("rank")})
        )
        return _rank_recommendations(
            candidates.join(self._history, _PURCHASE_KEY, "left_anti"), count
        )

    def evaluate(self, recommendations: DataFrame, count: int = 10) -> HitRateReport:
        """Evaluate the recommendations and the baseline against purchases on or after the cutoff."""
        test_df = lookup(self._held_out, self._buyers, "user_id", "left_semi")
        for name, predictions in (
            ("model", recommendations),
            ("baseline", self.best_sellers(count)),
        ):
            test_df = test_df.join(
                predictions.select(*_PURCHASE_KEY, lit(True).alias(name)),
                _PURCHASE_KEY,
                "left",
            )
        user_hits = test_df.groupBy("user_id").agg(
            F.max("model").alias("model"), F.max("baseline").alias("baseline")
        )
        return HitRateReport(
            *user_hits.agg(F.count("*"), F.count("model"), F.count("baseline")).first()
        )

    def _articles(self, candidates: DataFrame) -> DataFrame:
        return lookup(candidates, self._charts, "item", "inner")


def _rank_recommendations(candidates: DataFrame, count: int) -> DataFrame:
    top_items = top_k_per_key(candidates, ["user_id"], [desc("score"), "sku_id"], count)
    return top_items.select("user_id", "place", "sku_id", "score")
