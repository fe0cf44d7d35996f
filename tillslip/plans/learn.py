"""Learned models over the warehouse.

Brand from description
    A multinomial naive Bayes classifier over description tokens, trained and
    applied with joins and aggregations: the model is two tables (per-brand
    base terms, per token-and-brand weights) and the score of a brand for a line
    is a sum over their common tokens.
    Candidates are the brands sharing at least one vocabulary token with the
    line; a line without any gets no prediction.  Every distinct description is
    counted and scored once, however many lines carry it.

Receipt rejection
    An MLlib logistic regression over receipt, item and user-history features,
    trained on accepted versus rejected receipts and applied to submitted ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.operators.sizing import maybe_broadcast
from tillslip.operators.skew import join_around_hot_keys
from tillslip.plans.model import Warehouse
from tillslip.sources.tables import materialize

SMOOTHING = 1.0
#: A word of more brands than this is common.
COMMON_BRANDS = 100
#: Brands and patterns of common words that are weighed together.
BLOCK_BRANDS, BLOCK_PATTERNS = 4096, 8192


def holdout_flag(receipt_id) -> F.Column:
    """Lines of receipts whose id ends in '0' or '1' are held out of training."""
    return F.substring(receipt_id, -1, 1).isin("0", "1")


def description_tokens(lines: DataFrame) -> DataFrame:
    """(description, token, n): lower-cased alphanumeric tokens of each distinct description."""
    words = F.split(F.lower(F.col("description")), r"[^a-z0-9]+")
    exploded = lines.select("description").distinct().select(
        "description", F.explode(words).alias("token"))
    return (exploded.where(F.length("token") > 0)
            .groupBy("description", "token").agg(F.count(F.lit(1)).alias("n")))


def exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of its terms."""
    return F.sum(value.cast("decimal(28,12)")).cast("double")


def train_brand_model(training: DataFrame, alpha: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Fit naive Bayes on labelled lines (receipt_id, item_pos, description, label).

    Returns ``weights`` (token, label, weight = log((n+alpha)/alpha)) and
    ``brands`` (label, prior_term = log prior, per_token = log(alpha/(N+alpha V))),
    both written to the shared checkpoint folder: scoring reads them often.
    """
    lines = training.groupBy("description", "label").agg(F.count(F.lit(1)).alias("lines"))
    tokens = description_tokens(training).join(lines, "description")
    kept = materialize(tokens.groupBy("token", "label").agg(
        F.sum(F.col("n") * F.col("lines")).alias("n_tb")), "brand_model_counts")
    lines_per_brand = materialize(training.groupBy("label").agg(
        F.count(F.lit(1)).alias("lines")), "brand_model_lines")
    stats = lines_per_brand.agg(F.count(F.lit(1)).alias("brands"),
                                F.sum("lines").alias("lines")).first()
    n_brands, total_lines = int(stats["brands"]), int(stats["lines"] or 0)
    vocab_size = kept.select("token").distinct().count()
    weights = kept.select("token", "label",
                          (F.log(F.col("n_tb") + alpha) - math.log(alpha)).alias("weight"))
    tokens_per_brand = kept.groupBy("label").agg(F.sum("n_tb").alias("n_b"))
    brands = lines_per_brand.join(tokens_per_brand, "label", "left").select(
        "label",
        (F.log("lines") - math.log(max(total_lines, 1))).alias("prior_term"),
        (F.lit(math.log(alpha)) - F.log(F.coalesce("n_b", F.lit(0)) + alpha * vocab_size))
        .alias("per_token"))
    return (materialize(weights, "brand_model_weights"),
            materialize(brands, "brand_model_brands"))


def best_by_common_words(patterns: DataFrame, weights: DataFrame, brands: DataFrame) -> DataFrame:
    """Per pattern of common words, the brand that these words alone favour: (pattern, top, top_label, rest).

    ``top`` is its score and ``rest`` the sum of e^(score - top) over all brands that share a
    word with the pattern.  Common words stand in very many brands, so patterns and brands are
    dealt into blocks, and each pair of blocks is weighed with arrays instead of joined rows.
    """
    blocks = brands.count() // BLOCK_BRANDS + 1
    chunks = patterns.count() // BLOCK_PATTERNS + 1
    in_block = Window.partitionBy("block").orderBy("label")
    placed = materialize(brands.withColumn("block", F.pmod(F.xxhash64("label"), F.lit(blocks))).withColumn(
        "at", F.row_number().over(in_block) - 1), "brand_blocks")
    brand = F.sort_array(F.collect_list(F.struct("at", "label", "prior_term", "per_token")))
    own = placed.groupBy("block").agg(brand.alias("b")).select(
        "block", "b.label", "b.prior_term", "b.per_token")
    words = weights.join(placed.select("label", "block", "at"), "label").groupBy("block", "token").agg(
        F.collect_list(F.struct("at", "weight")).alias("w")).select("block", "token", "w.at", "w.weight")
    numbers = lambda n, name: patterns.sparkSession.range(n).select(F.col("id").alias(name))
    tables = own.unionByName(words, allowMissingColumns=True).crossJoin(F.broadcast(numbers(chunks, "chunk")))
    dealt = patterns.select("pattern", F.pmod(F.xxhash64("pattern"), F.lit(chunks)).alias("chunk")).crossJoin(
        F.broadcast(numbers(blocks, "block")))

    def weigh(dealt: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        found = []
        is_own = tables["token"].isna()
        by_word = {t: (at, w) for t, at, w in tables.loc[~is_own, ["token", "at", "weight"]].itertuples(index=False)}
        for labels, prior, per_token in tables.loc[is_own, ["label", "prior_term", "per_token"]].itertuples(index=False):
            for pattern in dealt["pattern"]:
                length, *counted = pattern.split(" ")
                match = np.zeros(len(labels))
                for token, n in (word.split(":") for word in counted):
                    if token in by_word:
                        at, weight = by_word[token]
                        match[at] += int(n) * weight
                sharing = np.flatnonzero(match)
                if len(sharing):
                    score = prior[sharing] + int(length) * per_token[sharing] + match[sharing]
                    best = score.argmax()
                    found.append((pattern, score[best], labels[sharing[best]], np.exp(score - score[best]).sum()))
        return pd.DataFrame(found, columns=["pattern", "top", "top_label", "rest"])

    per_block = materialize(dealt.groupBy("block", "chunk").cogroup(tables.groupBy("block", "chunk")).applyInPandas(
        weigh, "pattern string, top double, top_label string, rest double"), "common_words")
    best = per_block.groupBy("pattern").agg(F.min(F.struct(-F.col("top"), "top_label")).alias("best")).select(
        "pattern", (-F.col("best.col1")).alias("best"), F.col("best.top_label").alias("best_label"))
    return per_block.join(best, "pattern").groupBy("pattern", F.col("best").alias("top"), F.col("best_label").alias(
        "top_label")).agg(exact_sum(F.col("rest") * F.exp(F.col("top") - F.col("best"))).alias("rest"))


def predict_brands(lines: DataFrame, weights: DataFrame, brands: DataFrame,
                   brand_bound=None) -> DataFrame:
    """Best candidate brand per line and its posterior among candidates.

    Words of at most ``COMMON_BRANDS`` brands are joined to the weights of these brands.  The
    other words are common and recur in the same patterns, so all their brands are weighed
    once per pattern.  Of those only the best and a sum are needed, in which the brands found
    by a rarer word are replaced by their full score.
    """
    spread = weights.groupBy("token").agg((F.count(F.lit(1)) > COMMON_BRANDS).alias("common"))
    tokens = materialize(description_tokens(lines).join(spread, "token"), "description_tokens")
    common_words = F.sort_array(F.collect_list(F.when(F.col("common"), F.struct("token", "n"))))
    texts = materialize(tokens.groupBy("description").agg(
        F.sum("n").alias("length"), common_words.alias("words")).withColumn("pattern", F.when(
            F.size("words") > 0, F.concat_ws(" ", F.col("length").cast("string"), F.transform(
                "words", lambda w: F.concat_ws(":", w["token"], w["n"].cast("string")))))), "description_words")
    by_common = best_by_common_words(
        texts.where(F.col("pattern").isNotNull()).select("pattern").distinct(),
        weights.join(spread.where("common"), "token", "left_semi"), brands)

    by_rare = tokens.where(~F.col("common")).join(weights, "token").groupBy("description", "label").agg(
        exact_sum(F.col("n") * F.col("weight")).alias("_rare"))
    matched = by_rare.join(texts, "description").select(
        "description", "label", "_rare", "length", F.inline_outer("words")).join(
        weights, ["token", "label"], "left").groupBy("description", "label", "_rare", "length").agg(
        exact_sum(F.col("n") * F.col("weight")).alias("_common"))
    base = F.col("prior_term") + F.col("length") * F.col("per_token") + F.coalesce("_common", F.lit(0.0))
    near = matched.join(maybe_broadcast(brands, brand_bound), "label").groupBy("description").agg(F.sort_array(
        F.collect_list(F.struct((-(base + F.col("_rare"))).alias("cost"), "label", F.when(
            F.col("_common").isNotNull(), base).alias("without_rare")))).alias("near"))

    first = F.col("near")[0]
    by_words = F.col("top").isNotNull() & (first.isNull() | (F.struct(-F.col("top"), "top_label")
                                                             < F.struct(first["cost"], first["label"])))
    best = F.when(by_words, F.col("top")).otherwise(-first["cost"])
    replaced = F.aggregate("near", F.lit(0.0), lambda z, b: z + F.exp(-b["cost"] - F.col("best")) - F.coalesce(
        F.exp(b["without_rare"] - F.col("best")), F.lit(0.0)))
    total = (F.coalesce(F.col("rest") * F.exp(F.col("top") - F.col("best")), F.lit(0.0))
             + F.coalesce(replaced, F.lit(0.0)))
    predicted = texts.select("description", "pattern").join(by_common, "pattern", "left").join(
        near, "description", "left").withColumn("best", best).select(
        "description", F.when(by_words, F.col("top_label")).otherwise(first["label"]).alias("predicted_brand"),
        (F.lit(1.0) / F.greatest(total, F.lit(1.0))).alias("score"))
    return lines.select("receipt_id", "item_pos", "description").join(
        predicted, "description", "left").select(
        "receipt_id", "item_pos", "predicted_brand",
        F.coalesce("score", F.lit(0.0)).alias("score"))


def learn_brand_from_description(wh: Warehouse, model_path: str | None = None) -> DataFrame:
    """Train on barcode-matched lines, predict held-out and unbranded lines.

    Item lines are labelled in one pass (a left join to the brand names) and
    written once; training, holdout and unlabelled lines are read from it.
    With ``model_path``, the model tables and its holdout accuracy are saved.
    """
    items = wh.fct_items.select("receipt_id", "item_pos", "barcode", "description")
    lines = materialize(items.join(wh.brands_for_join(("name",)), "barcode", "left").select(
        "receipt_id", "item_pos", "description", F.col("name").alias("label")), "brand_lines")
    is_holdout = holdout_flag(F.col("receipt_id"))
    labelled = lines.where(F.col("label").isNotNull())
    training = labelled.where(~is_holdout & F.col("description").isNotNull())
    holdout = labelled.where(is_holdout)
    unlabelled = lines.where(F.col("label").isNull() & F.col("description").isNotNull())
    weights, brands = train_brand_model(training)
    targets = (holdout.select("receipt_id", "item_pos", "description",
                              F.lit(True).alias("is_holdout"))
               .unionByName(unlabelled.select("receipt_id", "item_pos", "description",
                                              F.lit(False).alias("is_holdout"))))
    predicted = predict_brands(targets, weights, brands, wh.brand_bound)
    result = targets.select("receipt_id", "item_pos", "is_holdout").join(
        predicted, ["receipt_id", "item_pos"]).select(
        "receipt_id", "item_pos", "is_holdout", "predicted_brand", "score")
    result = materialize(result, "brand_predictions")
    if model_path:
        weights.write.mode("overwrite").parquet(f"{model_path}/weights")
        brands.write.mode("overwrite").parquet(f"{model_path}/brands")
        holdout_accuracy(result, holdout).write.mode("overwrite").parquet(
            f"{model_path}/metrics")
    return result


def holdout_accuracy(result: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row: held-out lines and the share predicted correctly (null = wrong)."""
    joined = result.where("is_holdout").join(
        holdout.select("receipt_id", "item_pos", "label"), ["receipt_id", "item_pos"])
    return joined.agg(
        F.count(F.lit(1)).alias("holdout_lines"),
        (F.count_if(F.col("predicted_brand") == F.col("label"))
         / F.count(F.lit(1))).alias("holdout_accuracy"))


# --- rejection risk ------------------------------------------------------------

REJECTION_FEATURES = ("total_spent", "purchased_item_count", "item_lines", "item_spend", "spend_gap",
                      "count_gap", "unbranded_share", "hours_scan_to_purchase",
                      "user_other_receipts", "user_other_rejected_share")


def rejection_features(wh: Warehouse) -> DataFrame:
    """One row per receipt: numeric features and the status.

    Points are left out: they are awarded when a receipt is decided.

    User history uses the user's other receipts (all receipts minus this one),
    computed from per-user totals, so no window is partitioned by a user.
    """
    items = wh.fct_items.join(
        wh.brands_for_join(()).withColumn("_branded", F.lit(1)), "barcode", "left")
    per_receipt = items.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.sum("final_price").cast("double").alias("item_spend"),
        F.sum("quantity_purchased").alias("_quantity"),
        F.avg(F.coalesce("_branded", F.lit(0))).alias("_branded_share"))
    # Written once, as the totals per user and the join around hot users read it again.
    receipts = materialize(wh.fct_receipts.join(per_receipt, "receipt_id", "left"), "receipt_features")
    rejected = (F.col("rewards_receipt_status") == "REJECTED").cast("int")
    per_user = receipts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_u_n"), F.sum(rejected).alias("_u_rej"))
    base = join_around_hot_keys(receipts, per_user, "user_id", "left")
    own_rejected = F.coalesce(rejected, F.lit(0))
    others = F.coalesce(F.col("_u_n"), F.lit(1)) - 1
    return base.select(
        "receipt_id", "user_id", "rewards_receipt_status",
        F.col("total_spent").cast("double").alias("total_spent"),
        F.col("purchased_item_count").cast("double").alias("purchased_item_count"),
        F.coalesce("item_lines", F.lit(0)).cast("double").alias("item_lines"),
        F.col("item_spend"),
        (F.col("total_spent").cast("double") - F.col("item_spend")).alias("spend_gap"),
        (F.col("purchased_item_count") - F.col("_quantity")).cast("double").alias("count_gap"),
        (F.lit(1.0) - F.coalesce("_branded_share", F.lit(0.0))).alias("unbranded_share"),
        ((F.unix_seconds("date_scanned") - F.unix_seconds("purchase_date")) / 3600.0)
        .alias("hours_scan_to_purchase"),
        others.cast("double").alias("user_other_receipts"),
        F.when(others > 0, (F.coalesce("_u_rej", F.lit(0)) - own_rejected) / others)
        .otherwise(F.lit(0.0)).alias("user_other_rejected_share"))


def decided(features: DataFrame) -> DataFrame:
    """The accepted (label 0) and rejected (label 1) receipts."""
    status = F.col("rewards_receipt_status")
    return features.where(status.isin("ACCEPTED", "REJECTED")).withColumn(
        "label", (status == "REJECTED").cast("double"))


def train_rejection_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the decided receipts that are not held out."""
    imputed = [f"{c}_i" for c in REJECTION_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(REJECTION_FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(decided(features).where(~holdout_flag(F.col("receipt_id"))))


def rejection_holdout(model: PipelineModel, features: DataFrame) -> float:
    """How often the model gives a rejected receipt a higher risk than an accepted one, among
    those held out of training (area under the ROC curve).  Equal scores for all give 0.5."""
    scored = model.transform(decided(features).where(holdout_flag(F.col("receipt_id"))))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def predict_receipt_rejection(wh: Warehouse, model_path: str | None = None,
                              score_statuses: tuple[str, ...] = ("SUBMITTED",)) -> DataFrame:
    """Risk of rejection for submitted receipts, learned from decided ones.

    With ``model_path``, the model is saved there, and its measure on held-out receipts in
    the folder ``holdout`` beside its parts.
    """
    # Training reads the features in every iteration.
    features = materialize(rejection_features(wh), "rejection_features")
    model = train_rejection_model(features)
    if model_path:
        model.write().overwrite().save(model_path)
        wh.spark.createDataFrame([(rejection_holdout(model, features),)], "holdout_auc double").write.parquet(
            f"{model_path}/holdout")
    scored = model.transform(features.where(F.col("rewards_receipt_status").isin(*score_statuses)))
    return scored.select("receipt_id", "user_id", "rewards_receipt_status", "total_spent",
                         "item_lines", vector_to_array("probability")[1].alias("rejection_risk"))
