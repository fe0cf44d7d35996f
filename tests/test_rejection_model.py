"""The rejection model tells held-out receipts apart where their features do."""

from pyspark.sql import functions as F

from tillslip.plans import learn as L


def test_held_out_receipts_are_ranked(spark):
    # Receipts made up for the test: those whose items don't add up to the total were mostly rejected.
    number = F.col("id")
    gap = F.pmod(F.xxhash64(number), F.lit(100)).cast("double")
    noise = F.pmod(F.xxhash64(number, F.lit(1)), F.lit(20)).cast("double")
    features = spark.range(3000).select(
        F.lower(F.lpad(F.hex(number), 8, "0")).alias("receipt_id"),
        F.when(gap + noise > 90, "REJECTED").otherwise("ACCEPTED").alias("rewards_receipt_status"),
        *(F.when(number % 7 > 0, gap).alias(name) if name == "spend_gap" else F.lit(1.0).alias(name)
          for name in L.REJECTION_FEATURES))
    assert L.rejection_holdout(L.train_rejection_model(features), features) > 0.85
    unknown = features.withColumn("spend_gap", F.lit(1.0))
    assert L.rejection_holdout(L.train_rejection_model(unknown), unknown) == 0.5
