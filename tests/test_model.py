"""The direction model must beat the constant predictor on held-out markets."""

import os

from pyspark.sql import functions as F

from keelson.operators import signals as sg
from keelson.plans import signals as plan


def test_held_out_log_loss_beats_constant(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    training = sg.holdout_split(plan.training_rows(spark, folder))
    base = training.filter(~F.col("held_out")).agg(F.avg("label")).first()[0]
    scored = plan.direction_model(spark, folder).join(training.select("obs_id", "label"), "obs_id")

    def log_loss(p):
        p = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
        return -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))

    r = scored.agg(F.avg(log_loss(F.col("p_up"))).alias("model"), F.avg(log_loss(F.lit(base))).alias("const"),
                   F.min("p_up").alias("lo"), F.max("p_up").alias("hi")).first()
    assert 0.0 <= r.lo and r.hi <= 1.0
    assert r.model <= r.const
