"""How likely a payer is to deny a claim, from what is known before it is sent.

The model learns from claims that were settled before a cutoff. All its inputs are categories, so
the claims are first counted by combination of categories; the fit then takes one weighted row per
combination, however many claims there are, and leaves none out.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import columns as C
from claimflow.operators import derive

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
#: Claims of the last days before the cutoff are left out: their denials come later than their payments.
SETTLING_DAYS = 60
PENDING = ("Submitted", "Under Review")
#: Combinations that one task of the fit takes, about.
ROWS_PER_TASK = 100_000
FEATURES = ("payer", "facility", "service_line", "amount", "month_of_service")


def claim_features(claims: DataFrame) -> DataFrame:
    """`claims` with one text per feature; unknown dates and amounts below 1 are categories too."""
    amount = F.floor(2 * F.log10(F.greatest(F.col("billed_amount").cast("double"), F.lit(1.0))))
    values = [F.col("payer_id"), F.col("facility_id"), F.col("service_line_id"), amount, F.month("date_of_service")]
    texts = [F.coalesce(value.cast("string"), F.lit("none")) for value in values]
    return claims.withColumns(dict(zip(FEATURES, texts, strict=True)))


def fit_denial_model(claims: DataFrame, cutoff: dt.datetime = CUTOFF) -> PipelineModel | None:
    """A logistic regression on the claims settled by `cutoff`, or None if there were none.

    Only rows of the feed that had arrived by then are read, and only claims submitted well before.
    """
    known = derive.current_claims(claims.where(F.col("received_at") < F.lit(cutoff)))
    last = C.date_lit(cutoff.date() - dt.timedelta(days=SETTLING_DAYS))
    settled = known.where(~F.col("claim_status").isin(*PENDING) & (F.col("claim_submission_date") < last))
    label = F.col("is_denied").cast("double").alias("label")
    counted = claim_features(settled).groupBy(*FEATURES, label).agg(F.count(F.lit(1)).cast("double").alias("claims"))
    # Counted by many tasks first: a single one would hold the hash tables of all of them at once.
    counted = counted.cache()
    try:
        combinations = counted.count()
        if not combinations:
            return None
        gathered = counted.coalesce(math.ceil(combinations / ROWS_PER_TASK)).sortWithinPartitions(*FEATURES, "label")
        indexed, encoded = ([f"{name}_{kind}" for name in FEATURES] for kind in ("index", "code"))
        steps = [
            StringIndexer(inputCols=list(FEATURES), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(weightCol="claims", regParam=1e-4, standardization=False),
        ]
        return Pipeline(stages=steps).fit(gathered)
    finally:
        counted.unpersist()


def denial_risk_scores(claims: DataFrame, model: PipelineModel | None, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Denial probability of every claim submitted on or after `cutoff`; one half if nothing was learned."""
    new = derive.current_claims(claims).where(F.col("claim_submission_date") >= C.date_lit(cutoff.date()))
    if model is None:
        return new.select("claim_id", F.lit(0.5).alias("denial_probability"))
    # The last digits depend on the order in which tasks end, so they are rounded away.
    probability = F.round(vector_to_array("probability")[1], 6).alias("denial_probability")
    return model.transform(claim_features(new)).select("claim_id", probability)
