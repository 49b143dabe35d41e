"""Thirty-day readmission risk: features from each patient's history, a
logistic regression fitted on 2021-2023 admissions, scores for 2024.

Features use only what is known at discharge of the stay being scored:
the stay itself (length, diagnosis, office, source) and the patient's
earlier admissions.  History is computed on one row per patient and
admission day, so per-patient windows stay bounded by the calendar.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators.ranking import global_rank
from carelens.plans.common import output_root, write_table
from carelens.plans.curation import curated_events
from carelens.plans.trends import readmission_rows
from carelens.sources import Feeds

TRAIN_YEARS = (2021, 2023)
SCORE_YEAR = 2024
NUMERIC = ["los", "prior_admissions", "prior_365", "prior_90", "days_since_discharge",
           "had_prior"]
CATEGORICAL = ["diagnosis", "office_key", "source_system"]


def admission_features(adm: DataFrame) -> DataFrame:
    """Per admission: label and history features (earlier days only)."""
    days = adm.groupBy("patient_id", "admit_date").agg(
        F.count(F.lit(1)).alias("n"), F.max("discharge_date").alias("max_dis"))
    order = Window.partitionBy("patient_id").orderBy("admit_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("patient_id").orderBy(F.unix_date("admit_date"))
    days = days.select(
        "patient_id", "admit_date",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("prior_admissions"),
        F.coalesce(F.sum("n").over(by_day.rangeBetween(-365, -1)), F.lit(0)).alias("prior_365"),
        F.coalesce(F.sum("n").over(by_day.rangeBetween(-90, -1)), F.lit(0)).alias("prior_90"),
        F.max("max_dis").over(earlier).alias("last_discharge"))
    flagged = readmission_rows(adm).select(
        "event_id", "patient_id", "admit_date", "discharge_date", "diagnosis", "office_id",
        "source_system", (F.col("readmit_flag") == "READMIT-30").cast("double").alias("label"))
    gap = F.datediff("admit_date", "last_discharge")
    return flagged.join(days, ["patient_id", "admit_date"]).select(
        "event_id", "admit_date", "label", "diagnosis", "source_system",
        F.coalesce(F.col("office_id").cast("string"), F.lit("none")).alias("office_key"),
        F.datediff("discharge_date", "admit_date").cast("double").alias("los"),
        F.log1p("prior_admissions").alias("prior_admissions"),
        F.log1p("prior_365").alias("prior_365"), F.log1p("prior_90").alias("prior_90"),
        F.log1p(F.greatest(F.coalesce(gap, F.lit(3650)), F.lit(0))).alias("days_since_discharge"),
        (F.col("last_discharge").isNotNull()).cast("double").alias("had_prior"))


def risk_pipeline() -> Pipeline:
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep")
             for c in CATEGORICAL]
    onehot = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                           outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="num", handleInvalid="keep")
    scale = StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["num_s", *[f"{c}_v" for c in CATEGORICAL]],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.001)
    return Pipeline(stages=[*index, onehot, numeric, scale, features, model])


def readmission_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit on 2021-2023 admissions (2024 held out), save the model and
    write a risk score for every 2024 admission with a discharge date."""
    adm = curated_events(Feeds(spark, base)).where(F.col("event_type") == "ADMISSION")
    root = output_root(spark, base)
    feats = write_table(admission_features(adm).where(F.col("los").isNotNull()),
                        f"{root}/readmission_features")
    year = F.year("admit_date")
    train = feats.where(year.between(*TRAIN_YEARS))
    model: PipelineModel = risk_pipeline().fit(train)
    model.write().overwrite().save(f"{root}/models/readmission_risk")
    scored = model.transform(feats.where(year == SCORE_YEAR)).select(
        "event_id", vector_to_array("probability")[1].alias("risk_score"))
    return write_table(scored, f"{root}/readmission_risk_scores")


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``risk_score`` against ``label`` (ties
    count half), as the Mann-Whitney statistic over mid-ranks.  Ranks come
    from the parallel ``global_rank``, so no step runs in a single task."""
    df = scores.join(labels, "event_id").select("event_id", "risk_score", "label")
    ranked = global_rank(df, "risk_score", descending=False, tiebreak=["event_id"])
    ties = df.groupBy("risk_score").agg(F.count(F.lit(1)).alias("ties"))
    mid = ranked.join(ties, "risk_score").withColumn(
        "mid", F.col("rank_with_gaps") + (F.col("ties") - 1) / 2)
    agg = mid.agg(F.sum(F.when(F.col("label") == 1, F.col("mid"))).alias("r"),
                  F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    pos, neg = agg["p"], agg["n"] - agg["p"]
    return (agg["r"] - pos * (pos + 1) / 2) / (pos * neg)
