"""Learned price models: revenue per unit by category, branch and year, and
anomalous sales measured against a robust model of normal prices."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.transforms import small_side
from starmill.plans.silver import build_silver
from starmill.session import ensure_checkpoint_dir
from starmill.sources import sales

PRICE_FEATURES = ["model_category", "Branch_ID", "Year"]


def priced_rows(silver: DataFrame) -> DataFrame:
    """Sales usable for pricing: positive revenue and units, known features,
    with the log of revenue per unit as the target."""
    ok = ((F.col("Revenue") > 0) & (F.col("Units_Sold") > 0) & F.col("model_category").isNotNull()
          & F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
    return silver.where(ok).select(*PRICE_FEATURES, F.log("RevPerUnit").alias("log_price"))


# Categories and branches up to which the normal equations are solved at once.
# Their matrix grows with the square of that number, so more are fitted in steps.
DIRECT_LEVELS = 1000


def price_cells(rows: DataFrame) -> DataFrame:
    """Mean log price and number of the rows of each (category, branch, year).
    Weighted by that number they determine the same model as the rows."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.groupBy(*PRICE_FEATURES).agg(
        F.avg("log_price").alias("log_price"), F.count(F.lit(1)).alias("rows")).checkpoint()


def price_pipeline(reg_param: float = 0.0, solver: str = "normal") -> Pipeline:
    """Log price = intercept + category effect + branch effect + year trend,
    fitted to cells by distributed least squares. Unseen categories or branches
    fall into an extra level."""
    idx = StringIndexer(inputCols=["_cat", "_br"], outputCols=["_cat_i", "_br_i"],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=["_cat_i", "_br_i"], outputCols=["_cat_v", "_br_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["_cat_v", "_br_v", "_year"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="_pred", weightCol="rows",
                          regParam=reg_param, solver=solver, standardization=False)
    if solver != "normal":
        lr.setMaxIter(1000).setTol(1e-12)  # steps towards the solution that the equations give
    return Pipeline(stages=[idx, enc, vec, lr])


def _with_inputs(df: DataFrame) -> DataFrame:
    """Add what the pipeline reads. An encoded value names a feature, and a name
    can't be empty, as the category of a model like ``-M5`` is."""
    return df.withColumns({"_cat": F.concat(F.lit("="), "model_category"), "_br": F.concat(F.lit("="), "Branch_ID"),
                           "_year": F.col("Year").cast("double")})


def _fit_cells(cells: DataFrame, reg_param: float = 0.0) -> PipelineModel:
    levels = cells.agg(F.count_distinct("model_category") + F.count_distinct("Branch_ID")).first()[0]
    return price_pipeline(reg_param, "normal" if levels <= DIRECT_LEVELS else "l-bfgs").fit(_with_inputs(cells))


def fit_price_model(silver: DataFrame, reg_param: float = 0.0) -> PipelineModel:
    return _fit_cells(price_cells(priced_rows(silver)), reg_param)


def predict_prices(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``predicted_rev_per_unit`` for rows with the three features."""
    out = model.transform(_with_inputs(df))
    return out.withColumn("predicted_rev_per_unit", F.exp("_pred")).drop(
        "_cat", "_br", "_year", "_cat_i", "_br_i", "_cat_v", "_br_v", "features", "_pred")


def model_price_regression(silver: DataFrame) -> DataFrame:
    """Fit the price model and price every (category, branch, year) seen in
    sales, beside the observed geometric-mean price and row count."""
    cells = price_cells(priced_rows(silver))
    return predict_prices(_fit_cells(cells), cells).select(
        *PRICE_FEATURES, "predicted_rev_per_unit", F.exp("log_price").alias("observed_rev_per_unit"), "rows")


def model_price_regression_from(spark: SparkSession, folder: str) -> DataFrame:
    return model_price_regression(build_silver(sales.landing(spark, folder)))


# A sale is anomalous when its log price is this many robust standard
# deviations (1.4826 x median absolute deviation) away from the expected price.
ANOMALY_THRESHOLD = 4.0


def revenue_per_unit_anomalies(silver: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Flag sales whose price is unusual for their model, branch and time.

    The expected log price is a robust additive model learned with grouped
    medians: the model's median log price, plus the branch's median residual,
    plus the (year, month)'s median residual. Residual spread is the median
    absolute deviation per model category. Medians come from mergeable
    quantile sketches, so every step is a partial aggregate and a hot branch
    or model costs no more than others. Each step's medians are stored and, unless
    there are very many, sent to the sales, which stay where they are read. Sales that cannot be priced (no
    units, non-positive revenue or units) are not scored.
    """
    ok = (F.col("Revenue") > 0) & (F.col("Units_Sold") > 0) & F.col("Model_ID").isNotNull()
    base = silver.where(ok).withColumn("_lp", F.log("RevPerUnit"))

    ensure_checkpoint_dir(silver.sparkSession)

    def medians(rows, value, name, *keys):
        found = rows.groupBy(*keys).agg(F.percentile_approx(value, 0.5, 1000).alias(name))
        return small_side(found.checkpoint())

    m = medians(base, "_lp", "_m", "Model_ID")
    r1 = base.join(m, "Model_ID").withColumn("_r1", F.col("_lp") - F.col("_m"))
    b = medians(r1, "_r1", "_b", F.col("Branch_ID").alias("_bid"))
    r2 = r1.join(b, F.col("Branch_ID").eqNullSafe(F.col("_bid")), "left")
    r2 = r2.withColumn("_r2", F.col("_r1") - F.coalesce(F.col("_b"), F.lit(0.0)))
    t = medians(r2, "_r2", "_t", "Year", "Month")
    r3 = r2.join(t, ["Year", "Month"], "left").withColumn(
        "_res", F.col("_r2") - F.coalesce(F.col("_t"), F.lit(0.0)))
    # Year or Month may be NULL: such rows keep no time adjustment.
    r3 = r3.withColumn("_res", F.coalesce(F.col("_res"), F.col("_r2")))
    s = medians(r3, F.abs("_res"), "_mad", F.col("model_category").alias("_cat"))
    scored = r3.join(s, F.col("model_category").eqNullSafe(F.col("_cat")), "left")
    sigma = F.greatest(F.col("_mad") * F.lit(1.4826), F.lit(1e-9))
    expected = F.exp(F.col("_lp") - F.col("_res"))
    return (scored.withColumn("score", F.col("_res") / sigma)
            .where(F.abs(F.col("score")) > F.lit(threshold))
            .select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold",
                    "RevPerUnit", expected.alias("expected_rev_per_unit"), "score"))


def revenue_per_unit_anomalies_from(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_per_unit_anomalies(build_silver(sales.landing(spark, folder)))
