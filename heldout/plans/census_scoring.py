"""Income classifiers in use: whom they fail, and a saved model that scores people later."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.labels import equals_label
from heldout.operators.metrics import safe_ratio
from heldout.operators.onehot import one_hot_vectors, vocabulary
from heldout.operators.split import TRAIN, random_split
from heldout.plans.census import HIGH_INCOME, census
from heldout.session import RunFolder
from heldout.sources.tables import CENSUS_CATEGORIES, CENSUS_NUMERIC


def census_fairness_audit(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """How often people of each sex and race are taken for high earners, by whether they are.

    People are dealt to ``folds`` parts by number, and a logistic regression
    trained on the other parts predicts each part.  High incomes are rare, so 1
    is predicted where the probability exceeds their share among training rows.
    """
    run, people = RunFolder(spark, "census_fairness_audit"), census(spark, data_dir)
    vocab = run.table(vocabulary(people, CENSUS_CATEGORIES), "vocabulary")
    rows = people.select("*", equals_label("income", HIGH_INCOME).alias("label"),
                         F.pmod(F.xxhash64("person_id"), F.lit(folds)).cast("int").alias("fold"))
    rows = run.table(one_hot_vectors(rows, CENSUS_NUMERIC, CENSUS_CATEGORIES, vocab, "x").select("sex", "race", "label", "fold", "x"), "vectors")
    sizes = {fold: (n, high) for fold, n, high in rows.groupBy("fold").agg(F.count("*"), F.sum("label")).collect()}
    scored = []
    for fold in sizes:
        n, high = (sum(size[i] for other, size in sizes.items() if other != fold) for i in (0, 1))
        own = rows.where(F.col("fold") == fold)
        if 0 < high < n:
            model = LogisticRegression(featuresCol="x", regParam=0.01, maxIter=50).fit(rows.where(F.col("fold") != fold))
            predicted = vector_to_array(F.col("probability"))[1] > high / n
            own = model.transform(own).withColumn("predicted", predicted.cast("int"))
        else:  # one class only to learn from
            own = own.withColumn("predicted", F.lit(int(n > 0 and high == n)))
        scored.append(spark.read.parquet(run.write(own.select("sex", "race", "label", "predicted"), f"predicted_{fold}")))
    if not scored:
        scored = [rows.select("sex", "race", "label", F.lit(0).alias("predicted"))]
    all_scored = scored[0]
    for part in scored[1:]:
        all_scored = all_scored.unionByName(part)
    y, p = F.col("label"), F.col("predicted")
    return (all_scored.select(y, p, F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in ("sex", "race")])))
            .groupBy("attribute", "value").agg(F.count("*").alias("n"), F.count_if(y == 1).alias("n_high"), F.count_if(p == 1).alias("n_predicted"),
                                               F.count_if((y == 1) & (p == 1)).alias("right"))
            .select("attribute", "value", "n", "n_high", "n_predicted", safe_ratio(F.col("right"), F.col("n_high")).alias("true_positive_rate"),
                    safe_ratio(F.col("n_predicted") - F.col("right"), F.col("n") - F.col("n_high")).alias("false_positive_rate")))


def census_saved_model(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """The probability of a high income for every person, from a classifier that was saved and loaded again.

    The saved pipeline turns categories into indicators itself.  Null
    categories and those that no training row has share one place.
    """
    run = RunFolder(spark, "census_saved_model")
    rows = random_split(census(spark, data_dir), ["person_id"], seed, 0.7).withColumn("label", equals_label("income", HIGH_INCOME))
    places, indicators = [f"{c}_place" for c in CENSUS_CATEGORIES], [f"{c}_is" for c in CENSUS_CATEGORIES]
    Pipeline(stages=[
        StringIndexer(inputCols=list(CENSUS_CATEGORIES), outputCols=places, handleInvalid="keep"),
        OneHotEncoder(inputCols=places, outputCols=indicators, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[*CENSUS_NUMERIC, *indicators], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=100, family="multinomial"),
    ]).fit(rows.where(F.col("part") == TRAIN)).save(run.sub("model"))
    scored = PipelineModel.load(run.sub("model")).transform(rows)
    probability = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))  # no place if no training row is 1
    return scored.select("person_id", "part", probability.alias("probability")).withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int"))
