"""The features and the regressor as stages of a Spark ML pipeline, with parameters and persistence."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.lexical import FEATURE_NAMES, lexical_features
from pairscore.ml.model import linear
from pairscore.ml.training import AdamW, fit_full_batch


class PairFeatures(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the constant 1 and the word-overlap features of two text columns as an array; an undefined feature is 0."""

    firstCol = Param(Params._dummy(), "firstCol", "column of the first sentence", TypeConverters.toString)
    secondCol = Param(Params._dummy(), "secondCol", "column of the second sentence", TypeConverters.toString)

    def __init__(self, firstCol: str = "sentence_1", secondCol: str = "sentence_2", outputCol: str = "features"):
        super().__init__()
        self._setDefault(firstCol="sentence_1", secondCol="sentence_2", outputCol="features")
        self._set(firstCol=firstCol, secondCol=secondCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        found = lexical_features(self.getOrDefault("firstCol"), self.getOrDefault("secondCol"))
        return dataset.withColumn(self.getOutputCol(), F.array(F.lit(1.0), *(F.coalesce(found[f], F.lit(0.0)) for f in FEATURE_NAMES)))


class _Columns(HasFeaturesCol, HasPredictionCol):
    pass


class AbsoluteErrorModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the unbounded score: the weighted sum of the features."""

    weights = Param(Params._dummy(), "weights", "one weight for each feature", TypeConverters.toListFloat)

    def __init__(self, weights: list[float] | None = None):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")
        if weights is not None:
            self._set(weights=weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), linear(self.getOrDefault("weights"), self.getFeaturesCol()))


class AbsoluteErrorRegression(Estimator, _Columns, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a linear model by full-batch AdamW steps on the mean absolute error."""

    steps = Param(Params._dummy(), "steps", "number of steps", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "learning rate of AdamW", TypeConverters.toFloat)

    def __init__(self, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction", steps: int = 40,
                 learningRate: float = 0.1):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", steps=40, learningRate=0.1)
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol, steps=steps, learningRate=learningRate)

    def _fit(self, dataset: DataFrame) -> AbsoluteErrorModel:
        rows = dataset.select(F.col(self.getFeaturesCol()).alias("_x"), F.col(self.getLabelCol()).alias("label")).persist()
        try:
            first = rows.first()
            if first is None:
                raise ValueError("no examples to learn from")
            weights, _ = fit_full_batch(rows, len(first["_x"]), self.getOrDefault("steps"), AdamW(lr=self.getOrDefault("learningRate")))
        finally:
            rows.unpersist()
        return self._copyValues(AbsoluteErrorModel([float(w) for w in weights]))
