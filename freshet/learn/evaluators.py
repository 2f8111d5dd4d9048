"""MLlib evaluators over DataFrame aggregates, for use with CrossValidator and the searches."""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators import metrics


class BinaryF1Evaluator(Evaluator):
    """F1 of class 1 with class 1 predicted when its probability is strictly above ``threshold``."""

    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    probabilityCol = Param(Params._dummy(), "probabilityCol", "probability vector column", TypeConverters.toString)
    threshold = Param(Params._dummy(), "threshold", "probability above which class 1 is predicted", TypeConverters.toFloat)

    def __init__(self, labelCol: str = "label", probabilityCol: str = "probability", threshold: float = 0.5):
        super().__init__()
        self._set(labelCol=labelCol, probabilityCol=probabilityCol, threshold=threshold)

    def _evaluate(self, dataset: DataFrame) -> float:
        p = vector_to_array(F.col(self.getOrDefault(self.probabilityCol)))[1]
        pred = metrics.threshold(p, self.getOrDefault(self.threshold)).alias("_pred")
        scored = dataset.select(F.col(self.getOrDefault(self.labelCol)).alias("_y"), pred)
        return float(metrics.binary_f1(scored, "_y", "_pred", []).first()["f1"])

    def isLargerBetter(self) -> bool:
        return True
