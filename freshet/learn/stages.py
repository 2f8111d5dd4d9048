"""MLlib pipeline stages for tabular preprocessing: crosses, min-max scaling, first-appearance codes.

They compose with any MLlib learner in a ``Pipeline`` and save and load with
MLlib's writers.  A scaler keeps its minimum and maximum per column as a JSON
parameter and applies them as literals.  An indexer keeps its vocabularies as
a Parquet table, however many values they have, and joins them; both work on
batch and streaming DataFrames.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators import categories, scaling
from freshet.session import run_folder


class ColumnCrosser(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``<a>_<b>`` = ``"<a>-<b>"`` for each pair or longer list of columns (null when any part is null)."""

    pairs = Param(Params._dummy(), "pairs", "JSON list of lists of columns to cross", TypeConverters.toString)

    @keyword_only
    def __init__(self, pairs: str = "[]"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return categories.with_crosses(df, json.loads(self.getOrDefault(self.pairs)))


class ZeroRangeMinMaxScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Min-max scaling in place; a constant column scales to 0, new values are not clipped."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ZeroRangeMinMaxModel":
        stats = scaling.fit_minmax(df, self.getInputCols())
        model = ZeroRangeMinMaxModel(stats=json.dumps({"mins": stats.mins, "maxs": stats.maxs, "nulls": stats.nulls}))
        return model.setInputCols(self.getInputCols())


class ZeroRangeMinMaxModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    stats = Param(Params._dummy(), "stats", "JSON minimum, maximum and null count per column", TypeConverters.toString)

    @keyword_only
    def __init__(self, stats: str = "{}", inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def setInputCols(self, value: list[str]) -> "ZeroRangeMinMaxModel":
        return self._set(inputCols=value)

    def minmax(self) -> scaling.MinMaxStats:
        s = json.loads(self.getOrDefault(self.stats))
        return scaling.MinMaxStats(tuple(self.getInputCols()), s["mins"], s["maxs"], s.get("nulls", {}))

    def _transform(self, df: DataFrame) -> DataFrame:
        return scaling.scale_columns(df, self.minmax(), self.getInputCols())


class FirstAppearanceIndexer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Codes each column's values 0, 1, ... by first appearance in ``orderCol`` order."""

    orderCol = Param(Params._dummy(), "orderCol", "column giving row order", TypeConverters.toString)
    handleInvalid = Param(Params._dummy(), "handleInvalid", "unseen values: keep (null code), skip or error",
                          TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, orderCol: str = "_order", handleInvalid: str = "keep"):
        super().__init__()
        self._setDefault(orderCol="_order", handleInvalid="keep")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FirstAppearanceIndexerModel":
        cols = self.getInputCols()
        found = categories.fit_vocabularies(df, cols, F.col(self.getOrDefault(self.orderCol)))
        path = run_folder(df.sparkSession, "vocabularies")
        found.select("column_name", "value", "code").write.parquet(path)
        model = FirstAppearanceIndexerModel(handleInvalid=self.getOrDefault(self.handleInvalid)).setInputCols(cols)
        model.vocabulary = df.sparkSession.read.parquet(path)
        return model


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.write.parquet(f"{path}/vocabulary")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> "FirstAppearanceIndexerModel":
        model = super().load(path)
        model.vocabulary = self.sparkSession.read.parquet(f"{path}/vocabulary")
        return model


class FirstAppearanceIndexerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces values by their codes in ``vocabulary``, a table of column_name, value and code."""

    handleInvalid = Param(Params._dummy(), "handleInvalid", "keep, skip or error", TypeConverters.toString)
    vocabulary: DataFrame

    @keyword_only
    def __init__(self, handleInvalid: str = "keep", inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def setInputCols(self, value: list[str]) -> "FirstAppearanceIndexerModel":
        return self._set(inputCols=value)

    def write(self) -> _VocabularyWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> _VocabularyReader:
        return _VocabularyReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        mode = self.getOrDefault(self.handleInvalid)
        out = categories.encode(df, self.vocabulary, self.getInputCols(), unseen="flag")
        if mode == "skip":
            out = out.where(F.col("unseen_column").isNull())
        elif mode == "error":
            # In a filter the check is evaluated for every row; a dropped column would be pruned.
            out = out.where(F.when(F.col("unseen_column").isNotNull(), F.raise_error(
                F.concat(F.lit("unseen value in "), F.col("unseen_column")))).otherwise(F.lit(True)))
        return out.select(*df.columns)
