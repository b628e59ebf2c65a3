"""Fitted preprocessing stages as ``pyspark.ml`` estimators.

MLlib's own ``Imputer`` takes a non-interpolated median and rejects strings,
and its ``StandardScaler`` divides by the sample standard deviation without
centring.  The stages here implement the conventions the risk models were
designed with:

* ``MedianImputer``  - NULL and NaN become the column's interpolated median;
* ``ModeImputer``    - NULL becomes the most frequent value (ties: smallest);
* ``ZScoreScaler``   - (x - mean) / population sd, 0 where sd is 0;
* ``OneHotCoder``    - 0/1 per category seen in fitting, sorted; unseen -> zeros.

Fitting computes one small aggregate per column (the quantile step is the
distributed selection of :mod:`scorewise.operators.quantiles`); the fitted
values are ordinary params, so the stages save and load inside a
``PipelineModel`` and applying them is a plain projection.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.operators.quantiles import exact_quantiles


class _ColumnsParams(HasInputCols, HasOutputCols):
    def _pairs(self):
        ins, outs = self.getInputCols(), self.getOutputCols()
        if len(ins) != len(outs):
            raise ValueError("inputCols and outputCols must have the same length")
        return list(zip(ins, outs))


class _Fitted(Params):
    values = Param(Params._dummy(), "values", "fitted value per input column",
                   typeConverter=TypeConverters.identity)

    def getValues(self):
        return self.getOrDefault(self.values)


def _usable(c: str):
    x = F.col(c)
    return F.when(x.isNotNull() & ~F.isnan(x.cast("double")), x.cast("double"))


# ---------------------------------------------------------------------------

class MedianImputerModel(Model, _ColumnsParams, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for (c, o), m in zip(self._pairs(), self.getValues()):
            fill = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
            cols[o] = F.coalesce(_usable(c), fill)
        return df.withColumns(cols)


class MedianImputer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL and NaN with the column's median (mean of the middle two for an even count)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        ins = self.getInputCols()
        long = df.select(*[_usable(c).alias(c) for c in ins]).unpivot([], ins, "_column", "_x")
        med = {r["_column"]: r["q0"] for r in exact_quantiles(long, "_x", [0.5], by=["_column"]).collect()}
        return MedianImputerModel(inputCols=ins, outputCols=self.getOutputCols(),
                                  values=[med.get(c) for c in ins])


# ---------------------------------------------------------------------------

class ZScoreScalerModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.identity)
    stds = Param(Params._dummy(), "stds", "fitted population sds", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for (c, o), m, s in zip(self._pairs(), self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            x = F.col(c).cast("double")
            if s is None or m is None or not s > 0:
                cols[o] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                cols[o] = (x - F.lit(float(m))) / F.lit(float(s))
        return df.withColumns(cols)


class ZScoreScaler(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population standard deviation; a constant column scores 0."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ZScoreScalerModel:
        ins = self.getInputCols()
        aggs = []
        for c in ins:
            aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
        row = df.agg(*aggs).first()
        return ZScoreScalerModel(inputCols=ins, outputCols=self.getOutputCols(),
                                 means=[row[2 * i] for i in range(len(ins))],
                                 stds=[row[2 * i + 1] for i in range(len(ins))])


# ---------------------------------------------------------------------------

class ModeImputerModel(Model, _ColumnsParams, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in df.schema.fields}
        cols = {}
        for (c, o), m in zip(self._pairs(), self.getValues()):
            fill = F.lit(m).cast(types[c]) if m is not None else F.lit(None).cast(types[c])
            cols[o] = F.coalesce(F.col(c), fill)
        return df.withColumns(cols)


class ModeImputer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL with the most frequent value; ties go to the smallest (numeric order for numbers)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        ins = self.getInputCols()
        row = df.agg(*[F.mode(F.col(c), deterministic=True).cast("string").alias(c) for c in ins]).first()
        return ModeImputerModel(inputCols=ins, outputCols=self.getOutputCols(), values=[row[c] for c in ins])


# ---------------------------------------------------------------------------

class OneHotCoderModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "sorted fitted categories per column (as text)",
                       typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, categories=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for (c, o), cats in zip(self._pairs(), self.getOrDefault(self.categories)):
            # One literal for the whole list keeps the plan small for any number of categories.
            known = F.from_json(F.lit(json.dumps(cats)), "array<string>")
            text = F.col(c).cast("string")
            cols[o] = F.transform(known, lambda v: F.coalesce((text == v).cast("int"), F.lit(0)))
        return df.withColumns(cols)


class OneHotCoder(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """An array with a 0/1 entry per distinct non-null value seen in fitting, sorted; unseen values give zeros.

    The arrays are as long as the list of categories. Models take :func:`sparse_one_hot` instead, whose rows
    hold one number however many categories there are.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> OneHotCoderModel:
        ins = self.getInputCols()
        types = {f.name: f.dataType for f in df.schema.fields}
        cats = []
        for c in ins:
            values = [r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect()]
            cats.append([str(v) for v in sorted(values)] if isinstance(types[c], T.NumericType) else sorted(map(str, values)))
        return OneHotCoderModel(inputCols=ins, outputCols=self.getOutputCols(), categories=cats)


def sparse_one_hot(columns: list[str], outputs: list[str]) -> list[Estimator]:
    """Pipeline stages that code each text column as a sparse 0/1 vector; null and unseen values share the last place."""
    named, places = [f"{o}_named" for o in outputs], [f"{o}_place" for o in outputs]
    # MLlib refuses categories without a name, so each gets a first character.
    names = ", ".join(f"concat('=', `{c}`) AS `{n}`" for c, n in zip(columns, named))
    return [SQLTransformer(statement=f"SELECT *, {names} FROM __THIS__"),
            StringIndexer(inputCols=named, outputCols=places, stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=places, outputCols=outputs, dropLast=False)]
