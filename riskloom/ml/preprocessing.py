"""Impute, scale and one-hot encode feature columns, and assemble them into a classifier's input vector."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numbers import zero_if_null
from riskloom.operators.columns import break_codegen_stage, create_local_df
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.scaling import fit_robust_scales
from riskloom.sources import files

FEATURES = "features"
MEASURES, INDICATORS = "_measures", "_indicators"

_SLOTS_SCHEMA = (
    "slot_no int, slot_name string, source_column string, slot_kind string, "
    "centre double, spread double, is_fill boolean"
)


class NumericSlot(NamedTuple):
    """A feature vector slot that holds ``(value - centre) / spread``, with nulls imputed as ``fill``."""

    column: str
    fill: float = 0.0
    centre: float = 0.0
    spread: float = 1.0


class Preprocessor(Estimator):
    """Estimator that learns how to build the ``features`` vector: numeric columns, then categorical, then flags.

    Numeric columns are imputed with their exact median, or with 0 if listed in ``zero_filled``. They are then
    scaled by median and interquartile range, so that extreme incomes do not dominate; MLlib's own imputer
    and scaler only approximate these statistics. Categorical columns are imputed with their mode and
    one-hot encoded. Flags pass through.
    """

    def __init__(
        self,
        numbers: Sequence[str] = (),
        categories: Sequence[str] = (),
        flags: Sequence[str] = (),
        zero_filled: Sequence[str] = (),
    ):
        super().__init__()
        if non_numeric := [name for name in zero_filled if name not in numbers]:
            raise ValueError(
                f"Only numeric inputs can be filled with zero, not {', '.join(non_numeric)}."
            )
        self.numbers = numbers
        self.categories = categories
        self.flags = flags
        self.zero_filled = zero_filled

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        zero_filled_df = dataset.withColumns(
            {name: zero_if_null(F.col(name)) for name in self.zero_filled}
        )
        scales, vocabulary = run_concurrently(
            dataset.sparkSession,
            lambda: fit_robust_scales(zero_filled_df, self.numbers),
            lambda: Vocabulary.learn(dataset, self.categories),
        )
        numeric_slots = [
            NumericSlot(name, 0.0 if name in self.zero_filled else scale.centre, *scale)
            for name, scale in scales.items()
        ]
        return PreprocessorModel(numeric_slots, vocabulary, self.flags)


class PreprocessorModel(Model):
    """Adds ``features`` to any DataFrame that has the source columns. Unseen categories are encoded as all zeros.

    The vocabulary is stored as a lookup table and joined, so category cardinality is not limited.
    """

    def __init__(
        self,
        numbers: Sequence[NumericSlot],
        vocabulary: Vocabulary,
        flags: Sequence[str],
    ):
        super().__init__()
        self.numbers = list(numbers)
        self.vocabulary = vocabulary
        self.flags = list(flags)

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return (
            len(self.numbers)
            + sum(shape.size for shape in self.vocabulary.shapes.values())
            + len(self.flags)
        )

    def slots(self) -> DataFrame:
        """Return one row per feature vector slot, with its fitted parameters."""
        rows = [
            (idx, slot.column, slot.column, "numeric", *slot[2:], None)
            for idx, slot in enumerate(self.numbers)
        ]
        flag_offset = self.size - len(self.flags)
        rows += [
            (idx, name, name, "flag", None, None, None)
            for idx, name in enumerate(self.flags, flag_offset)
        ]
        categories = self.vocabulary.entries().select(
            (F.col("position") + len(self.numbers)).alias("slot_no"),
            F.concat_ws("=", "column_name", "value").alias("slot_name"),
            F.col("column_name").alias("source_column"),
            F.lit("category").alias("slot_kind"),
            F.col("is_mode").alias("is_fill"),
        )
        return create_local_df(
            categories.sparkSession, rows, _SLOTS_SCHEMA
        ).unionByName(categories, allowMissingColumns=True)

    def named(self, values: np.ndarray) -> DataFrame:
        """Return ``slot_no``, ``slot_name`` and ``value`` for an array with one value per slot."""
        slots_df = self.slots().select("slot_no", "slot_name")
        indexed_values = pa.table(
            {"slot_no": np.arange(len(values), dtype=np.int32), "value": values}
        )
        return slots_df.join(
            slots_df.sparkSession.createDataFrame(indexed_values), "slot_no"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted model. The metadata is written last, so a partial save cannot be loaded."""
        files.write_note(spark, f"{path}/description.json", {})
        self.vocabulary.save(f"{path}/categories")
        metadata = {
            "numbers": self.numbers,
            "categories": self.vocabulary.shapes,
            "flags": self.flags,
        }
        files.write_note(spark, f"{path}/description.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreprocessorModel:
        """Load a model written by :meth:`save`."""
        metadata = files.read_metadata(spark, f"{path}/description.json")
        if not metadata:
            raise FileNotFoundError(f"{path} holds no completely saved preprocessing.")
        vocabulary = Vocabulary.load(
            spark, f"{path}/categories", metadata["categories"]
        )
        return cls(
            [NumericSlot(*fields) for fields in metadata["numbers"]],
            vocabulary,
            metadata["flags"],
        )

    def with_entries(self, dataset: DataFrame) -> DataFrame:
        """Add ``features``, plus its values as two structs of scalars, which are much cheaper to compute.

        ``MEASURES`` holds the numeric and flag values, each named by its slot index. ``INDICATORS`` holds the
        active slot index of each categorical column, or -1. A plan that uses only these never builds the vectors.
        """
        slots = self._measures().items()
        fill_exprs = (
            f"coalesce(double(`{slot.column}`), {_to_sql_literal(slot.fill)}) AS _filled{idx}"
            for idx, slot in slots
        )
        scale_exprs = (
            f"(_filled{idx} - {_to_sql_literal(slot.centre)}) / {_to_sql_literal(slot.spread)} AS `{idx}`"
            for idx, slot in slots
        )
        indicator_exprs = [
            f"if(`_{name}_slot` < {size}, `_{name}_slot` + {offset}, -1)"
            for name, offset, size in self._blocks()
        ]
        encoded_df, vectors = self._with_indicators(break_codegen_stage(dataset))
        struct_exprs = (
            f"struct({', '.join(scale_exprs)}) AS {MEASURES}",
            f"struct({', '.join(indicator_exprs or ['-1'])}) AS {INDICATORS}",
        )
        for exprs in (fill_exprs, struct_exprs):
            encoded_df = break_codegen_stage(encoded_df).selectExpr("*", *exprs)
        assembled_df = self._assembled(
            break_codegen_stage(encoded_df),
            vectors,
            [*dataset.columns, MEASURES, INDICATORS],
        )
        return assembled_df.withMetadata(
            INDICATORS, {name: [offset, size] for name, offset, size in self._blocks()}
        )

    def _measures(self) -> dict[int, NumericSlot]:
        flag_slots = enumerate(
            map(NumericSlot, self.flags), self.size - len(self.flags)
        )
        return dict(enumerate(self.numbers)) | dict(flag_slots)

    def _blocks(self) -> list[tuple[str, int, int]]:
        """Return the name, slot offset and slot count of each categorical column with a non-empty vocabulary."""
        sizes = {
            name: shape.size
            for name, shape in self.vocabulary.shapes.items()
            if shape.size
        }
        return list(
            zip(
                sizes,
                accumulate(sizes.values(), initial=len(self.numbers)),
                sizes.values(),
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._assembled(*self._with_indicators(dataset), dataset.columns)

    def _assembled(
        self,
        encoded_df: DataFrame,
        indicators: list[tuple[Column, int]],
        keep_cols: list[str],
    ) -> DataFrame:
        flag_slots = [NumericSlot(name) for name in self.flags]
        blocks = [
            (_build_scaled_vector(self.numbers), len(self.numbers)),
            *indicators,
            (_build_scaled_vector(flag_slots), len(flag_slots)),
        ]
        input_cols = {
            f"_block{idx}": _with_size_metadata(block, f"_block{idx}", size)
            for idx, (block, size) in enumerate(blocks)
            if size
        }
        assembler = VectorAssembler(inputCols=list(input_cols), outputCol=FEATURES)
        assembled_df = assembler.transform(
            encoded_df.select(*keep_cols, *input_cols.values())
        )
        return assembled_df.select(
            *keep_cols, _with_size_metadata(F.col(FEATURES), FEATURES, self.size)
        )

    def _with_indicators(
        self, df: DataFrame
    ) -> tuple[DataFrame, list[tuple[Column, int]]]:
        """Add one sparse one-hot vector per categorical column, and also return the vector columns with their sizes."""
        sizes = {
            name: shape.size
            for name, shape in self.vocabulary.shapes.items()
            if shape.size
        }
        if not sizes:
            return df, []
        # Unseen values get an extra trailing index, which the encoder drops. Size metadata lets it fit without a scan.
        index_cols = {
            f"_{name}_slot": F.coalesce(
                self.vocabulary.filled_code(name), F.lit(size)
            ).alias(
                f"_{name}_slot",
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for name, size in sizes.items()
        }
        indexed_df = self.vocabulary.with_codes(df).select(
            *df.columns, *index_cols.values()
        )
        vector_cols = [f"_{name}_indicators" for name in sizes]
        encoded_df = (
            OneHotEncoder(inputCols=list(index_cols), outputCols=vector_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        return encoded_df, list(
            zip(map(F.col, vector_cols), sizes.values(), strict=True)
        )


def _to_sql_literal(value: float) -> str:
    """Format an exact SQL double literal. Many expressions are much faster to pass to Spark as SQL than as Columns."""
    return f"double('{float(value)!r}')"


def _build_scaled_vector(slots: Sequence[NumericSlot]) -> Column:
    """Build a vector of the slots' imputed and scaled values."""
    values = F.array(*(F.col(slot.column).cast("double") for slot in slots))
    fills, centres, spreads = (
        F.lit([slot[field] for slot in slots]) for field in (1, 2, 3)
    )
    scaled = F.transform(
        values,
        lambda value, idx: (F.coalesce(value, fills[idx]) - centres[idx])
        / spreads[idx],
    )
    return array_to_vector(scaled)


def _with_size_metadata(vector: Column, name: str, size: int) -> Column:
    """Attach the vector size as column metadata, so MLlib does not run a job to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def category_slots(df: DataFrame) -> list[tuple[int, int]]:
    """Return the slot offset and slot count of each categorical column in ``INDICATORS``."""
    return sorted(map(tuple, df.schema[INDICATORS].metadata.values()))


def vector_size(df: DataFrame) -> int:
    """Return the length of the ``features`` vector added by a :class:`PreprocessorModel`."""
    return df.schema[FEATURES].metadata["ml_attr"]["num_attrs"]
