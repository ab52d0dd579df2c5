"""Feature encoding with Spark ML: frequency indexes, one-hot blocks and assembly.

The encoder is a ``Pipeline`` of one ``StringIndexer`` per categorical column
(most frequent value gets index 0, ties by text; NULL or unseen values drop the
row), one ``OneHotEncoder`` with ``dropLast`` (m levels give m - 1 slots, the last
level all zeros) and a ``VectorAssembler``. The indexers run in sequence, so each
one is fitted on the rows the earlier ones kept.

Two layouts are used by the study:

* compact - the numeric columns, then the one-hot blocks of fuelType and
  transmission; narrow, dense-friendly, used by the price models;
* wide - additionally one-hot blocks of year and mileage. Its width grows with
  the number of distinct mileages, so it is kept sparse end to end: slots are
  computed from the indexes with column arithmetic instead of expanding vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.operators.order import sort_with_position
from tabreg.session import work_dir

# Dictionaries up to this many levels (some 30 MB) are sent to every task whole.
BROADCAST_LEVELS = 1_000_000
# Of larger ones only the most frequent levels; each other level has at most a thousandth of the rows.
HOT_LEVELS = 1_000


def index_col(c: str) -> str:
    return f"{c}Index"


def vec_col(c: str) -> str:
    return f"{c}Vec"


def index_pipeline(categorical: Sequence[str]) -> Pipeline:
    """One frequency indexer per column, applied in sequence (NULL or unseen values
    drop the row, so later indexers are fitted on the rows earlier ones kept)."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol=c, outputCol=index_col(c), handleInvalid="skip", stringOrderType="frequencyDesc")
            for c in categorical
        ]
    )


def _nominal(df: DataFrame, categorical: Sequence[str], levels: dict[str, int]) -> DataFrame:
    # Replace the label metadata of the index columns by a bare level count. The
    # one-hot encoder names its slots after the labels and rejects an empty-string
    # label, which is a valid level here; slot names are kept by the encoder object.
    meta = {c: {"ml_attr": {"type": "nominal", "num_vals": int(levels[c]), "name": index_col(c)}} for c in categorical}
    return df.withColumns({index_col(c): F.col(index_col(c)).alias(index_col(c), metadata=meta[c]) for c in categorical})


@dataclass
class FeatureEncoder:
    """A fitted encoder: indexers, one-hot encoder and assembler, plus the layout
    facts the jobs need (dictionaries, block sizes, slot names)."""

    indexers: PipelineModel
    encoder: OneHotEncoderModel | None
    assembler: VectorAssembler
    numeric: list[str]
    categorical: list[str]
    features: str = "features"

    @property
    def labels(self) -> dict[str, list[str]]:
        return {c: list(stage.labelsArray[0]) for c, stage in zip(self.categorical, self.indexers.stages)}

    @property
    def block_sizes(self) -> dict[str, int]:
        """Slots per one-hot block: levels - 1."""
        return {c: max(len(v) - 1, 0) for c, v in self.labels.items()}

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(self.block_sizes.values())

    def slot_names(self) -> list[str]:
        """A readable name per slot: the numeric column, or ``column=level``."""
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={level}" for level in self.labels[c][: self.block_sizes[c]]]
        return names

    def index_only(self, df: DataFrame) -> DataFrame:
        """Apply only the indexers (rows with NULL or unseen levels are dropped)."""
        return self.indexers.transform(df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Indexes, one-hot blocks and the assembled ``features`` vector."""
        levels = {c: len(v) for c, v in self.labels.items()}
        indexed = _nominal(self.index_only(df), self.categorical, levels)
        if self.encoder is not None:
            indexed = self.encoder.transform(indexed)
        return self.assembler.transform(indexed)

    def stages(self) -> list:
        """The same steps as ``transform``, as stages of a pipeline that can be saved."""
        if self.encoder is None:
            return [*self.indexers.stages, self.assembler]
        codes = self.encoder.getInputCols()
        # Arithmetic drops the labels from the index columns, as ``_nominal`` does.
        plain = ", ".join(f"{c} + 0 AS {c}" for c in codes)
        unlabelled = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(codes)}), {plain} FROM __THIS__")
        return [*self.indexers.stages, unlabelled, self.encoder, self.assembler]

    def sparse_slots(self, indexed: DataFrame) -> DataFrame:
        """The assembled vector as ``size``, ``slot_indices`` and ``slot_values``."""
        return SlotLayout(self.numeric, {c: len(v) for c, v in self.labels.items()}).sparse_slots(indexed)


def fit_encoder(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], features: str = "features") -> FeatureEncoder:
    """Fit the encoder. Each indexer is one counting pass over its input; the
    one-hot encoder reads only the level counts, not the data."""
    numeric, categorical = list(numeric), list(categorical)
    # The indexers make one counting pass each; keep just their input columns
    # (spilling to disk if needed) so the passes do not re-read the source.
    needed = list(dict.fromkeys([*numeric, *categorical]))
    cached = df.select(*needed).persist()
    indexers = index_pipeline(categorical).fit(cached)
    cached.unpersist()
    levels = {c: len(stage.labelsArray[0]) for c, stage in zip(categorical, indexers.stages)}
    # A column with one level has no slots, and Spark's encoder takes no such column.
    coded = [c for c in categorical if levels[c] > 1]
    encoder = None
    if coded:
        sample = _nominal(indexers.transform(df), categorical, levels)
        encoder = OneHotEncoder(inputCols=[index_col(c) for c in coded], outputCols=[vec_col(c) for c in coded], dropLast=True).fit(sample)
    assembler = VectorAssembler(
        inputCols=[*numeric, *[vec_col(c) for c in coded]], outputCol=features, handleInvalid="error"
    )
    return FeatureEncoder(indexers, encoder, assembler, numeric, categorical, features)


@dataclass
class SlotLayout:
    """Positions of numeric columns and one-hot blocks in a wide sparse vector."""

    numeric: list[str]
    levels: dict[str, int]

    @property
    def block_sizes(self) -> dict[str, int]:
        """Slots per one-hot block: levels - 1."""
        return {c: max(n - 1, 0) for c, n in self.levels.items()}

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(self.block_sizes.values())

    def sparse_slots(self, indexed: DataFrame) -> DataFrame:
        """The assembled vector as ``size``, ``slot_indices`` and ``slot_values``.

        Computed from the index columns with built-in array expressions, so a wide
        layout never becomes a dense array. Zero values are omitted; slots ascend.
        """
        sizes, offsets, at = self.block_sizes, {}, len(self.numeric)
        for c in self.levels:
            offsets[c], at = at, at + sizes[c]
        entries = [
            F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(self.numeric)
        ]
        for c in self.levels:
            idx = F.col(index_col(c)).cast("int")
            # The last level has no slot (dropLast), so it contributes no entry.
            entries.append(
                F.struct(
                    F.when(idx < F.lit(sizes[c]), idx + F.lit(offsets[c])).alias("i"),
                    F.lit(1.0).alias("v"),
                )
            )
        kept = F.filter(F.array(*entries), lambda e: e["i"].isNotNull() & (e["v"] != F.lit(0.0)))
        return indexed.withColumn("_entries", kept).select(
            *[c for c in indexed.columns],
            F.lit(self.size).alias("size"),
            F.transform(F.col("_entries"), lambda e: e["i"]).alias("slot_indices"),
            F.transform(F.col("_entries"), lambda e: e["v"]).alias("slot_values"),
        )


def rank_levels(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """The dictionary of each column: levels numbered from 0 by falling count, ties by text.

    All dictionaries are sorted together over range partitions, so that no task numbers a
    whole column's levels.
    """
    counts = level_counts(df, categorical)
    ranked = sort_with_position(counts, [F.col("column_name"), F.desc("n"), F.col("level_text")])
    starts = ranked.groupBy("column_name").agg(F.min("position").alias("start"))  # one row per column
    index = (F.col("position") - F.col("start")).cast("int")
    return ranked.join(F.broadcast(starts), "column_name").select(*counts.columns, index.alias("level_index"))


def index_by_rank(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], broadcast_levels: int = BROADCAST_LEVELS, hot_levels: int = HOT_LEVELS
) -> tuple[DataFrame, SlotLayout]:
    """Add the frequency index of each column by joining its dictionary, which so never
    reaches the driver however many levels it has. Rows with a NULL are dropped.

    Rows stay where they are, but for those with the rarer levels of a dictionary of more
    than ``broadcast_levels``.
    """
    work_dir(df.sparkSession)
    ranks = rank_levels(df, categorical).checkpoint()
    sizes = {r["column_name"]: r["count"] for r in ranks.groupBy("column_name").count().collect()}
    for c in categorical:
        own = ranks.where(F.col("column_name") == c).select(F.col("level_text").cast(df.schema[c].dataType).alias(c), F.col("level_index").cast("double").alias(index_col(c)))
        if sizes.get(c, 0) <= broadcast_levels:
            df = df.join(F.broadcast(own), c)
            continue
        is_hot = F.col(index_col(c)) < hot_levels
        hot = F.broadcast(own.where(is_hot))
        df = df.join(hot, c).unionByName(df.join(hot, c, "left_anti").join(own.where(~is_hot), c))
    return df, SlotLayout(list(numeric), {c: sizes.get(c, 0) for c in categorical})


def level_counts(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Rows per level of each column, counted over the rows the sequential indexers
    see: a column's levels come from rows whose earlier columns are all non-NULL.

    One pass: every row emits at most one (column, level) entry per column, and the
    counts are combined map-side before the shuffle.
    """
    entries = []
    earlier_ok = F.lit(True)
    for c in categorical:
        entries.append(
            F.when(earlier_ok & F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level_text")))
        )
        earlier_ok = earlier_ok & F.col(c).isNotNull()
    exploded = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return exploded.groupBy(F.col("e.column_name").alias("column_name"), F.col("e.level_text").alias("level_text")).agg(
        F.count(F.lit(1)).alias("n")
    )


def one_hot_arrays(encoded: DataFrame, categorical: Sequence[str], names: dict[str, str]) -> DataFrame:
    """The one-hot blocks as ``array<double>`` columns named by ``names``; a column with
    one level has an empty block."""
    empty = F.array().cast("array<double>")
    return encoded.withColumns({names[c]: vector_to_array(F.col(vec_col(c))) if vec_col(c) in encoded.columns else empty for c in categorical})


def dense_features(encoded: DataFrame, features: str = "features", name: str = "features") -> DataFrame:
    return encoded.withColumn(name, vector_to_array(F.col(features)))


def standardize(df: DataFrame, features: str = "features", output: str = "scaled", with_mean: bool = False) -> DataFrame:
    """Scale each slot by its sample standard deviation (0 where it has none).

    Not centred by default, so sparse inputs stay sparse.
    """
    scaler = StandardScaler(inputCol=features, outputCol=output, withStd=True, withMean=with_mean)
    return scaler.fit(df).transform(df)


def index_to_label(df: DataFrame, index: str, output: str, labels: Sequence[str]) -> DataFrame:
    """Map indexes back to level text with the fitted dictionary."""
    return IndexToString(inputCol=index, outputCol=output, labels=list(labels)).transform(df)


def slot_categories(df: DataFrame, features: str, max_categories: int = 20) -> DataFrame:
    """Per slot of an array feature column: exact distinct count, and its sorted
    distinct values when there are at most ``max_categories`` of them.

    Distinct (slot, value) pairs are found with a distributed aggregation; only
    slots under the limit have their values gathered, so a continuous slot never
    collects its values in one task.
    """
    pairs = df.select(F.posexplode(F.col(features)).alias("slot", "value")).distinct()
    counts = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("n_distinct"))
    small = counts.where(F.col("n_distinct") <= max_categories)
    listed = pairs.join(small.select("slot"), "slot").groupBy("slot").agg(F.array_sort(F.collect_list("value")).alias("categories"))
    return (
        counts.join(listed, "slot", "left")
        .select(
            F.col("slot").cast("int").alias("slot"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
            (F.col("n_distinct") <= max_categories).alias("is_categorical"),
            F.col("categories").cast(T.ArrayType(T.DoubleType())).alias("categories"),
        )
    )


def index_vector(df: DataFrame, features: str, output: str, max_categories: int = 20):
    """Spark ML's ``VectorIndexer``: slots with at most ``max_categories`` distinct
    values become categorical (re-indexed), the others stay continuous. Returns the
    fitted model and the transformed rows."""
    model = VectorIndexer(inputCol=features, outputCol=output, maxCategories=max_categories).fit(df)
    return model, model.transform(df)
