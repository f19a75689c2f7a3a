"""Convert models to and from Spark MLlib's `KMeansModel` and `PipelineModel` formats."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    ImputerModel,
    SQLTransformer,
    StandardScalerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from larder.errors import UnreadableModelError
from larder.frames import create_local_df
from larder.functions.geometry import impute_and_scale
from larder.functions.text import quoted
from larder.models.centroid import BARE, CentroidModel, ModelInput
from larder.sources.storage import Storage, join, scratch_folder, unique_name

_KMEANS_CLASS = "org.apache.spark.ml.clustering.KMeansModel"


def load_mllib_model(spark: SparkSession, path: str) -> CentroidModel | PipelineModel:
    """Load a saved MLlib model using the class recorded in its metadata.

    A k-means model, standalone or after standard imputation and scaling, is converted to a
    `CentroidModel`, which scores faster as Spark expressions and supports every report. Any other
    pipeline is returned unchanged.
    """
    storage = Storage(spark)
    metadata_path = join(path, "metadata")
    part_files = storage.entries(metadata_path, "part-*")
    if not part_files:
        raise UnreadableModelError(f"{path} holds no saved model")
    saved_class = storage.read_json(join(metadata_path, part_files[0].name))["class"]
    match saved_class.rpartition(".")[2]:
        case "KMeansModel":
            return from_kmeans(KMeansModel.load(path))
        case "PipelineModel":
            model = PipelineModel.load(path)
            return from_standard_pipeline(model) or model
    raise UnreadableModelError(
        f"{path} holds a {saved_class}, no KMeansModel or PipelineModel"
    )


def from_kmeans(model: KMeansModel) -> CentroidModel:
    """Convert a `KMeansModel` to a bare model with the same centroids and distance metric."""
    return CentroidModel(
        model.clusterCenters(),
        metric=model.getDistanceMeasure(),
        vector_column=model.getFeaturesCol(),
    )


def from_standard_pipeline(model: PipelineModel) -> CentroidModel | None:
    """Convert an imputer, assembler, standard scaler and k-means pipeline to a staged model.

    Returns None if the pipeline has other stages, chains them differently, or does not impute every
    feature.
    """
    expected_types = [ImputerModel, VectorAssembler, StandardScalerModel, KMeansModel]
    if list(map(type, model.stages)) != expected_types:
        return None
    imputer, assembler, scaler, kmeans = model.stages
    if not imputer.isSet("inputCols") or not math.isnan(imputer.getMissingValue()):
        return None
    source_cols = dict(
        zip(imputer.getOutputCols(), imputer.getInputCols(), strict=True)
    )
    feature_cols = assembler.getInputCols()
    shifts = scaler.mean.tolist() if scaler.getWithMean() else [0.0] * len(feature_cols)
    scales = scaler.std.tolist() if scaler.getWithStd() else [1.0] * len(feature_cols)
    is_chained = (
        set(feature_cols) <= set(source_cols)
        and assembler.getOutputCol() == scaler.getInputCol()
        and scaler.getOutputCol() == kmeans.getFeaturesCol()
    )
    if not is_chained or not all(scales):
        return None
    fill_values = imputer.surrogateDF.first()
    inputs = [
        ModelInput(source_cols[name], fill_values[source_cols[name]], shift, scale)
        for name, shift, scale in zip(feature_cols, shifts, scales, strict=True)
    ]
    return CentroidModel(kmeans.clusterCenters(), inputs, kmeans.getDistanceMeasure())


def to_mllib(spark: SparkSession, model: CentroidModel) -> KMeansModel | PipelineModel:
    """Convert a model to built-in MLlib stages any Spark application can save, load and run."""
    predictor = _build_kmeans_model(spark, model)
    if model.kind == BARE:
        return predictor
    feature_cols = [f"axis_{index}" for index in range(model.dimensions)]
    features_sql = ", ".join(
        f"{impute_and_scale(quoted(spec.measure), spec.fill, spec.shift, spec.scale)} AS {column}"
        for spec, column in zip(model.inputs, feature_cols, strict=True)
    )
    scaler = SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol=model.vector_column)
    return PipelineModel([scaler, assembler, predictor])


def _build_kmeans_model(spark: SparkSession, model: CentroidModel) -> KMeansModel:
    """Write centroids in MLlib's saved format and reload them, as no constructor accepts them."""
    path = scratch_folder(spark, "centres")
    centres_df = create_local_df(
        spark, enumerate(model.centres), "clusterIdx int, centre array<double>"
    )
    vectors_df = centres_df.select(
        "clusterIdx", array_to_vector(centres_df.centre).alias("clusterCenter")
    )
    vectors_df.coalesce(1).write.parquet(join(path, "data"))
    metadata = {
        "class": _KMEANS_CLASS,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": unique_name("KMeans_"),
        "paramMap": {
            "k": max(model.k, 2),
            "distanceMeasure": model.metric,
            "featuresCol": model.vector_column,
        },
        "defaultParamMap": {},
    }
    Storage(spark).write_json(join(path, "metadata", "part-00000"), metadata)
    return KMeansModel.load(path)
