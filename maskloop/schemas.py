"""Declared schemas of the input tables.  Jobs never infer a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

MASK = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("counts", T.ArrayType(T.LongType())),
])

_S, _I, _L, _D, _B, _TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                           T.BooleanType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


TABLES: dict[str, T.StructType] = {
    "app_users": _struct(("id", _S), ("name", _S), ("email", _S), ("mlTrainingOptIn", _B),
                         ("createdAt", _TS)),
    "assets": _struct(("id", _S), ("ownerId", _S), ("originalPath", _S), ("originalFileName", _S),
                      ("checksum", T.BinaryType()), ("fileCreatedAt", _TS)),
    "library_photos": _struct(("path", _S), ("length", _L), ("content", T.BinaryType())),
    "uploads": _struct(("upload_id", _L), ("ts", _TS), ("userId", _S), ("fileName", _S),
                       ("content", T.BinaryType())),
    "generations": _struct(
        ("id", _S), ("source", _S), ("userId", _S), ("assetId", _S), ("bbox", _S),
        ("pointCoords", _S), ("mlSuggestedMask", _S), ("userSavedMask", _S), ("s3StickerKey", _S),
        ("processingTimeMs", _I), ("saved", _B), ("numTries", _I), ("editedPixels", _I),
        ("qualityStatus", _S), ("qualityCheckedAt", _TS), ("qualityCheckVersion", _I),
        ("qualityFailReasonsJson", _S), ("usedForTraining", _B), ("usedForTrainingAt", _TS),
        ("retrainRunId", _S), ("createdAt", _TS), ("updatedAt", _TS)),
    "interactions": _struct(
        ("event_id", _L), ("ts", _TS), ("kind", _S), ("generationId", _S), ("userId", _S),
        ("assetId", _S), ("bbox", _S), ("pointCoords", _S), ("editedPixels", _I),
        ("elapsedMs", _I), ("saved", _B), ("mask", _S)),
    "serving_requests": _struct(
        ("event_id", _L), ("ts", _TS), ("status", _S), ("inference_ms", _D), ("encoder_ms", _D),
        ("decoder_ms", _D), ("iou_score", _D)),
    "deployments": _struct(
        ("deployed_at", _TS), ("current_model_s3_key", _S), ("previous_model_s3_key", _S),
        ("baseline_iou_median", _D), ("baseline_edit_pixels_p75", _D), ("rollback_count", _I)),
    "objects": _struct(("path", _S), ("stem", _S), ("ext", _S), ("length", _L),
                       ("content", T.BinaryType())),
    "manifests": _struct(("manifest", _S), ("image_uri", _S), ("annotation_uri", _S),
                         ("ann_idx", _I)),
    "instances": _struct(("sample_id", _S), ("ann_idx", _I), ("split", _S),
                         ("bbox", T.ArrayType(_D)), ("mask", MASK)),
    "predictions": _struct(("run_id", _S), ("sample_id", _S), ("ann_idx", _I),
                           ("jitter_idx", _I), ("mask", MASK), ("iou_score", _D)),
    "encoder_maps": _struct(("sample_id", _S), ("producer", _S), ("shape", T.ArrayType(_I)),
                            ("values", T.ArrayType(T.FloatType()))),
    "training_results": _struct(("run_id", _S), ("finished_at", _TS), ("payload", _S)),
    "deliveries": _struct(("path", _S), ("savedAt", _TS), ("length", _L), ("content", T.BinaryType()),
                          ("generationId", _S)),
    "mask_logits": _struct(("run_id", _S), ("sample_id", _S), ("ann_idx", _L), ("shape", T.ArrayType(_I)),
                           ("values", T.ArrayType(T.FloatType()))),
}

GENERATION_COLUMNS = [f.name for f in TABLES["generations"].fields]
