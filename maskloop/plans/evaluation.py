"""Mask scoring, model evaluation and training-result queries over a folder of tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.config import RETRAINING_GATES
from maskloop.functions.jsonfields import element_double, with_box_numbers, with_json_list
from maskloop.functions.paths import stem_of
from maskloop.operators import corpus as co
from maskloop.operators import datasets as ds
from maskloop.operators import evaluation as ev
from maskloop.operators import masks as mk
from maskloop.session import stage
from maskloop.sinks.audit import append_run_partition
from maskloop.sources.tables import Tables


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """IoU and Dice of every prediction, computed once and staged for its consumers."""
    t = Tables(spark, data_dir)
    return stage(spark, ev.mask_overlap(t.predictions, t.instances), "mask_scores")


def mask_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ev.mask_overlap(t.predictions, t.instances).select(
        "run_id", "sample_id", "ann_idx", "jitter_idx", "intersection", "iou", "dice")


def boundary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ev.boundary_f1(t.predictions, t.instances).select(
        "run_id", "sample_id", "ann_idx", "tp", "fp", "fn", "f1")


def mask_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Tables(spark, data_dir).generations.withColumnRenamed("id", "generationId")
    return mk.mask_edit_distance(g)


def prompt_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scores(spark, data_dir).where(F.col("split") == "test")
    return ev.prompt_robustness(s).select("run_id", "baseline_iou", "robust_iou", "iou_drop")


def subset_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lines = ev.subset_lines(t.manifests, t.instances)
    return ev.subset_scores(scores(spark, data_dir), lines)


def embedding_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.embedding_agreement(Tables(spark, data_dir).encoder_maps)


def model_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_quality_gates(Tables(spark, data_dir).training_results)


def accept_training_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accept_training_results(Tables(spark, data_dir).training_results)


def check_result_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.check_result_contract(Tables(spark, data_dir).training_results)


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gated result per run over the test instances, metrics rounded to 6 places."""
    t = Tables(spark, data_dir)
    scored = stage(spark, scores(spark, data_dir), "evaluation_scores")
    s = scored.where(F.col("split") == "test")
    base = s.where(F.col("jitter_idx") == 0)
    main = base.groupBy("run_id").agg(F.avg("iou").alias("iou"), F.avg("dice").alias("dice"))
    jitter = (s.where(F.col("jitter_idx").between(1, 3)).groupBy("run_id")
              .agg(F.avg("iou").alias("robust_iou")))
    bf = (ev.boundary_f1(t.predictions, t.instances).where(F.col("split") == "test")
          .groupBy("run_id").agg(F.avg("f1").alias("boundary_f1")))
    subsets = ev.subset_scores(scored, ev.subset_lines(t.manifests, t.instances))
    pivot = (subsets.groupBy("run_id")
             .agg(F.max(F.when(F.col("subset") == "eval_small_object", F.col("mean_iou"))).alias("small_object_iou"),
                  F.max(F.when(F.col("subset") == "eval_low_light", F.col("mean_iou"))).alias("low_light_iou")))
    runs = (main.join(jitter, "run_id", "left").join(bf, "run_id", "left").join(pivot, "run_id", "left")
            .withColumn("iou_drop", F.col("iou") - F.col("robust_iou")))
    metrics = {"dice": F.col("dice"), "iou": F.col("iou"), "runtimeSeconds": F.lit(None),
               "boundaryF1": F.col("boundary_f1"), "promptIouDrop": F.col("iou_drop"),
               "promptRobustIou": F.col("robust_iou"), "smallObjectIou": F.col("small_object_iou"),
               "lowLightIou": F.col("low_light_iou")}
    passed = ev.gate_flags(metrics, RETRAINING_GATES, runtime_passes=True)["passed"]
    r6 = lambda c: F.round(F.col(c), 6).alias(c)
    return runs.select("run_id", r6("iou"), r6("dice"), r6("boundary_f1"), r6("robust_iou"),
                       r6("iou_drop"), r6("small_object_iou"), r6("low_light_iou"),
                       passed.alias("passed"))


def run_model_evaluation(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Write one result document per run (JSON, partitioned by run)."""
    path = f"{out_root}/evaluation_results"
    results = model_evaluation_job(spark, data_dir)
    doc = results.select("run_id", F.when(F.col("passed"), F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
                         F.struct("iou", "dice", "boundary_f1", "robust_iou", "iou_drop",
                                  "small_object_iou", "low_light_iou").alias("metrics"),
                         F.struct("passed").alias("qualityGate"))
    doc.write.mode("overwrite").partitionBy("run_id").json(path)
    return path


def normalize_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Tables(spark, data_dir).generations.withColumnRenamed("id", "generationId")
    return mk.normalize_masks(g, "userSavedMask", "generationId")


def scale_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.scale_prompts(ev.unique_instances(Tables(spark, data_dir).instances))


def perturb_prompts(spark: SparkSession, data_dir: str, k: int = 3, fraction: float = 0.1,
                    seed: int = 0) -> DataFrame:
    return mk.perturb_prompts(ev.unique_instances(Tables(spark, data_dir).instances), k, fraction, seed)


def annotated_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instance index with the annotated box of each instance (``bbox``, null if unusable)."""
    t = Tables(spark, data_dir)
    lines = (ds.scan_manifest(t.manifests.where(F.col("manifest").isin("train", "val", "test")), "")
             .select(F.col("manifest").alias("split"), stem_of(F.col("image_path")).alias("sample_id"),
                     "annotation_path"))
    parsed = co.parsed_annotation_files(t.objects)
    anns = co.scan_annotations(parsed).join(parsed.select("stem", "path"), "stem").select(
        "path", "ann_idx", "bbox", "annotation")
    return mk.instance_index(lines, anns)


def instance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotated_instances(spark, data_dir).drop("bbox")


def write_instance_index(spark: SparkSession, data_dir: str, out_path: str,
                         settings: dict) -> str:
    """Store the index partitioned by split with its split settings; refuse a stored index
    built with other settings."""
    import json
    settings_path = f"{out_path}/_settings"
    try:
        stored = json.loads(spark.read.text(settings_path).first()[0])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is not None and stored != settings:
        raise ValueError(f"stored instance index was built with {stored}, not {settings}")
    if stored is None:
        # The settings file is written last and marks the index complete; a run that died
        # before it simply rewrites the index.
        instance_index(spark, data_dir).write.mode("overwrite").partitionBy("split").parquet(f"{out_path}/index")
        (spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "value string")
         .write.mode("overwrite").text(settings_path))
    return f"{out_path}/index"


def predict_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masks for every instance box in model input size, with the default box model."""
    inst = ev.unique_instances(Tables(spark, data_dir).instances).where(F.col("bbox").isNotNull())
    nh, nw = mk.model_size(F.col("mask.height").cast("double"), F.col("mask.width").cast("double"))
    scaled = mk.scale_prompts(inst).join(
        inst.select("sample_id", "ann_idx", nh.cast("int").alias("height"), nw.cast("int").alias("width")),
        ["sample_id", "ann_idx"])
    return mk.predict_masks(scaled)


def serving_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged generate requests as the model gets them: box corners (labels 2 and 3), or one click
    (label 1) with null ``x1`` and ``y1``.  Requests with a broken box, without a usable click
    where one is needed, or without a mask that tells the image size, have no prompt."""
    rows = Tables(spark, data_dir).interactions.where(F.col("kind") == "generate").dropDuplicates(["event_id"])
    rows = with_json_list(with_json_list(with_box_numbers(rows, "bbox", "box"), "bbox", "_b"), "pointCoords", "_p")
    first = F.transform(F.try_variant_get(F.get("_pitems", 0), "$", "array<variant>"), lambda v: element_double(v, False))
    usable = (F.size(first) == 2) & ~F.exists(first, lambda v: v.isNull())
    no_box = (F.col("_blerr") == "missing_value") | (F.size("_bitems") == 0)
    keep = F.struct("event_id", "box", F.when(no_box & usable, F.array(first)).alias("points"))
    sized = mk.normalize_masks(rows.select(keep.alias("row"), "mask"), "mask", "row")
    sized = stage(spark, sized.select("row.*", "mask.height", "mask.width"), "serving_masks")
    prompts = mk.serving_prompts(sized)
    place = lambda point, axis: F.when(F.col("height").isNotNull(), F.get(F.get("point_coords", point), axis))
    return prompts.select("event_id", place(0, 0).alias("x0"), place(0, 1).alias("y0"), place(1, 0).alias("x1"),
                          place(1, 1).alias("y1"), F.when(F.col("height").isNotNull(), F.col("point_labels")).alias("labels"))


def segmentation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy plus soft Dice loss of every run's stored mask logits on the evaluation set."""
    t = Tables(spark, data_dir)
    return ev.segmentation_loss(ev.logit_grids(t.mask_logits), t.instances, "run_id")


def _promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ev.model_promotions(t.training_results, t.serving_requests, t.generations)


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of each training result, and what each promoted model replaces and must hold."""
    return _promotions(spark, data_dir).drop("finished_at")


def run_model_promotion(spark: SparkSession, data_dir: str, out_root: str, run_id: str) -> DataFrame:
    """Write a deployment record per promoted model, and every contract violation of the invalid results."""
    rows = stage(spark, _promotions(spark, data_dir), "model_promotions")
    append_run_partition(rows.where("outcome = 'promoted'").select(
        F.col("finished_at").alias("deployed_at"), F.col("run_id").alias("model_run_id"), F.col("replaces").alias("previous_run_id"),
        "baseline_iou", "baseline_edit_p75"), f"{out_root}/deployments", run_id)
    invalid = Tables(spark, data_dir).training_results.join(rows.where("outcome = 'invalid'"), "run_id", "left_semi")
    append_run_partition(ev.check_result_contract(invalid).withColumnRenamed("run_id", "model_run_id"), f"{out_root}/violations", run_id)
    return rows.drop("finished_at")
