"""Model evaluation: mask scores, prompt robustness, subset scores, embedding agreement,
quality gates and the checks of training-result reports.

Scores are per instance and then averaged (never pooled over pixels).  Mask work runs in
Arrow-batched kernels over run lengths (:mod:`maskloop.functions.maskops`); everything else is
built-in expressions, joins and aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from maskloop.config import RETRAINING_GATES, ModelGates
from maskloop.functions.jsonfields import parse_json_text
from maskloop.functions.maskops import decode_grid, edge_match, rle_overlap
from maskloop.functions.paths import stem_of
from maskloop.functions.rle import same_size
from maskloop.session import stage

EPS = 1e-6
KEY = ["run_id", "sample_id", "ann_idx", "jitter_idx"]


def unique_instances(instances: DataFrame) -> DataFrame:
    """One row per (sample_id, ann_idx); repeated rows of the table are copies."""
    return instances.dropDuplicates(["sample_id", "ann_idx"])


def paired_masks(predictions: DataFrame, instances: DataFrame) -> DataFrame:
    """Predictions joined to their truth; a null prediction or one of another size is empty."""
    truth = unique_instances(instances).select("sample_id", "ann_idx", "split",
                                               F.col("mask").alias("_truth"))
    preds = predictions.dropDuplicates(KEY)
    joined = preds.join(truth, ["sample_id", "ann_idx"])
    pred_ok = F.col("mask").isNotNull() & F.coalesce(same_size(F.col("mask"), F.col("_truth")), F.lit(False))
    return joined.withColumn("_pred_counts", F.when(pred_ok, F.col("mask.counts")))


def mask_overlap(predictions: DataFrame, instances: DataFrame) -> DataFrame:
    """Intersection, IoU and Dice per prediction (plus split and areas)."""
    pairs = paired_masks(predictions, instances)
    o = rle_overlap(F.col("_pred_counts"), F.col("_truth.counts"))
    scored = pairs.withColumn("_o", o)
    i, p, t = F.col("_o.intersection"), F.col("_o.pred_area"), F.col("_o.truth_area")
    return scored.select(*KEY, "split", i.alias("intersection"), p.alias("pred_area"),
                         t.alias("truth_area"),
                         (i / (p + t - i + F.lit(EPS))).alias("iou"),
                         (F.lit(2.0) * i / (p + t + F.lit(EPS))).alias("dice"))


def boundary_f1(predictions: DataFrame, instances: DataFrame) -> DataFrame:
    """Edge-pixel F1 per prediction of the true box (jitter 0), no distance tolerance."""
    pairs = paired_masks(predictions.where(F.col("jitter_idx") == 0), instances)
    e = edge_match(F.col("_pred_counts"), F.col("_truth.counts"), F.col("_truth.height"),
                   F.col("_truth.width"))
    scored = pairs.withColumn("_e", e)
    tp, fp, fn = F.col("_e.tp"), F.col("_e.fp"), F.col("_e.fn")
    return scored.select("run_id", "sample_id", "ann_idx", "split", tp.alias("tp"), fp.alias("fp"),
                         fn.alias("fn"),
                         ((F.lit(2.0) * tp + EPS) / (F.lit(2.0) * tp + fp + fn + EPS)).alias("f1"))


def prompt_robustness(scores: DataFrame) -> DataFrame:
    """Per run: mean IoU of the true box, mean over instances of their jittered mean, drop."""
    base = (scores.where(F.col("jitter_idx") == 0).groupBy("run_id")
            .agg(F.avg("iou").alias("baseline_iou")))
    per_instance = (scores.where(F.col("jitter_idx") > 0)
                    .groupBy("run_id", "sample_id", "ann_idx").agg(F.avg("iou").alias("_m")))
    robust = per_instance.groupBy("run_id").agg(F.avg("_m").alias("robust_iou"))
    return (base.join(robust, "run_id", "full")
            .withColumn("iou_drop", F.col("baseline_iou") - F.col("robust_iou")))


SUBSETS = {"eval_small_object": "small_object", "eval_low_light": "low_light"}


def subset_lines(manifests: DataFrame, instances: DataFrame) -> DataFrame:
    """Evaluation-subset lines as (subset, sample_id, ann_idx) with ann_idx clamped into range."""
    lines = (manifests.where(F.col("manifest").isin(*SUBSETS))
             .select(F.col("manifest").alias("subset"),
                     stem_of(F.trim(F.col("image_uri"))).alias("sample_id"),
                     F.coalesce(F.col("ann_idx"), F.lit(0)).alias("_idx")))
    k = unique_instances(instances).groupBy("sample_id").agg(F.count(F.lit(1)).alias("_k"))
    return (lines.join(k, "sample_id")
            .select("subset", "sample_id",
                    F.least(F.greatest(F.col("_idx"), F.lit(0)), F.col("_k") - 1).cast("int").alias("ann_idx")))


def subset_scores(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Per run and subset: mean IoU of the true-box predictions over matched lines."""
    base = scores.where(F.col("jitter_idx") == 0).select("run_id", "sample_id", "ann_idx", "iou")
    return (lines.join(base, ["sample_id", "ann_idx"])
            .groupBy("run_id", "subset")
            .agg(F.avg("iou").alias("mean_iou"), F.count(F.lit(1)).alias("lines")))


def _squeezed(shape: Column) -> Column:
    return F.when((F.size(shape) == 4) & (F.get(shape, 0) == 1), F.slice(shape, 2, 3)).otherwise(shape)


def embedding_agreement(encoder_maps: DataFrame) -> DataFrame:
    """Per student producer: distillation loss (root mean over positions of the squared error
    summed over channels), mean cosine, and the number of pairs used."""
    maps = (encoder_maps.dropDuplicates(["producer", "sample_id"])
            .withColumn("shape", _squeezed(F.col("shape")))
            .withColumn("values", F.col("values").cast("array<double>")))
    teacher = (maps.where(F.col("producer") == "teacher")
               .select("sample_id", F.col("shape").alias("_tshape"), F.col("values").alias("_t")))
    pairs = (maps.where(F.col("producer") != "teacher").join(teacher, "sample_id")
             .where((F.col("shape") == F.col("_tshape")) & (F.size("shape") == 3)
                    & (F.size("values") == F.size("_t"))))
    zero = F.lit(0.0)
    sq = F.aggregate(F.zip_with("values", "_t", lambda a, b: (a - b) * (a - b)), zero, lambda s, v: s + v)
    dot = F.aggregate(F.zip_with("values", "_t", lambda a, b: a * b), zero, lambda s, v: s + v)
    na = F.sqrt(F.aggregate("values", zero, lambda s, v: s + v * v))
    nb = F.sqrt(F.aggregate("_t", zero, lambda s, v: s + v * v))
    cos = F.when((na == 0) | (nb == 0), zero).otherwise(dot / (na * nb))
    positions = F.get(F.col("shape"), 1) * F.get(F.col("shape"), 2)
    per_pair = pairs.select("producer", sq.alias("_sq"), positions.alias("_pos"), cos.alias("_cos"))
    return (per_pair.groupBy("producer")
            .agg(F.sqrt(F.sum("_sq") / F.sum("_pos")).alias("loss"),
                 F.avg("_cos").alias("mean_cosine"), F.count(F.lit(1)).alias("pairs")))


METRIC_KEYS = ("dice", "iou", "boundaryF1", "promptRobustIou", "promptIouDrop", "smallObjectIou",
               "lowLightIou", "runtimeSeconds")


def _number(v: Column) -> Column:
    """A JSON number as double; null for null, NaN, text or anything else."""
    kind = F.schema_of_variant(v)
    d = F.try_variant_get(v, "$", "double")
    return F.when((kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")) & ~F.isnan(d), d)


def with_payload(results: DataFrame) -> DataFrame:
    """Adds ``_doc``: the parsed payload (null when it does not parse)."""
    return results.withColumn("_doc", parse_json_text(F.col("payload")))


def gate_flags(metrics: dict[str, Column], gates: ModelGates = RETRAINING_GATES,
               runtime_passes: bool = False) -> dict[str, Column]:
    """Pass flag per gate; inclusive comparisons; an enabled gate with a null metric fails."""
    def at_least(m: str, limit: float | None) -> Column:
        return F.lit(True) if limit is None else F.coalesce(metrics[m] >= F.lit(limit), F.lit(False))

    def at_most(m: str, limit: float | None) -> Column:
        return F.lit(True) if limit is None else F.coalesce(metrics[m] <= F.lit(limit), F.lit(False))

    flags = {
        "pass_dice": at_least("dice", gates.min_dice),
        "pass_iou": at_least("iou", gates.min_iou),
        "pass_runtime": F.lit(True) if runtime_passes else at_most("runtimeSeconds", gates.max_runtime_seconds),
        "pass_boundary": at_least("boundaryF1", gates.min_boundary_f1),
        "pass_robust": at_most("promptIouDrop", gates.max_prompt_iou_drop)
        & at_least("promptRobustIou", gates.min_prompt_robust_iou),
        "pass_small": at_least("smallObjectIou", gates.min_small_object_iou),
        "pass_low_light": at_least("lowLightIou", gates.min_low_light_iou),
    }
    passed = F.lit(True)
    for c in flags.values():
        passed = passed & c
    flags["passed"] = passed
    return flags


def model_quality_gates(results: DataFrame, gates: ModelGates = RETRAINING_GATES) -> DataFrame:
    """Pass flags of each gate and their conjunction for every reported run."""
    doc = with_payload(results)
    metrics = {k: _number(F.try_variant_get(F.col("_doc"), f"$.metrics.{k}", "variant")) for k in METRIC_KEYS}
    flags = gate_flags(metrics, gates)
    return doc.select("run_id", *[c.alias(n) for n, c in flags.items()])


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value (absent and null are false)."""
    kind = F.schema_of_variant(v)
    return F.coalesce(
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(kind.startswith("OBJECT"), F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
        .otherwise(F.try_variant_get(v, "$", "double") != 0), F.lit(False))


def _python_text(v: Column) -> Column:
    """The value as Python's str() would print it (None for absent or null)."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit("None"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True"))
                  .otherwise(F.lit("False")))
            .otherwise(F.to_json(v)))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def accept_training_results(results: DataFrame) -> DataFrame:
    """accepted and the first failing reason ('' when accepted) of each run's report."""
    doc = with_payload(results)
    d = F.col("_doc")
    get = lambda path: F.try_variant_get(d, path, "variant")
    status, mlflow, gate = get("$.status"), get("$.mlflow"), get("$.qualityGate")
    registered = get("$.mlflow.registered")
    gate_reason = F.coalesce(
        F.when(_truthy(get("$.qualityGate.reason")), _python_text(get("$.qualityGate.reason"))),
        F.when(_truthy(get("$.qualityGate.failReason")), _python_text(get("$.qualityGate.failReason"))),
        F.lit("unspecified"))
    metrics = get("$.metrics")
    reason = (F.when(d.isNull(), F.lit("invalid_payload"))
              .when(F.coalesce(F.try_variant_get(status, "$", "string") != "passed", F.lit(True))
                    | (F.schema_of_variant(status) != "STRING"),
                    F.concat(F.lit("quality_gate_failed:"), _python_text(status)))
              .when(~_is_object(mlflow), F.lit("missing_mlflow_payload"))
              .when(~_truthy(get("$.mlflow.runId")), F.lit("missing_mlflow_run_id"))
              .when(~F.coalesce((F.schema_of_variant(registered) == "BOOLEAN")
                                & F.try_variant_get(registered, "$", "boolean"), F.lit(False)),
                    F.lit("model_not_registered"))
              .when(~_truthy(get("$.mlflow.modelVersion")), F.lit("missing_model_version"))
              .when(~_truthy(get("$.mlflow.modelName")), F.lit("missing_model_name"))
              .when(~_is_object(gate), F.lit("missing_quality_gate_block"))
              .when(~_truthy(get("$.qualityGate.passed")),
                    F.concat(F.lit("quality_gate_not_passed:"), gate_reason))
              .when(~(_is_object(metrics) & _truthy(metrics)), F.lit("missing_metrics")))
    return doc.select("run_id", reason.isNull().alias("accepted"),
                      F.coalesce(reason, F.lit("")).alias("reason"))


#: What the status of a report can be.
STATUSES = ("passed", "failed")
#: Fields of a training report with the kind of value each must hold.
REPORT_FIELDS = {
    "status": "text",
    "metrics.dice": "number",
    "metrics.iou": "number",
    "metrics.runtimeSeconds": "number",
    "qualityGate.passed": "flag",
    "mlflow.runId": "text",
    "mlflow.trackingUri": "text",
    "mlflow.registered": "flag",
}
#: The same for reports of registered models only.
REGISTRATION_FIELDS = {"mlflow.modelName": "text", "mlflow.modelVersion": "any"}
#: Variant types by kind of value.
_KINDS = {"text": "^STRING$", "flag": "^BOOLEAN$", "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "any": "."}


def check_result_contract(results: DataFrame) -> DataFrame:
    """One row per violation: ``run_id``, ``field`` and ``problem``.

    A field is ``missing`` (absent or null, also when the block around it is), ``empty`` (text
    without a character), of the ``wrong_type``, or, for the status, an ``unknown_value``.  A payload that is no JSON object has the one
    problem ``unreadable``, with the field ``payload``.
    """
    doc = with_payload(results)
    value = lambda field: F.try_variant_get("_doc", f"$.{field}", "variant")

    def violation(field: str, kind: str) -> Column:
        held = F.coalesce(F.schema_of_variant(value(field)), F.lit("VOID"))
        problem = (F.when(held == "VOID", "missing").when(~held.rlike(_KINDS[kind]), "wrong_type")
                   .when(F.try_variant_get("_doc", f"$.{field}", "string") == "", "empty"))
        if field == "status":
            problem = F.coalesce(problem, F.when(~F.try_variant_get("_doc", "$.status", "string").isin(*STATUSES), "unknown_value"))
        return F.when(problem.isNotNull(), F.struct(F.lit(field).alias("field"), problem.alias("problem")))

    always = F.array(*[violation(*rule) for rule in REPORT_FIELDS.items()])
    registered = F.coalesce(F.try_variant_get("_doc", "$.mlflow.registered", "boolean"), F.lit(False))
    more = F.when(registered, F.array(*[violation(*rule) for rule in REGISTRATION_FIELDS.items()])).otherwise(F.array())
    unreadable = F.array(F.struct(F.lit("payload").alias("field"), F.lit("unreadable").alias("problem")))
    found = F.when(_is_object(F.col("_doc")), F.array_compact(F.concat(always, more))).otherwise(unreadable)
    return doc.select("run_id", F.inline(found))


def promotion_outcomes(results: DataFrame) -> DataFrame:
    """``run_id``, ``finished_at`` and ``outcome`` of every training result: invalid (it breaks the report's contract),
    not_passed, not_registered, refused (:func:`accept_training_results`) or promoted."""
    doc = with_payload(results)
    get = lambda path: F.try_variant_get("_doc", f"$.{path}", "variant")
    absent = lambda path: get(path).isNull()
    blank = lambda path: absent(path) | F.is_variant_null(get(path)) | F.coalesce(
        (F.schema_of_variant(get(path)) == "STRING") & (F.try_variant_get("_doc", f"$.{path}", "string") == ""), F.lit(False))
    status = F.when(F.schema_of_variant(get("status")) == "STRING", F.try_variant_get("_doc", "$.status", "string"))
    registered = _truthy(get("mlflow.registered"))
    invalid = ~_is_object(F.col("_doc")) | ~F.coalesce(status.isin(*STATUSES), F.lit(False))
    for path in ("metrics.dice", "metrics.iou", "metrics.runtimeSeconds", "qualityGate.passed", "mlflow.registered"):
        invalid |= absent(path)
    invalid |= blank("mlflow.trackingUri") | blank("mlflow.runId") | (registered & (blank("mlflow.modelName") | blank("mlflow.modelVersion")))
    rows = doc.select("run_id", "finished_at", F.when(invalid, "invalid").when(status == "failed", "not_passed")
                      .when(~registered, "not_registered").alias("_stopped"))
    return rows.join(accept_training_results(results).select("run_id", "accepted"), "run_id").select(
        "run_id", "finished_at", F.coalesce("_stopped", F.when(~F.col("accepted"), "refused"), F.lit("promoted")).alias("outcome"))


def model_promotions(results: DataFrame, requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """:func:`promotion_outcomes` with, for promoted models, the run that each one ``replaces`` and the live baseline it
    must hold: median IoU and edited pixels just before it went live.

    Promoted models are ordered in one task; there is one for each training run that passed.
    """
    from maskloop.operators.monitoring import deploy_baselines

    outcomes = stage(results.sparkSession, promotion_outcomes(results), "promotion_outcomes")
    promoted = outcomes.where("outcome = 'promoted'")
    before = F.lag("run_id").over(Window.orderBy("finished_at", "run_id"))
    times = promoted.select(F.col("finished_at").alias("deployed_at")).distinct()
    live = promoted.select("run_id", F.col("finished_at").alias("deployed_at"), before.alias("replaces")).join(
        deploy_baselines(times, requests, feedback), "deployed_at", "left")
    return outcomes.join(live, "run_id", "left").select(
        "run_id", "finished_at", "outcome", "replaces", F.col("iou_median").alias("baseline_iou"), F.col("edit_p75").alias("baseline_edit_p75"))


LOSS_PARTS = T.StructType([T.StructField("ce", T.DoubleType()), T.StructField("dice_loss", T.DoubleType())])


@pandas_udf(LOSS_PARTS)
def loss_parts(logits: pd.Series, lh: pd.Series, lw: pd.Series, counts: pd.Series,
               th: pd.Series, tw: pd.Series) -> pd.DataFrame:
    """Per instance: mean binary cross-entropy with logits and soft Dice loss against the
    truth mask resized to the logit grid by nearest neighbour."""
    ce, dice = [], []
    for lg, h, w, c, mh, mw in zip(logits, lh, lw, counts, th, tw):
        x = np.asarray(lg, dtype=np.float64).reshape(int(h), int(w))
        grid = decode_grid(c, int(mh), int(mw))
        ys = np.minimum((np.arange(int(h)) * int(mh) / int(h)).astype(int), int(mh) - 1)
        xs = np.minimum((np.arange(int(w)) * int(mw) / int(w)).astype(int), int(mw) - 1)
        t = grid[ys][:, xs].astype(np.float64)
        ce.append(float(np.mean(np.maximum(x, 0) - x * t + np.log1p(np.exp(-np.abs(x))))))
        p = 1 / (1 + np.exp(-x))
        dice.append(float(1 - (2 * (p * t).sum() + EPS) / ((p * p).sum() + (t * t).sum() + EPS)))
    return pd.DataFrame({"ce": ce, "dice_loss": dice})


def logit_grids(stored: DataFrame) -> DataFrame:
    """Stored mask logits as grids: a leading axis of size 1 is dropped.  Grids with a value that is no number, or that don't
    fill their shape, can't be scored and are left out."""
    shape = F.when((F.size("shape") == 3) & (F.get("shape", 0) == 1), F.slice("shape", 2, 2)).otherwise(F.col("shape"))
    rows = stored.dropDuplicates(["run_id", "sample_id", "ann_idx"]).withColumn("shape", shape).where(F.size("shape") == 2)
    height, width = F.get("shape", 0), F.get("shape", 1)
    sound = (F.size("values") == height * width) & ~F.exists("values", lambda v: v.isNull() | F.isnan(v))
    return rows.where(sound).select("run_id", "sample_id", "ann_idx", height.alias("height"), width.alias("width"), "values")


def segmentation_loss(logits: DataFrame, truth: DataFrame, group: str) -> DataFrame:
    """Mean cross-entropy plus mean soft Dice loss of stored logits against truth, per group.

    ``logits`` has group, sample_id, ann_idx, height, width and ``values`` (row-major logits);
    ``truth`` has sample_id, ann_idx and mask, resized to the logit grid by nearest neighbour.
    Both terms are per-instance means (p = sigmoid(logit); ε = 1e-6).
    """
    t = unique_instances(truth).select("sample_id", "ann_idx", F.col("mask").alias("_t"))
    pairs = logits.join(t, ["sample_id", "ann_idx"])
    parts = pairs.withColumn("_l", loss_parts(F.col("values"), F.col("height"), F.col("width"),
                                                  F.col("_t.counts"), F.col("_t.height"), F.col("_t.width")))
    return (parts.groupBy(group)
            .agg(F.avg("_l.ce").alias("cross_entropy"), F.avg("_l.dice_loss").alias("dice_loss"),
                 F.count(F.lit(1)).alias("instances"))
            .withColumn("loss", F.col("cross_entropy") + F.col("dice_loss")))
