"""Monitoring over event tables: rates, sliding error rates, bucket histograms and their
quantiles, latency summaries, deployment baselines, rollback decisions, alert states, request
admission and upload de-duplication.

Event logs are delivered at least once, so every job first drops repeated ``event_id`` rows
(copies are identical).  Sliding windows are evaluated on a grid of whole minutes: each event
is counted once in the minute it first belongs to, per-minute counts are spread to the ten
windows that contain them, and the grid (bounded by the monitored time span, not by the data)
supplies the minutes without traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskloop.config import Rollback
from maskloop.functions.jsonfields import element_double, with_json_list
from maskloop.operators.ordering import exact_percentiles, with_global_rank
from maskloop.session import broadcast_if_small, stage

MINUTE_US = 60 * 1_000_000

# Upper bounds (inclusive) of the monitoring histograms, per metric, before the +Inf bucket.
HISTOGRAM_BOUNDS = {
    "inference_ms": [10, 25, 50, 100, 200, 500, 1000, 2000, 5000],
    "encoder_ms": [5, 10, 25, 50, 100, 250, 500, 1000],
    "decoder_ms": [1, 5, 10, 25, 50, 100, 250],
    "iou_score": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1.0],
}

# The same for what users do, from the interaction log.
BEHAVIOUR_BOUNDS = {
    "processing_ms": [50, 100, 200, 500, 1000, 2000, 4000, 8000, 16000],
    "edited_pixels": [100, 300, 500, 1000, 2000, 4000, 8000, 12000],
    "num_tries": [1, 2, 3, 4, 5, 7, 10],
    "box_area": [100, 500, 1000, 5000, 10000, 50000, 100000, 500000],
    "point_count": [0, 1, 2, 3, 5, 8, 13, 21],
}


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical copies)."""
    return events.dropDuplicates(["event_id"])


def floor_minute(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MINUTE_US) * MINUTE_US)


def ceil_minute(ts: Column) -> Column:
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / MINUTE_US) * MINUTE_US)


def minute_grid(start: Column, end: Column, bounds: DataFrame, name: str = "t") -> DataFrame:
    """Whole minutes from ``start`` to ``end`` (inclusive) computed over the one-row ``bounds``."""
    return bounds.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MINUTE"))).alias(name))


def _spread(per_minute: DataFrame, sums: list[str], minutes: int = 10) -> DataFrame:
    """Counts of the minute an event first belongs to, added to the ``minutes`` windows
    (t − minutes, t] that contain it."""
    spread = per_minute.select(
        F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("_k"), "_m", *sums)
    t = F.timestamp_micros(F.unix_micros("_m") + F.col("_k") * MINUTE_US)
    return spread.groupBy(t.alias("t")).agg(*[F.sum(c).alias(c) for c in sums])


def sliding_percentile(requests: DataFrame, value: str, q: float, minutes: int = 10) -> DataFrame:
    """``minute`` and the exact ``percentile`` of ``value`` over (minute − ``minutes``, minute].  Equal
    values of a minute are counted before they are spread to its windows."""
    counted = requests.groupBy(ceil_minute(F.col("ts")).alias("_m"), value).agg(F.count(F.lit(1)).alias("_n"))
    spread = counted.select(F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("_k"), "_m", value, "_n")
    minute = F.timestamp_micros(F.unix_micros("_m") + F.col("_k") * MINUTE_US)
    return spread.groupBy(minute.alias("minute")).agg(F.percentile(value, q, F.col("_n")).alias("percentile"))


def error_rate(requests: DataFrame, minutes: int = 10) -> DataFrame:
    """Requests, errors and their ratio over (t − 10 min, t] for every whole minute t after the
    first request's minute up to one minute past the last one."""
    r = dedupe_events(requests)
    per_minute = (r.groupBy(ceil_minute(F.col("ts")).alias("_m"))
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count_if(F.col("status") == "error").alias("errors")))
    windows = _spread(per_minute, ["requests", "errors"], minutes)
    # Repeated deliveries do not move the first or last time, so bounds skip the de-duplication.
    bounds = requests.agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    grid = minute_grid(floor_minute(F.col("_lo")) + F.expr("INTERVAL 1 MINUTE"),
                       floor_minute(F.col("_hi")) + F.expr("INTERVAL 1 MINUTE"), bounds)
    out = grid.join(windows, "t", "left")
    n, e = F.coalesce("requests", F.lit(0)).cast("long"), F.coalesce("errors", F.lit(0)).cast("long")
    return out.select("t", n.alias("requests"), e.alias("errors"),
                      F.when(n > 0, e / n).alias("rate"))


def bucket_histogram(requests: DataFrame, buckets: dict[str, list[float]] = HISTOGRAM_BOUNDS) -> DataFrame:
    """Per UTC hour and metric: cumulative counts per inclusive bound plus +Inf, count, sum.

    All metrics are counted in one aggregation (one shuffle), then unpivoted.
    """
    r = dedupe_events(requests).withColumn("hour", F.date_trunc("hour", "ts"))
    aggs = []
    for m, bounds in buckets.items():
        v = F.col(m)
        aggs += [F.count_if(v <= F.lit(b)).alias(f"{m}__{i}") for i, b in enumerate(bounds)]
        # Summed as exact decimals (the values carry at most a few decimals), so the total does
        # not depend on the order in which partial sums meet.
        aggs += [F.count(v).alias(f"{m}__n"),
                 F.sum(v.cast("decimal(38,6)")).cast("double").alias(f"{m}__sum")]
    wide = r.groupBy("hour").agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(m).alias("metric"),
        F.array(*[F.col(f"{m}__{i}") for i in range(len(b))], F.col(f"{m}__n")).alias("le_counts"),
        F.col(f"{m}__n").alias("count"), F.col(f"{m}__sum").cast("double").alias("sum"))
        for m, b in buckets.items()])
    return (wide.select("hour", F.explode(rows).alias("_r"))
            .select("hour", "_r.metric", "_r.le_counts", "_r.count", "_r.sum")
            .where(F.col("count") > 0))


def histogram_quantile(hist: DataFrame, quantiles: dict[str, float] | None = None,
                       buckets: dict[str, list[float]] = HISTOGRAM_BOUNDS, time: str = "hour") -> DataFrame:
    """Quantiles interpolated linearly inside the bucket that holds rank q × count, per ``time`` and metric.

    The first bucket starts at 0; a rank in the +Inf bucket gives the highest finite bound.
    Pure array expressions, so it runs on a stream as well.
    """
    quantiles = quantiles or {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    bounds = F.coalesce(*[F.when(F.col("metric") == m, F.array(*[F.lit(float(b)) for b in bs]))
                          for m, bs in buckets.items()])
    df = hist.withColumn("_b", bounds)
    le, b = F.col("le_counts"), F.col("_b")
    out = []
    for name, q in quantiles.items():
        rank = F.lit(q) * F.col("count")
        idx = F.get(F.filter(F.sequence(F.lit(0), F.size(le) - 1), lambda i: F.get(le, i) >= rank), 0)
        prev = F.coalesce(F.get(le, idx - 1), F.lit(0))
        lower = F.coalesce(F.get(b, idx - 1), F.lit(0.0))
        in_inf = idx >= F.size(b)
        upper = F.get(b, F.least(idx, F.size(b) - 1))
        est = lower + (upper - lower) * (rank - prev) / (F.get(le, idx) - prev)
        value = F.when(F.col("count") == 0, F.lit(None)).when(in_inf, F.get(b, F.size(b) - 1)).otherwise(est)
        out.append(value.cast("double").alias(name))
    return df.select(time, "metric", *out)


#: Alerts on the request log: minutes that the condition must hold before the alert fires.
INCIDENT_HOLDS = {"high_error_rate": 2, "iou_drop": 5, "high_latency": 5}
_ALERT_METRICS = {"iou_drop": "iou_score", "high_latency": "inference_ms"}


def alert_counts(requests: DataFrame) -> DataFrame:
    """What the alerts need of each minute's requests: totals, errors, first and last time, and cumulative bucket counts of
    mask quality and latency.  A minute (t - 1 min, t] is named by its end."""
    counts = [F.count_if(F.col(m) <= F.lit(b)).alias(f"{m}_{i}") for m in _ALERT_METRICS.values() for i, b in enumerate(HISTOGRAM_BOUNDS[m])]
    return requests.groupBy(ceil_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "error").alias("errors"), *counts,
        *[F.count(m).alias(f"{m}_n") for m in _ALERT_METRICS.values()], F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def alert_incidents(counts: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per alert and incident from :func:`alert_counts`: when it ``began``, ``fired`` and ``ended`` (null if it still
    goes on at the last minute), and its ``worst`` value.

    Every minute looks at the ``minutes`` minutes before it.  An incident is an unbroken run of minutes with a true
    condition that lasts at least as long as the alert must hold.  Its work is bounded by the monitored time, not by traffic.
    """
    names = [c for c in counts.columns if c not in ("minute", "first_ts", "last_ts")]
    bounds = counts.agg(floor_minute(F.min("first_ts")).alias("_first"), (floor_minute(F.max("last_ts")) + F.expr("INTERVAL 1 MINUTE")).alias("_last"))
    windows = (_spread(counts.withColumnRenamed("minute", "_m"), names, minutes).crossJoin(F.broadcast(bounds))
               .where((F.col("t") > F.col("_first")) & (F.col("t") <= F.col("_last"))))
    windows = stage(counts.sparkSession, windows, "alert_windows")
    histograms = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_n").alias("count"), F.array(
        *[F.col(f"{m}_{i}") for i in range(len(HISTOGRAM_BOUNDS[m]))], F.col(f"{m}_n")).alias("le_counts")) for m in _ALERT_METRICS.values()])
    quantiles = histogram_quantile(windows.select("t", F.inline(histograms)), {"median": 0.5, "p99": 0.99}, time="t")
    is_iou = F.col("metric") == "iou_score"
    values = windows.select("t", F.lit("high_error_rate").alias("alert"), (F.col("errors") / F.col("requests")).alias("value")).union(
        quantiles.select("t", F.when(is_iou, "iou_drop").otherwise("high_latency"), F.when(is_iou, F.col("median")).otherwise(F.col("p99"))))
    alert, value = F.col("alert"), F.col("value")
    bad = F.when(alert == "high_error_rate", value > 0.05).when(alert == "iou_drop", value < 0.70).otherwise(value > 2000)
    place = F.unix_micros("t") / MINUTE_US - F.row_number().over(Window.partitionBy("alert").orderBy("t"))
    runs = values.where(bad).withColumn("_run", place).groupBy("alert", "_run").agg(
        F.min("t").alias("began"), F.max("t").alias("_end"), F.min("value").alias("_low"), F.max("value").alias("_high"))
    hold = F.create_map(*[F.lit(x) for item in INCIDENT_HOLDS.items() for x in item])[alert]
    fired = F.timestamp_micros(F.unix_micros("began") + hold * MINUTE_US)
    ended = F.when(F.col("_end") < F.col("_last"), F.col("_end") + F.expr("INTERVAL 1 MINUTE"))
    return (runs.withColumn("fired", fired).where(F.col("_end") >= F.col("fired")).crossJoin(F.broadcast(bounds))
            .select("alert", "began", "fired", ended.alias("ended"), F.when(alert == "iou_drop", F.col("_low")).otherwise(F.col("_high")).alias("worst")))


def behaviour_observations(events: DataFrame) -> DataFrame:
    """What each generate or edit event tells about users: ``event_id``, ``ts`` and one column per
    metric of ``BEHAVIOUR_BOUNDS`` (null: not observed).

    An edit after its generation's generate event counts the tries and the waiting time so far.
    """
    from maskloop.operators.drift import FEATURES, prompt_features

    prompts = prompt_features(events).select(F.col("event_id").alias("_prompt"), F.col(FEATURES[4]).cast("double").alias("box_area"),
                                             F.col(FEATURES[8]).cast("double").alias("point_count"))
    rows = events.where(F.col("kind").isin("generate", "edit")).select(
        "event_id", "ts", "kind", "generationId", "elapsedMs", "editedPixels")
    so_far = Window.partitionBy("generationId").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    generate, edit = F.col("kind") == "generate", F.col("kind") == "edit"
    rows = rows.withColumn("_begun", F.max(generate).over(so_far))
    begun = F.col("_begun")
    rows = (rows.withColumn("_tries", 1 + F.sum(F.when(begun & edit, 1).otherwise(0)).over(so_far))
            .withColumn("_waited", F.sum(F.when(begun, F.coalesce("elapsedMs", F.lit(0))).otherwise(0)).over(so_far)))
    waited = F.when(generate, F.col("elapsedMs")).when(begun, F.col("_waited"))
    edited = F.when(edit & F.col("editedPixels").isNotNull(), F.greatest("editedPixels", F.lit(0)))
    return (rows.join(prompts, F.col("event_id") == F.col("_prompt"), "left")
            .select("event_id", "ts", waited.cast("double").alias("processing_ms"), edited.cast("double").alias("edited_pixels"),
                    F.when(edit & begun, F.col("_tries")).cast("double").alias("num_tries"), "box_area", "point_count"))


def latency_summary(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, error rate (non-ok), exact p50/p95/p99 of ok inference time,
    stage medians, requests per second and 1000 / p50."""
    r = dedupe_events(requests).withColumn("day", F.to_date("ts"))
    counts = r.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                  F.count_if(F.col("status") != "ok").alias("_bad"))
    ok = r.where(F.col("status") == "ok")
    # The three timings share one ranking pass: (day, metric) groups over a long table.
    long = ok.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("inference_ms", "encoder_ms", "decoder_ms")])).alias("_m")).select("day", "_m.*")
    pct = exact_percentiles(long, ["day", "metric"], "value", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    pick = lambda m, q: F.max(F.when(F.col("metric") == m, F.col(q)))
    wide = pct.groupBy("day").agg(pick("inference_ms", "p50").alias("p50"), pick("inference_ms", "p95").alias("p95"),
                                  pick("inference_ms", "p99").alias("p99"),
                                  pick("encoder_ms", "p50").alias("encoder_p50"),
                                  pick("decoder_ms", "p50").alias("decoder_p50"))
    out = counts.join(wide, "day", "left")
    return out.select("day", "requests", (F.col("_bad") / F.col("requests")).alias("error_rate"),
                      "p50", "p95", "p99", "encoder_p50", "decoder_p50",
                      (F.col("requests") / F.lit(86400.0)).alias("requests_per_s"),
                      F.try_divide(F.lit(1000.0), F.col("p50")).alias("fps"))


def _ranked_edits(feedback: DataFrame) -> DataFrame:
    """Saved rows with edited pixels, ranked by (createdAt, id): ``(_c, _r, _v)``."""
    rows = (feedback.where((F.col("saved") == F.lit(True)) & F.col("editedPixels").isNotNull())
            .select(F.col("createdAt").alias("_c"), F.col("id").alias("_id"),
                    F.col("editedPixels").cast("double").alias("_v")))
    return with_global_rank(rows, ["_c", "_id"], "_r")


def newest_p75(ranked: DataFrame, anchors: DataFrame, n: int = 200, q: float = 0.75) -> DataFrame:
    """For anchors ``(_anchor, _top)`` (_top = rows up to the anchor), the interpolated quantile of
    the ``n`` newest rows, i.e. ranks R − n + 1 … R.  Each distinct R is computed once.

    Rows are gathered in blocks of consecutive ranks that also hold the n − 1 rows before them, so every
    window is a slice of one block and no row is copied for each window that contains it.
    """
    block = 10 * n
    held_in = F.array_distinct(F.array(F.floor((F.col("_r") - 1) / block), F.floor((F.col("_r") + n - 2) / block)))
    blocks = (ranked.select(F.explode(held_in).alias("_block"), "_r", "_v")
              .groupBy("_block").agg(F.array_sort(F.collect_list(F.struct("_r", "_v"))).alias("_rows")))
    needed = (anchors.where(F.col("_top") > 0).groupBy(F.floor((F.col("_top") - 1) / block).alias("_block"))
              .agg(F.collect_set("_top").alias("_tops")))

    def quantile(top: Column) -> Column:
        first = F.greatest(top - n, F.lit(0)) + 1
        start = (first - F.get("_rows", F.lit(0))["_r"] + 1).cast("int")
        rows = F.slice("_rows", start, F.least(top, F.lit(n)).cast("int"))
        values = F.array_sort(F.transform(rows, lambda row: row["_v"]))
        # The same interpolation as Spark's percentile.
        return F.transform(F.array(values), lambda v: _interpolated(v, (F.size(v) - 1) * F.lit(q)))[0]

    p = (needed.join(blocks, "_block")
         .select(F.explode(F.transform("_tops", lambda top: F.struct(top.alias("_top"), quantile(top).alias("_p75")))).alias("_p"))
         .select("_p.*"))
    return anchors.join(p, "_top", "left")


def _interpolated(values: Column, position: Column) -> Column:
    """The value at a fractional ``position`` of a sorted array."""
    low, high = F.floor(position), F.ceil(position)
    below, above = F.get(values, low.cast("int")), F.get(values, high.cast("int"))
    return F.when(below == above, below).otherwise((high - position) * below + (position - low) * above)


def _deployment_times(deployments: DataFrame) -> Column:
    """All deployment times as one array, so that rows find their deployment without a join."""
    return deployments.agg(F.array_sort(F.collect_set("deployed_at"))).scalar()


def deploy_baselines(deployments: DataFrame, requests: DataFrame, feedback: DataFrame,
                     window_minutes: int = 10) -> DataFrame:
    """Per deployment at D: median model IoU of ok requests in (D − 10 min, D] and edited-pixel
    p75 of the 200 newest saved rows created up to D.

    ``deployments`` has one row per model change.  The per-deployment groups hold ten minutes of
    traffic.
    """
    times = _deployment_times(deployments)
    ok = dedupe_events(requests).where((F.col("status") == "ok") & F.col("iou_score").isNotNull())
    soon = F.filter("_times", lambda d: (F.col("ts") > d - F.expr(f"INTERVAL {window_minutes} MINUTES")) & (F.col("ts") <= d))
    near = ok.withColumn("_times", times).select("iou_score", F.explode(soon).alias("deployed_at"))
    iou = near.groupBy("deployed_at").agg(F.percentile("iou_score", 0.5).alias("iou_median"))
    ranked = _ranked_edits(feedback)
    following = F.array_min(F.filter("_times", lambda d: d >= F.col("_c")))
    tops = (ranked.withColumn("_times", times).groupBy(following.alias("deployed_at")).agg(F.max("_r").alias("_new")))
    so_far = Window.orderBy("deployed_at").rowsBetween(Window.unboundedPreceding, 0)
    anchors = (deployments.select("deployed_at").join(tops, "deployed_at", "left")
               .select("deployed_at", F.coalesce(F.max("_new").over(so_far), F.lit(0)).alias("_top")))
    p75 = newest_p75(ranked, anchors)
    return (deployments.select("deployed_at").join(iou, "deployed_at", "left")
            .join(p75.select("deployed_at", F.col("_p75").alias("edit_p75")), "deployed_at", "left"))


def deployment_scorecard(deployments: DataFrame, requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """How each deployed model did until the next deployment: traffic, errors, mask quality and user
    corrections, and their change against the stored baseline."""
    times = _deployment_times(deployments)

    def in_force(rows: DataFrame, at: str) -> DataFrame:
        latest = F.array_max(F.filter("_times", lambda d: d <= F.col(at)))
        return rows.withColumn("_times", times).withColumn("deployed_at", latest).where(F.col("deployed_at").isNotNull())

    r = in_force(dedupe_events(requests), "ts")
    traffic = r.groupBy("deployed_at").agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "error").alias("_errors"))
    ok = r.where(F.col("status") == "ok")
    latency = exact_percentiles(ok, ["deployed_at"], "inference_ms", {"latency_p95": 0.95})
    quality = exact_percentiles(ok, ["deployed_at"], "iou_score", {"iou_median": 0.5})
    g = in_force(feedback, "createdAt")
    saved = F.col("saved") == F.lit(True)
    made = g.groupBy("deployed_at").agg(F.count(F.lit(1)).alias("generations"), F.count_if(saved).alias("_saved"))
    edits = exact_percentiles(g.where(saved), ["deployed_at"], "editedPixels", {"edit_p75": 0.75})
    rows = deployments
    for part in (traffic, latency, quality, made, edits):
        rows = rows.join(part, "deployed_at", "left")
    baseline = F.col("baseline_edit_pixels_p75")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.select("deployed_at", "current_model_s3_key", count("requests"),
                       (F.col("_errors") / F.col("requests")).alias("error_rate"), "latency_p95", "iou_median",
                       (F.col("iou_median") - F.col("baseline_iou_median")).alias("iou_change"), count("generations"),
                       (F.col("_saved") / F.col("generations")).alias("saved_share"), "edit_p75",
                       F.when(baseline > 0, F.col("edit_p75") / baseline).alias("edit_ratio"))


def deployment_ranges(deployments: DataFrame) -> DataFrame:
    """Deployments with the time their successor takes over (null for the newest)."""
    w = Window.orderBy("deployed_at")
    return deployments.withColumn("_until", F.lead("deployed_at").over(w))


def rollback_decisions(requests: DataFrame, deployments: DataFrame, feedback: DataFrame,
                       cfg: Rollback = Rollback()) -> DataFrame:
    """One row per whole minute from the first deployment to the last request: the deployment
    in force, error rate, IoU median and edit p75 of the window, and the decision."""
    r = dedupe_events(requests)
    bounds = (r.agg(F.max("ts").alias("_hi"))
              .crossJoin(deployments.agg(F.min("deployed_at").alias("_lo"))))
    grid = minute_grid(ceil_minute(F.col("_lo")), floor_minute(F.col("_hi")), bounds, "minute")
    ranges = broadcast_if_small(deployment_ranges(deployments))
    in_force = grid.join(ranges, (grid.minute >= ranges.deployed_at)
                         & (ranges._until.isNull() | (grid.minute < ranges._until)))
    per_minute = (r.groupBy(ceil_minute(F.col("ts")).alias("_m"))
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.count_if(F.col("status") == "error").alias("_e")))
    errs = _spread(per_minute, ["_n", "_e"], cfg.window_minutes).withColumnRenamed("t", "minute")
    ok = r.where((F.col("status") == "ok") & F.col("iou_score").isNotNull())
    iou = sliding_percentile(ok, "iou_score", 0.5, cfg.window_minutes).withColumnRenamed("percentile", "iou_median")
    ranked = _ranked_edits(feedback)
    # Edits from before the first minute count from that minute on.
    first = deployments.agg(ceil_minute(F.min("deployed_at")).alias("_first"))
    last_rank = (ranked.crossJoin(first).groupBy(F.greatest(ceil_minute(F.col("_c")), "_first").alias("minute"))
                 .agg(F.max("_r").alias("_mr")))
    # The grid is bounded by the monitored span, so a running max over it is small work.
    filled = (grid.join(last_rank, "minute", "left")
              .withColumn("_top", F.coalesce(F.max("_mr").over(
                  Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
              .select(F.col("minute").alias("_anchor"), "_top"))
    p75 = newest_p75(ranked, filled).select(F.col("_anchor").alias("minute"), F.col("_p75").alias("edit_p75"))
    df = (in_force.join(errs, "minute", "left").join(iou, "minute", "left").join(p75, "minute", "left")
          .withColumn("error_rate", F.when(F.col("_n") > 0, F.col("_e") / F.col("_n"))))
    age = (F.unix_micros("minute") - F.unix_micros("deployed_at")) / MINUTE_US
    base_edit = F.col("baseline_edit_pixels_p75")
    trig = (F.coalesce(F.col("error_rate") > cfg.max_error_rate, F.lit(False))
            | F.coalesce(F.col("baseline_iou_median") - F.col("iou_median") > cfg.max_iou_drop, F.lit(False))
            | F.coalesce((base_edit > 0) & (F.col("edit_p75") > F.lit(cfg.edit_p75_factor) * base_edit), F.lit(False)))
    decision = (F.when(age < cfg.warmup_minutes, F.lit("warmup"))
                .when(~trig, F.lit("ok"))
                .when(F.col("previous_model_s3_key").isNull(), F.lit("rollback_skipped_no_previous"))
                .otherwise(F.lit("rollback")))
    return df.select("minute", "deployed_at", "error_rate", "iou_median", "edit_p75",
                     decision.alias("decision"))


def admit_requests(interactions: DataFrame, assets: DataFrame) -> DataFrame:
    """Label each generate request: malformed, unknown_asset, wrong_owner or accepted."""
    gen = dedupe_events(interactions.where(F.col("kind") == "generate"))
    gen = with_json_list(gen, "bbox", "_b")
    gen = with_json_list(gen, "pointCoords", "_p")
    nums = F.transform(F.col("_bitems"), lambda e: element_double(e))
    box_ok = F.coalesce((F.size("_bitems") == 4) & ~F.exists(nums, lambda v: v.isNull()), F.lit(False))
    owners = assets.select(F.col("id").alias("_aid"), F.col("ownerId").alias("_owner"))
    joined = gen.join(owners, F.col("assetId") == F.col("_aid"), "left")
    label = (F.when(~box_ok | F.col("_pitems").isNull(), F.lit("malformed"))
             .when(F.col("_aid").isNull(), F.lit("unknown_asset"))
             .when(F.col("_owner") != F.col("userId"), F.lit("wrong_owner"))
             .otherwise(F.lit("accepted")))
    return joined.select("event_id", "generationId", label.alias("label"))


def dedupe_uploads(uploads: DataFrame, assets: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome per upload: unknown_user, empty_file, existing_asset (the owner's asset with the
    same SHA-1), repeat_upload (same user's earlier upload of the same bytes) or new_asset.

    Keys are (user, content digest); the first upload per key and the asset per key are
    partial aggregates, so a user with a third of all uploads never lands whole in one task.
    """
    known = users.select(F.col("id").alias("_uid")).distinct()
    up = (uploads.withColumn("_sha", F.sha1("content")).withColumn("_empty", F.length("content") == 0).drop("content")
          .join(known, F.col("userId") == F.col("_uid"), "left"))
    existing = (assets.select(F.col("ownerId").alias("userId"), F.hex("checksum").alias("_hex"), "id")
                .groupBy("userId", F.lower("_hex").alias("_sha")).agg(F.min("id").alias("_asset")))
    firsts = (up.groupBy("userId", "_sha")
              .agg(F.min_by("upload_id", F.struct("ts", "upload_id")).alias("_first")))
    joined = (up.join(existing, ["userId", "_sha"], "left").join(firsts, ["userId", "_sha"], "left"))
    outcome = (F.when(F.col("_uid").isNull(), F.lit("unknown_user"))
               .when(F.col("_empty"), F.lit("empty_file"))
               .when(F.col("_asset").isNotNull(), F.lit("existing_asset"))
               .when(F.col("_first") != F.col("upload_id"), F.lit("repeat_upload"))
               .otherwise(F.lit("new_asset")))
    asset_id = (F.when(outcome == "existing_asset", F.col("_asset"))
                .when(outcome == "repeat_upload", F.col("_first").cast("string")))
    return joined.select("upload_id", "userId", "fileName", "ts", "_sha",
                         outcome.alias("outcome"), asset_id.alias("asset_id"))


ALERT_RULES = (
    # name, hold minutes
    ("HighErrorRate", 2), ("LowIouMedian", 5), ("HighLatencyP99", 5),
    ("RetrainingReady", 0), ("DriftDetected", 0), ("RollbackTriggered", 0),
)


def alert_states(conditions: DataFrame) -> DataFrame:
    """inactive / pending / firing per minute and rule from ``(minute, alert, active)`` rows.

    A rule fires once its condition has held for its hold time (rules without a hold fire at
    once).  A null condition cannot be judged and gives the state ``unknown``.  Runs of true minutes are numbered with a running count of false minutes; each
    rule's series is bounded by the monitored time span.
    """
    holds = F.create_map(*[x for name, hold in ALERT_RULES for x in (F.lit(name), F.lit(hold))])
    w = Window.partitionBy("alert").orderBy("minute")
    df = conditions.withColumn("_unknown", F.col("active").isNull()).withColumn("active", F.coalesce("active", F.lit(False)))
    df = df.withColumn("_run", F.sum(F.when(~F.col("active"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("_held", F.sum(F.col("active").cast("int")).over(
        Window.partitionBy("alert", "_run").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)) - 1)
    held_minutes = F.col("_held")
    state = (F.when(F.col("_unknown"), F.lit("unknown")).when(~F.col("active"), F.lit("inactive"))
             .when(held_minutes >= holds[F.col("alert")], F.lit("firing"))
             .otherwise(F.lit("pending")))
    return df.select("minute", "alert", "active", state.alias("state"))
