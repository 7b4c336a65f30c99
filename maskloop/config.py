"""Thresholds and settings of the jobs, as frozen dataclasses with the production defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedbackQuality:
    """Row rules and batch gate of the feedback quality check."""
    max_edited_pixels_warn: int = 1500
    max_num_tries_warn: int = 4
    max_processing_time_ms_warn: int = 5000
    max_hard_fail_rate: float = 0.20
    max_soft_warn_rate: float = 0.80
    min_accepted_batch_size: int = 1
    batch_limit: int | None = 20_000
    per_user_cap: int = 10
    check_version: int = 1


@dataclass(frozen=True)
class Retraining:
    """Dataset compilation for retraining."""
    threshold: int = 5_000
    alert_ready_rows: int = 500
    val_fraction: float = 0.1


@dataclass(frozen=True)
class IngestRules:
    """Image and annotation checks of corpus ingest."""
    min_side: int = 32
    max_side: int = 10_000
    max_aspect_ratio: float = 8.0
    min_brightness: float = 0.02
    max_brightness: float = 0.98
    min_blur_variance: float = 15.0
    min_annotations: int = 1
    hard_min_bbox_ratio: float = 1e-6
    hard_max_bbox_ratio: float = 0.9995
    soft_min_bbox_ratio: float = 5e-5
    soft_max_bbox_ratio: float = 0.95
    near_duplicate_bits: int = 3
    max_hard_fail_rate: float = 0.15
    max_soft_warn_rate: float = 0.75


@dataclass(frozen=True)
class ModelGates:
    """Quality gates of a trained model.  ``None`` disables a gate."""
    min_dice: float | None = 0.8
    min_iou: float | None = 0.7
    max_runtime_seconds: float | None = 14_400
    min_boundary_f1: float | None = None
    max_prompt_iou_drop: float | None = None
    min_prompt_robust_iou: float | None = None
    min_small_object_iou: float | None = None
    min_low_light_iou: float | None = None


# The retraining profile: shorter runtime plus boundary, robustness and subset gates.
RETRAINING_GATES = ModelGates(
    min_dice=0.8, min_iou=0.7, max_runtime_seconds=10_800, min_boundary_f1=0.75,
    max_prompt_iou_drop=0.15, min_prompt_robust_iou=0.5, min_small_object_iou=0.45,
    min_low_light_iou=0.45)


@dataclass(frozen=True)
class Rollback:
    """Rollback decision rules."""
    warmup_minutes: int = 30
    window_minutes: int = 10
    max_error_rate: float = 0.05
    max_iou_drop: float = 0.15
    edit_p75_factor: float = 2.0
    edit_sample_rows: int = 200


@dataclass(frozen=True)
class Drift:
    """Prompt-drift detection settings."""
    window: int = 25
    expected_run: int = 300
    max_reference_vectors: int = 100_000
    min_reference_vectors: int = 50
    features: tuple[str, ...] = field(default=(
        "x", "y", "w", "h", "area", "aspect", "center_x", "center_y", "point_count"))
