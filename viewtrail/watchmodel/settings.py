"""Training configuration for the watch model."""

from dataclasses import dataclass, fields

from viewtrail.operators.sampling import check_fraction
from viewtrail.watchmodel.catalogue import FEATURES


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for a training run.

    ``keep_fraction`` is the fraction of watched pairs sampled for training. ``smoothing`` is added
    to each count, and also to the denominator if ``normalized``. ``watched_scope`` is ``all``, or
    ``train`` to exclude watched test videos from training. ``left_out`` names a feature to exclude.
    """

    keep_fraction: float = 1.0
    smoothing: float = 1.0
    normalized: bool = False
    watched_scope: str = "all"
    left_out: str = "none"

    def __post_init__(self):
        check_fraction("keep_fraction", self.keep_fraction)
        if self.smoothing < 0:
            raise ValueError(f"smoothing must not be negative, got {self.smoothing}")
        if self.watched_scope not in ("all", "train"):
            raise ValueError(
                f"watched_scope must be all or train, not {self.watched_scope}"
            )
        if self.left_out not in ("none", *FEATURES):
            raise ValueError(f"there is no feature {self.left_out}")

    def parameters(self) -> dict[str, object]:
        """Return the values cast to their declared types, so 2 and 2.0 are stored as one config."""
        return {
            field.name: field.type(getattr(self, field.name)) for field in fields(self)
        }
