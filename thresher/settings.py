"""Settings for a feature selection run, loaded from a TOML file."""

import tomllib
from dataclasses import dataclass, field, fields

# Selection run defaults: the minimum AUC to continue elimination, and the sampling parameters.
AUC_LIMIT = 0.85
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 1234


@dataclass(frozen=True)
class LearnerSettings:
    """Hyperparameters for the gradient-boosted trees.

    ``reg_lambda`` is the L2 penalty on leaf values, and ``min_child_weight`` is the minimum Hessian sum on each side
    of a split. Numerical features use at most ``max_bins`` bins; every level of a categorical feature is a split
    candidate, regardless of cardinality. ``max_delta_step``, if set, caps a leaf's Newton step.
    """

    ntrees: int = 420
    max_depth: int = 4
    learn_rate: float = 0.05
    subsample: float = 0.8
    col_sample_rate_per_tree: float = 0.8
    scale_pos_weight: float = 1.0
    seed: int = 42
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 32
    max_delta_step: float | None = None

    def __post_init__(self):
        for name in ("learn_rate", "subsample", "col_sample_rate_per_tree"):
            _require(0 < getattr(self, name) <= 1, f"{name} must lie in (0, 1]")
        for name in ("ntrees", "scale_pos_weight", "reg_lambda", "min_child_weight"):
            _require(getattr(self, name) > 0, f"{name} must be positive")
        _require(2 <= self.max_bins < 2**16, "max_bins must lie between 2 and 65535")
        _require(
            self.max_delta_step is None or self.max_delta_step > 0,
            "max_delta_step must be positive",
        )
        _require(1 <= self.max_depth <= 12, "max_depth must lie between 1 and 12")
        _require(self.seed >= 0, "seed must not be negative")


@dataclass(frozen=True)
class ProbeSettings:
    """Settings for generating the probe, a noise column used as the baseline for feature importance.

    If ``key`` columns are given, the probe is their hash, so a row's value is independent of the table layout.
    Otherwise it is generated from ``seed`` and is reproducible for the same files. ``row_number`` uses the row's
    position instead, which leaks the label whenever the files are sorted.
    """

    key: tuple[str, ...] = ()
    seed: int = 42
    row_number: bool = False


@dataclass(frozen=True)
class EliminationRule:
    """Criteria for dropping a feature and for stopping the elimination.

    ``policy`` controls how categorical features are handled: ``any_level`` drops the whole feature if any level ranks
    below the probe, ``skip_levels`` never drops a feature because of a level, and ``grouped`` ranks features by their
    summed importance. Elimination continues while the ``stop_on`` metric is at least ``auc_limit``.
    """

    auc_limit: float = AUC_LIMIT
    policy: str = "any_level"
    stop_on: str = "auc_train"

    def __post_init__(self):
        _require(
            self.policy in ("any_level", "skip_levels", "grouped"),
            f"Unknown policy '{self.policy}'",
        )
        _require(
            self.stop_on in ("auc_train", "auc_valid"),
            "stop_on must be auc_train or auc_valid",
        )


@dataclass(frozen=True)
class JobSettings:
    """Settings for one selection run. See ``examples/churn.toml`` for a description of each option."""

    train: str
    valid: str
    dictionary: str
    output: str
    target: str
    classes: tuple[float | str, ...] = ()
    multiline: bool = False
    infer_types: bool = False
    sample: bool = True
    sample_fraction: float = SAMPLE_FRACTION
    sample_seed: int = SAMPLE_SEED
    sample_folder: str | None = None
    forward_curve: bool = False
    ranking: str | None = None
    resume: bool = False
    history: str | None = None
    learner: LearnerSettings = field(default_factory=LearnerSettings)
    probe: ProbeSettings = field(default_factory=ProbeSettings)
    elimination: EliminationRule = field(default_factory=EliminationRule)

    def __post_init__(self):
        _require(
            bool(self.ranking) or not self.forward_curve,
            "The forward curve needs a ranking file",
        )
        _require(self.train != self.valid, "train and valid must be different tables")
        _require(
            len(self.classes) in (0, 2),
            "classes must be the negative and the positive target value",
        )

    @classmethod
    def from_toml(cls, text: str) -> "JobSettings":
        config = tomllib.loads(text)
        sections = {
            "learner": LearnerSettings,
            "probe": ProbeSettings,
            "elimination": EliminationRule,
        }
        return _build_settings(
            cls,
            config
            | {
                name: _build_settings(section_cls, config.get(name, {}))
                for name, section_cls in sections.items()
            },
        )


def _build_settings(settings_cls: type, config: dict):
    unknown_keys = sorted(config.keys() - {f.name for f in fields(settings_cls)})
    _require(not unknown_keys, f"Unknown settings: {unknown_keys}")
    try:
        return settings_cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )
    except TypeError as error:
        raise ValueError(f"Incomplete or mistyped settings: {error}") from error


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
