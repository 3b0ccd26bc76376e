"""Default settings of an analysis run, in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    # Cleaning defaults.
    max_onehot: int = 15
    missing_threshold: float = 0.7
    outlier_method: str = "iqr"
    outlier_action: str = "clip"
    iqr_multiplier: float = 1.5
    zscore_threshold: float = 3.0
    scaling: str = "standard"
    missing_strategy: str = "auto"
    # Role inference thresholds.
    numeric_cat_max_distinct: int = 20
    numeric_cat_max_ratio: float = 0.05
    string_cat_max_distinct: int = 50
    string_cat_max_ratio: float = 0.3
    classification_max_distinct: int = 20
    # Splits.
    test_size: float = 0.2
    seed: int = 42
    # Association rules.
    min_support: float = 0.05
    min_confidence: float = 0.3
    min_lift: float = 1.0
    max_itemset_len: int = 4
    min_item_share: float = 0.01
    # Time series.
    n_lags: int = 10
    train_share: float = 0.8
    # Phase switches.
    run_time_series: bool = True
    run_association: bool = True
    run_anomaly: bool = True
    run_ensemble: bool = True

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()
