"""Parameters of cleaning, pricing, monitoring and forecasting.

The defaults are the values the analysis has always used; every operator
takes the matching dataclass so a caller can price or clean differently
without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningParams:
    """Session validity rules and the flat price used for baseline revenue."""

    min_session_hours: float = 0.0  # exclusive
    max_session_hours: float = 48.0  # exclusive
    flat_price: float = 15.0  # currency per kWh


@dataclass(frozen=True)
class TariffParams:
    """Surge and discount tariff derived from cell utilization.

    Utilization at or above ``surge_threshold`` is priced from
    ``surge_range[0]`` rising linearly to ``surge_range[1]`` at full use;
    utilization at or below ``discount_threshold`` is priced from
    ``discount_range[1]`` falling linearly to ``discount_range[0]`` at zero.
    Demand responds as ``1 - elasticity * relative price change``.
    """

    flat_price: float = 15.0
    surge_threshold: float = 0.80
    discount_threshold: float = 0.30
    surge_range: tuple[float, float] = (1.30, 1.80)
    discount_range: tuple[float, float] = (0.60, 0.85)
    elasticity: float = 0.30


@dataclass(frozen=True)
class MonitoringParams:
    """Limits of the policy adjustment step and the waiting-time proxy."""

    min_multiplier: float = 0.5
    max_multiplier: float = 2.0
    wait_threshold: float = 0.90  # utilization above which drivers queue
    wait_minutes_per_unit: float = 150.0
    bonus_step_up: float = 0.04
    bonus_step_down: float = 0.02
    high_utilization: float = 0.75
    low_utilization: float = 0.45
    low_offpeak_utilization: float = 0.35
    max_surge_bonus: float = 0.30
    min_surge_bonus: float = -0.10
    max_discount_bonus: float = 0.20
    min_discount_bonus: float = -0.05
    elasticity_smoothing: float = 0.9
    min_price_change: float = 1e-6


@dataclass(frozen=True)
class ForestParams:
    num_trees: int
    max_depth: int
    min_instances_per_node: int
    feature_subset: str = "all"


@dataclass(frozen=True)
class BoostingParams:
    max_iter: int
    max_depth: int
    step_size: float
    subsampling_rate: float
    feature_subset: str = "0.8"


@dataclass(frozen=True)
class ForecastPreset:
    """Model sizes for the four demand forecasters."""

    session_forest: ForestParams
    session_boosting: BoostingParams
    zone_forest: ForestParams
    zone_boosting: BoostingParams
    seed: int = 42
    max_bins: int = 64
    train_share: float = 0.8
    top_zones: int = 20


# The sizes the analysis was designed with: large forests and long boosting runs.
FULL_FORECAST = ForecastPreset(
    session_forest=ForestParams(num_trees=200, max_depth=12, min_instances_per_node=5),
    session_boosting=BoostingParams(max_iter=200, max_depth=6, step_size=0.08, subsampling_rate=0.8),
    zone_forest=ForestParams(num_trees=200, max_depth=14, min_instances_per_node=4),
    zone_boosting=BoostingParams(max_iter=250, max_depth=7, step_size=0.06, subsampling_rate=0.85),
)

# Same model families with fewer trees and rounds, for quick interactive runs.
QUICK_FORECAST = ForecastPreset(
    session_forest=ForestParams(num_trees=20, max_depth=8, min_instances_per_node=5),
    session_boosting=BoostingParams(max_iter=20, max_depth=5, step_size=0.08, subsampling_rate=0.8),
    zone_forest=ForestParams(num_trees=20, max_depth=10, min_instances_per_node=4),
    zone_boosting=BoostingParams(max_iter=25, max_depth=5, step_size=0.1, subsampling_rate=0.85),
)

DEFAULT_CLEANING = CleaningParams()
DEFAULT_TARIFF = TariffParams()
DEFAULT_MONITORING = MonitoringParams()
