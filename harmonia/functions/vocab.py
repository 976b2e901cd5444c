"""Vocabulary and constants of the light-duty vehicle preset.

The values below are the published conventions of the harmonization: class and
label recodes, unit factors and scenario names.  Operators never hard-code
them; plans receive a :class:`VehiclePreset` so other crosswalks, grids or
anchors can be used with the same code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Simulation and target vehicle classes to model size classes; unlisted values map to null.
CLASS_TO_SIZE_CLASS = {
    "Compact": "Compact Car",
    "Midsize": "Midsize Car",
    "Midsize SUV": "Large Car",
    "Pickup": "Large Car",
    "Small SUV": "Large Car",
}

# Target vehicle detail labels kept by the normalization, and their technologies.
TARGET_DETAIL_TO_TECHNOLOGY = {
    "Battery Electric Vehicle (200-mile range)": "BEV",
    "Battery Electric Vehicle (300-mile range)": "BEV",
    "Battery Electric Vehicle (400-mile range)": "BEV",
    "Hydrogen Fuel Cell Electric Vehicle": "FCEV",
    "Gasoline Power Split Hybrid Electric Vehicle": "Hybrid Liquids",
    "Gasoline ICE Vehicle (spark ignition with turbo)": "Liquids",
    "Compressed Natural Gas Conventional Vehicle": "NG",
}

# Technology to model fuel; any other non-null technology is natural gas.
TECHNOLOGY_TO_FUEL = {
    "BEV": "Electricity",
    "FCEV": "Hydrogen",
    "Liquids": "Liquids",
    "Hybrid Liquids": "Liquids",
}
DEFAULT_FUEL = "Natural Gas"

# Target metrics used by the normalization.
PRICE_METRIC = "Modeled Vehicle Price (2022$)"
ECONOMY_METRIC = "Fuel Economy (mi/gge)"

# Variable names of the assumptions table and their units.
PURCHASE = "Capital costs (purchase)"
OTHER_COST = "Capital costs (other)"
INTENSITY = "intensity"
INTENSITY_UNIT = "MJ/vkm"
COST_UNIT = "{year}$/veh"

# Control-table names of the two published variables.
CONTROL_VARIABLE = {INTENSITY: "coefficient", PURCHASE: "input.cost"}

# Unit factors: MJ per gallon of gasoline equivalent, km per mile, MJ per Wh.
MJ_PER_GGE = 121.3
KM_PER_MILE = 1.60934
MJ_PER_WH = 0.0036
# Share of the purchase cost booked as other capital cost.
OTHER_COST_SHARE = 0.09

# Passenger crosswalk: classes of the technology map that are read.
PASSENGER_CODE_CLASSES = ["Compact", "Midsize", "Pickup", "SUV"]


@dataclass(frozen=True)
class VehiclePreset:
    """Parameters of one harmonization run."""

    grid: tuple[int, ...] = tuple(range(2005, 2101, 5))
    anchor_year: int = 2023
    base_year: int = 2005
    source_price_year: int = 2023
    target_price_year: int = 2022
    # Whether grid years between two known target years are interpolated; else they have no value.
    fill_target_years: bool = False
    region: str = "USA"
    mode: str = "LDV_4W"
    supplysector: str = "trn_pass_road_LDV_4W"
    progress_cases: tuple[str, ...] = ("Low", "High")
    baseline_progress: str = "Low"
    high_progress: str = "High"
    performance: str = "Base"
    weight_category: str = "Light Duty"
    baseline_scenario: str = "Mid"
    advanced_scenario: str = "Advanced"
    conservative_scenario: str = "Conservative"
    advanced_label: str = "HiTech"
    conservative_label: str = "IRA"
    large_class: str = "Large Car"
    truck_class: str = "Light Truck and SUV"
    class_map: dict = field(default_factory=lambda: dict(CLASS_TO_SIZE_CLASS))
    detail_map: dict = field(default_factory=lambda: dict(TARGET_DETAIL_TO_TECHNOLOGY))
    # Decimal places of published factors; None leaves them unrounded.
    factor_digits: int | None = 3

    def __hash__(self) -> int:
        return hash((self.grid, self.anchor_year, self.region, self.mode))


DEFAULT_PRESET = VehiclePreset()
# For models that step yearly: dollars of 2022, sources joined in 2025.
YEARLY_PRESET = VehiclePreset(grid=tuple(range(2015, 2051)), anchor_year=2025, base_year=2022, fill_target_years=True)
